"""Per-group breakdowns: the dispatch questions asked for every year,
neighborhood or call type at once, plus data-quality reports.

Every breakdown is one grouped aggregate (partial aggregation before the
shuffle, so a hot neighborhood or call type is combined map-side), and
ranks are taken over the aggregated rows, never over raw calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, call_in_year, parse_12h_timestamp, parse_date
from sirenlake.functions.predicates import FIRE_PATTERN, city_in, is_fire
from sirenlake.operators.approx import (
    approx_distinct_per_group,
    approx_quantiles_per_group,
    count_min_heavy_hitters,
)
from sirenlake.operators.correlation import corr_by_group, corr_matrix, least_squares
from sirenlake.operators.ranking import exact_percentiles, group_count, top_n_ranks
from sirenlake.operators.rows import duplicate_key_report, units_per_call as _units_per_call
from sirenlake.plans.sql import CALL_DAYS
from sirenlake.schema import CALL_COLUMNS
from sirenlake.session import read_table

YEAR = 2018


def counts_by_calendar(calls: DataFrame, keys=("Year", "Week"), type_like: str | None = None,
                       parsed_only: bool = False) -> DataFrame:
    """Rows per calendar key (Year, Month, Week of the strictly parsed CallDate)."""
    d = call_date(calls)
    if type_like:
        calls = calls.where(is_fire(type_like))
    if parsed_only:
        calls = calls.where(d.isNotNull())
    fns = {"Year": F.year, "Month": F.month, "Week": F.weekofyear}
    return group_count(calls.select(*[fns[k](d).alias(k) for k in keys]), list(keys))


def flag_top_per_group(counts: DataFrame, group: str, key: str, name: str = "is_top") -> DataFrame:
    """Mark the key with most rows in each group (ties to the smaller key).

    The window runs over aggregated counts, one row per (group, key).
    """
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc_nulls_first(key))
    return counts.withColumn(name, F.row_number().over(w) == 1)


def top_key_per_group(counts: DataFrame, group: str, key: str) -> DataFrame:
    """The row with most ``n`` per group, ties to the smaller key."""
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc_nulls_first(key))
    return counts.withColumn("_sl_rn", F.row_number().over(w)).where("_sl_rn = 1").drop("_sl_rn")


def monthly_by_priority(calls: DataFrame, priorities=(2, 3)) -> DataFrame:
    """Calls per (Year, Month) with one count column per final priority, plus the rest.

    The pivot values are given, so Spark makes no extra pass to find them;
    priorities outside the list (and NULL) are counted in ``other``.
    """
    d = call_date(calls)
    dated = calls.where(d.isNotNull()).select(
        F.year(d).alias("Year"), F.month(d).alias("Month"),
        F.when(F.col("FinalPriority").isin(list(priorities)), F.col("FinalPriority").cast("string"))
        .otherwise(F.lit("other")).alias("_sl_priority"),
    )
    labels = [str(p) for p in priorities] + ["other"]
    wide = dated.groupBy("Year", "Month").pivot("_sl_priority", labels).agg(F.count(F.lit(1)))
    return wide.select(
        "Year", "Month",
        *[F.coalesce(F.col(v), F.lit(0)).cast("bigint").alias(f"priority_{v}") for v in labels],
    )


def delay_stats_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Per neighborhood: mean of non-NULL delays, their count, and the rows."""
    return calls.groupBy("Neighborhood").agg(
        F.avg(F.col("Delay").cast("double")).alias("mean_delay"),
        F.count("Delay").alias("n_delay"),
        F.count(F.lit(1)).alias("n"),
    )


def max_delay(calls: DataFrame) -> DataFrame:
    """Per neighborhood: the largest Delay (NaN above numbers, NULLs ignored) and the rows."""
    return calls.groupBy("Neighborhood").agg(F.max("Delay").alias("max_delay"), F.count(F.lit(1)).alias("n"))


def quality_report(calls: DataFrame) -> DataFrame:
    """Per column: NULL count, invalid count and row count, from one scan.

    Invalid means: CallDate / WatchDate not a real ``MM/dd/yyyy`` date;
    AvailableDtTm not ``MM/dd/yyyy hh:mm:ss AM|PM``; Delay NaN or negative.
    """
    bad = {
        "CallDate": parse_date("CallDate").isNull(),
        "WatchDate": parse_date("WatchDate").isNull(),
        "AvailableDtTm": parse_12h_timestamp("AvailableDtTm").isNull(),
        "Delay": F.isnan("Delay") | (F.col("Delay") < 0),
    }
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(calls.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_z{i}"))
        if c in bad:
            aggs.append(F.count_if(F.col(c).isNotNull() & bad[c]).alias(f"_b{i}"))
    row = calls.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_z{i}").alias("n_null"),
            (F.col(f"_b{i}") if c in bad else F.lit(0).cast("bigint")).alias("n_bad"),
            F.col("_n").alias("n_rows"),
        )
        for i, c in enumerate(calls.columns)
    ]
    return row.select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------- entries



def _calls(spark, tables_dir):
    return read_table(spark, tables_dir, "fire_calls")


def neighborhood_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact Neighborhood over the whole table."""
    return group_count(_calls(spark, tables_dir), "Neighborhood")


def city_spelling_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact City spelling."""
    return group_count(_calls(spark, tables_dir), "City")


def weekly_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (Year, ISO Week) of the parsed call date; NULL pair for unparsable dates."""
    return counts_by_calendar(_calls(spark, tables_dir), ("Year", "Week"))


def call_type_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (CallType, Year)."""
    calls = _calls(spark, tables_dir)
    return group_count(calls.select("CallType", F.year(call_date(calls)).alias("Year")), ["CallType", "Year"])


def monthly_fire_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire calls per (Year, Month), flagging each year's busiest month."""
    counts = counts_by_calendar(_calls(spark, tables_dir), ("Year", "Month"), FIRE_PATTERN, parsed_only=True)
    return flag_top_per_group(counts, "Year", "Month")


def busiest_week_fire_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every year, the ISO week with most fire calls."""
    counts = counts_by_calendar(_calls(spark, tables_dir), ("Year", "Week"), FIRE_PATTERN, parsed_only=True)
    return top_key_per_group(counts, "Year", "Week").select("Year", "Week", "n")


def neighborhood_fire_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three dense ranks of neighborhoods by fire calls within each year."""
    calls = _calls(spark, tables_dir)
    d = call_date(calls)
    kept = calls.where(is_fire(FIRE_PATTERN) & city_in(["SF", "San Francisco"]) & d.isNotNull())
    counts = group_count(kept.select(F.year(d).alias("Year"), "Neighborhood"), ["Year", "Neighborhood"])
    return top_n_ranks(counts, "Year", "n", 3)


def top_call_types_per_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent call types (dense rank) in each neighborhood."""
    calls = _calls(spark, tables_dir).where(F.col("CallType").isNotNull())
    counts = group_count(calls, ["Neighborhood", "CallType"])
    return top_n_ranks(counts, "Neighborhood", "n", 3)


def max_delay_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest 2018 Delay per neighborhood for 'San Francisco'."""
    calls = _calls(spark, tables_dir)
    return max_delay(calls.where(call_in_year(calls, YEAR) & city_in("San Francisco")))


def mean_delay_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 2018 Delay per neighborhood over the three San Francisco spellings."""
    calls = _calls(spark, tables_dir)
    kept = calls.where(call_in_year(calls, YEAR) & city_in(["SF", "San Francisco", "SAN FRANCISCO"]))
    return delay_stats_by_neighborhood(kept)


def alarms_delay_corr_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of NumAlarms and Delay within each year (NULL read as 0)."""
    calls = _calls(spark, tables_dir)
    d = call_date(calls)
    dated = calls.where(d.isNotNull()).withColumn("Year", F.year(d))
    return corr_by_group(dated, "Year", "NumAlarms", "Delay")


def calls_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and invalid counts for each of the 28 columns."""
    return quality_report(_calls(spark, tables_dir))


def duplicate_rowid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RowIDs occurring more than once, with their row and version counts."""
    return duplicate_key_report(_calls(spark, tables_dir), "RowID")


def units_per_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of distinct unit rows per call."""
    return _units_per_call(_calls(spark, tables_dir), "CallNumber")


def approx_distinct_neighborhoods_per_call_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct neighborhoods per call type."""
    calls = _calls(spark, tables_dir).where(F.col("CallType").isNotNull())
    return approx_distinct_per_group(calls, "CallType", "Neighborhood", name="n_neighborhoods")


def approx_delay_quantiles_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of Delay per neighborhood."""
    return approx_quantiles_per_group(_calls(spark, tables_dir), "Neighborhood", "Delay")


def approx_fire_neighborhood_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhoods holding over 1% of fire calls, counted with a count-min sketch."""
    fires = _calls(spark, tables_dir).where(is_fire(FIRE_PATTERN))
    return count_min_heavy_hitters(fires, "Neighborhood", share=0.01, eps=0.001, delta=0.01)


def sampled_corr_matrix(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The numeric correlation matrix on a Bernoulli sample of the calls, with the rows sampled.

    Sampling is per row inside each scan task (no shuffle), so the cost falls
    with ``fraction``; ``n`` tells how many rows each coefficient rests on.
    """
    return corr_matrix(_calls(spark, tables_dir).sample(fraction=fraction, seed=seed), with_count=True)


def delay_least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of Delay on NumAlarms, FinalPriority and UnitSequenceInCallDispatch."""
    return least_squares(
        _calls(spark, tables_dir), "Delay", ["NumAlarms", "FinalPriority", "UnitSequenceInCallDispatch"]
    )


def monthly_calls_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per year and month split by final priority (2, 3, other), for staffing reviews."""
    return monthly_by_priority(_calls(spark, tables_dir))


def delay_percentiles_by_battalion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of response delay per battalion and year.

    Service-level reporting needs exact figures, not sketches.  Uses calls
    whose date parses and whose Delay is a number (NULL and NaN skipped);
    percentiles are nearest-rank.
    """
    calls = _calls(spark, tables_dir)
    d = call_date(calls)
    used = calls.where(d.isNotNull() & ~F.isnan("Delay")).select(
        "Battalion", F.year(d).alias("Year"), "Delay")
    return exact_percentiles(used, ["Battalion", "Year"], "Delay", [0.5, 0.9], ["p50", "p90"]).select(
        "Battalion", "Year", "n", "p50", "p90")


# ------------------------------------------------- DuckDB reference queries

NEIGHBORHOOD_CALL_COUNTS_SQL = "SELECT Neighborhood, count(*) AS n FROM fire_calls GROUP BY 1"

CITY_SPELLING_COUNTS_SQL = "SELECT City, count(*) AS n FROM fire_calls GROUP BY 1"

WEEKLY_CALL_COUNTS_SQL = CALL_DAYS + """
SELECT CAST(year(call_day) AS INT) AS Year, CAST(weekofyear(call_day) AS INT) AS Week, count(*) AS n
FROM calls GROUP BY 1, 2
"""

CALL_TYPE_YEAR_COUNTS_SQL = CALL_DAYS + """
SELECT CallType, CAST(year(call_day) AS INT) AS Year, count(*) AS n FROM calls GROUP BY 1, 2
"""

MONTHLY_FIRE_COUNTS_BY_YEAR_SQL = CALL_DAYS + """
SELECT Year, Month, n,
       row_number() OVER (PARTITION BY Year ORDER BY n DESC, Month) = 1 AS is_top
FROM (SELECT CAST(year(call_day) AS INT) AS Year, CAST(month(call_day) AS INT) AS Month, count(*) AS n
      FROM calls WHERE CallType LIKE '%Fire%' AND call_day IS NOT NULL GROUP BY 1, 2)
"""

BUSIEST_WEEK_FIRE_BY_YEAR_SQL = CALL_DAYS + """
SELECT Year, Week, n FROM (
  SELECT Year, Week, n, row_number() OVER (PARTITION BY Year ORDER BY n DESC, Week) AS rn
  FROM (SELECT CAST(year(call_day) AS INT) AS Year, CAST(weekofyear(call_day) AS INT) AS Week,
               count(*) AS n
        FROM calls WHERE CallType LIKE '%Fire%' AND call_day IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
"""

NEIGHBORHOOD_FIRE_RANK_BY_YEAR_SQL = CALL_DAYS + """
SELECT Year, Neighborhood, n, rank FROM (
  SELECT Year, Neighborhood, n, CAST(dense_rank() OVER (PARTITION BY Year ORDER BY n DESC) AS INT) AS rank
  FROM (SELECT CAST(year(call_day) AS INT) AS Year, Neighborhood, count(*) AS n
        FROM calls
        WHERE CallType LIKE '%Fire%' AND City IN ('SF', 'San Francisco') AND call_day IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 3
"""

TOP_CALL_TYPES_PER_NEIGHBORHOOD_SQL = """
SELECT Neighborhood, CallType, n, rank FROM (
  SELECT Neighborhood, CallType, n,
         CAST(dense_rank() OVER (PARTITION BY Neighborhood ORDER BY n DESC) AS INT) AS rank
  FROM (SELECT Neighborhood, CallType, count(*) AS n FROM fire_calls
        WHERE CallType IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

MAX_DELAY_BY_NEIGHBORHOOD_SQL = CALL_DAYS + """
SELECT Neighborhood, max(Delay) AS max_delay, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND City = 'San Francisco' GROUP BY 1
"""

MEAN_DELAY_BY_NEIGHBORHOOD_SQL = CALL_DAYS + """
SELECT Neighborhood, avg(CAST(Delay AS DOUBLE)) AS mean_delay, count(Delay) AS n_delay, count(*) AS n
FROM calls WHERE year(call_day) = 2018 AND City IN ('SF', 'San Francisco', 'SAN FRANCISCO') GROUP BY 1
"""

ALARMS_DELAY_CORR_BY_YEAR_SQL = CALL_DAYS + """
SELECT CAST(year(call_day) AS INT) AS Year,
       CASE WHEN count(*) < 2 OR var_pop(coalesce(CAST(NumAlarms AS DOUBLE), 0)) = 0
                 OR var_pop(coalesce(CAST(Delay AS DOUBLE), 0)) = 0 THEN NULL
            ELSE covar_pop(coalesce(CAST(NumAlarms AS DOUBLE), 0), coalesce(CAST(Delay AS DOUBLE), 0))
                 / sqrt(var_pop(coalesce(CAST(NumAlarms AS DOUBLE), 0))
                        * var_pop(coalesce(CAST(Delay AS DOUBLE), 0))) END AS corr,
       count(*) AS n
FROM calls WHERE call_day IS NOT NULL GROUP BY 1
"""

_CHECKED_COLUMNS = {
    "CallDate": "NOT (regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
                "AND try_strptime(CallDate, '%m/%d/%Y') IS NOT NULL)",
    "WatchDate": "NOT (regexp_full_match(WatchDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
                 "AND try_strptime(WatchDate, '%m/%d/%Y') IS NOT NULL)",
    "AvailableDtTm": "NOT (regexp_full_match(AvailableDtTm, "
                     "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)') "
                     "AND try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL)",
    "Delay": "(isnan(Delay) OR Delay < 0)",
}

CALLS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_CHECKED_COLUMNS[c]})" if c in _CHECKED_COLUMNS
       else "CAST(0 AS BIGINT)")
    + " AS n_bad, count(*) AS n_rows FROM fire_calls"
    for c in CALL_COLUMNS
)

DUPLICATE_ROWID_REPORT_SQL = """
SELECT RowID, sum(copies) AS n_rows, count(*) AS n_versions FROM (
  SELECT *, count(*) AS copies FROM fire_calls WHERE RowID IS NOT NULL GROUP BY ALL)
GROUP BY RowID HAVING sum(copies) > 1
"""

UNITS_PER_CALL_SQL = """
SELECT units, count(*) AS n_calls FROM (
  SELECT CallNumber, count(*) AS units FROM (SELECT DISTINCT * FROM fire_calls)
  WHERE CallNumber IS NOT NULL GROUP BY CallNumber)
GROUP BY units
"""

# Nearest-rank percentiles: the value at rank ceil(p * n), ascending.
DELAY_PERCENTILES_BY_BATTALION_SQL = CALL_DAYS + """
, used AS (
  SELECT Battalion, CAST(year(call_day) AS INT) AS Year, Delay,
         row_number() OVER (PARTITION BY Battalion, year(call_day) ORDER BY Delay) AS r,
         count(*) OVER (PARTITION BY Battalion, year(call_day)) AS n
  FROM calls WHERE call_day IS NOT NULL AND Delay IS NOT NULL AND NOT isnan(Delay))
SELECT Battalion, Year, max(n) AS n,
       max(Delay) FILTER (WHERE r = greatest(1, ceil(n * 0.5))) AS p50,
       max(Delay) FILTER (WHERE r = greatest(1, ceil(n * 0.9))) AS p90
FROM used GROUP BY Battalion, Year
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "neighborhood_call_counts": neighborhood_call_counts,
    "city_spelling_counts": city_spelling_counts,
    "weekly_call_counts": weekly_call_counts,
    "call_type_year_counts": call_type_year_counts,
    "monthly_fire_counts_by_year": monthly_fire_counts_by_year,
    "busiest_week_fire_by_year": busiest_week_fire_by_year,
    "neighborhood_fire_rank_by_year": neighborhood_fire_rank_by_year,
    "top_call_types_per_neighborhood": top_call_types_per_neighborhood,
    "max_delay_by_neighborhood": max_delay_by_neighborhood,
    "mean_delay_by_neighborhood": mean_delay_by_neighborhood,
    "alarms_delay_corr_by_year": alarms_delay_corr_by_year,
    "calls_quality_report": calls_quality_report,
    "duplicate_rowid_report": duplicate_rowid_report,
    "units_per_call": units_per_call,
    "approx_distinct_neighborhoods_per_call_type": approx_distinct_neighborhoods_per_call_type,
    "approx_delay_quantiles_by_neighborhood": approx_delay_quantiles_by_neighborhood,
    "approx_fire_neighborhood_counts": approx_fire_neighborhood_counts,
    "sampled_corr_matrix": sampled_corr_matrix,
    "delay_least_squares_fit": delay_least_squares_fit,
    "delay_percentiles_by_battalion": delay_percentiles_by_battalion,
    "monthly_calls_by_priority": monthly_calls_by_priority,
}

MONTHLY_CALLS_BY_PRIORITY_SQL = CALL_DAYS + """
SELECT CAST(year(call_day) AS INT) AS Year, CAST(month(call_day) AS INT) AS Month,
       count(*) FILTER (WHERE FinalPriority = 2) AS priority_2,
       count(*) FILTER (WHERE FinalPriority = 3) AS priority_3,
       count(*) FILTER (WHERE FinalPriority IS NULL OR FinalPriority NOT IN (2, 3)) AS priority_other
FROM calls WHERE call_day IS NOT NULL GROUP BY 1, 2
"""
