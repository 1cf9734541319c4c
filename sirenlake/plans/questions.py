"""The dispatch questions: call types, busiest month, week and neighborhood,
slowest response, cities, call-type frequencies and correlations.

Each question is one function whose arguments express the different
definitions in use (parsed year or year in the raw text, every call or fire
calls only, which city spellings count).  Ties always go to the smaller key
with NULL first, and an empty selection returns an empty DataFrame with the
usual columns.  "Fire" means the call type contains ``Fire`` (case-sensitive).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, call_in_year
from sirenlake.functions.predicates import FIRE_PATTERN, city_in, is_fire, text_contains
from sirenlake.functions.stats import pearson
from sirenlake.operators.correlation import corr_matrix
from sirenlake.operators.ranking import top_groups, top_rows, with_global_position
from sirenlake.plans.sql import CALL_DAYS
from sirenlake.session import read_table

YEAR = 2018
SF_ALIASES = ("SF", "San Francisco")


def _year_condition(calls: DataFrame, year: int, year_match: str):
    if year_match == "date":
        return call_in_year(calls, year)
    if year_match == "text":
        return text_contains("CallDate", str(year))
    raise ValueError(f"year_match must be 'date' or 'text', not {year_match!r}")


def call_types(calls: DataFrame, year: int = YEAR, year_match: str = "date") -> DataFrame:
    """Distinct CallType values (NULL included) among calls of ``year``.

    ``year_match="date"`` keeps calls whose parsed date is in the year;
    ``"text"`` keeps calls whose raw CallDate text contains the year, so
    malformed dates of that year match too.
    """
    return calls.where(_year_condition(calls, year, year_match)).select("CallType").distinct()


def busiest_month(
    calls: DataFrame,
    year: int = YEAR,
    type_like: str | None = None,
    year_match: str = "date",
    k: int = 1,
) -> DataFrame:
    """``Month, n``: the month(s) with most calls in ``year``.

    With ``year_match="text"`` a date that does not parse forms a NULL month.
    """
    cond = _year_condition(calls, year, year_match)
    if type_like:
        cond = cond & is_fire(type_like)
    months = calls.where(cond).select(F.month(call_date(calls)).alias("Month"))
    return top_groups(months, "Month", k)


def busiest_neighborhood(
    calls: DataFrame,
    year: int = YEAR,
    cities: str | Iterable[str] = SF_ALIASES,
    type_like: str | None = None,
    k: int = 1,
) -> DataFrame:
    """``Neighborhood, n``: the neighborhood(s) with most calls in ``year`` for the given city spellings."""
    cond = call_in_year(calls, year) & city_in(cities)
    if type_like:
        cond = cond & is_fire(type_like)
    return top_groups(calls.where(cond).select("Neighborhood"), "Neighborhood", k)


def slowest_response(
    calls: DataFrame, year: int = YEAR, cities: str | Iterable[str] = "San Francisco", k: int = 1
) -> DataFrame:
    """``Neighborhood, Delay`` of the single largest Delay in ``year`` (not a mean).

    NaN ranks above every number and NULL below; equal delays go to the NULL
    neighborhood first, then the smallest name.
    """
    kept = calls.where(call_in_year(calls, year) & city_in(cities)).select("Neighborhood", "Delay")
    return top_rows(kept, [F.desc_nulls_last("Delay"), F.asc_nulls_first("Neighborhood")], k)


def busiest_week(calls: DataFrame, year: int = YEAR, type_like: str | None = None, k: int = 1) -> DataFrame:
    """``Week, n``: the ISO week(s) with most calls in calendar ``year``.

    The calendar-year filter is paired with the ISO week number, so 31
    December can count in week 1 together with early January.
    """
    d = call_date(calls)
    cond = call_in_year(calls, year)
    if type_like:
        cond = cond & is_fire(type_like)
    return top_groups(calls.where(cond).select(F.weekofyear(d).alias("Week")), "Week", k)


def distinct_values(calls: DataFrame, column: str) -> DataFrame:
    """Every distinct value of ``column`` (NULL kept once), uncut."""
    return calls.select(column).distinct()


def call_type_frequency(calls: DataFrame) -> DataFrame:
    """``CallType, n, position`` over non-NULL types, most frequent first (ties by type)."""
    counts = calls.where(F.col("CallType").isNotNull()).groupBy("CallType").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_global_position(counts, [F.desc("n"), F.asc("CallType")])
    return ranked.select("CallType", "n", F.col("position").cast("int").alias("position"))


def correlation(calls: DataFrame, x: str = "NumAlarms", y: str = "Delay", nulls: str = "zero") -> DataFrame:
    """One row, ``corr``: Pearson coefficient of ``x`` and ``y`` over all rows."""
    return calls.agg(pearson(x, y, nulls).alias("corr"))


# ---------------------------------------------------------------- entries



def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fire_calls")


def call_types_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct call types of 2018 calls by parsed date."""
    return call_types(_calls(spark, tables_dir), YEAR)


def call_types_in_year_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct call types of calls whose date text contains 2018."""
    return call_types(_calls(spark, tables_dir), YEAR, year_match="text")


def busiest_month_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month of 2018 with most calls of any type."""
    return busiest_month(_calls(spark, tables_dir), YEAR)


def busiest_month_fire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month of 2018 with most fire calls."""
    return busiest_month(_calls(spark, tables_dir), YEAR, FIRE_PATTERN)


def busiest_month_fire_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month with most fire calls whose date text contains 2018; unparsable dates form a NULL month."""
    return busiest_month(_calls(spark, tables_dir), YEAR, FIRE_PATTERN, year_match="text")


def top_neighborhood_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood with most 2018 calls for the spelling 'SAN FRANCISCO'."""
    return busiest_neighborhood(_calls(spark, tables_dir), YEAR, "SAN FRANCISCO")


def top_neighborhood_fire_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood with most 2018 fire calls, city 'SF' or 'San Francisco'."""
    return busiest_neighborhood(_calls(spark, tables_dir), YEAR, SF_ALIASES, FIRE_PATTERN)


def top_neighborhood_fire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood with most 2018 fire calls, city exactly 'San Francisco'."""
    return busiest_neighborhood(_calls(spark, tables_dir), YEAR, "San Francisco", FIRE_PATTERN)


def top_neighborhood_tiebreak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood with most 2018 calls for 'SAN FRANCISCO', ties alphabetical (Delay unread)."""
    return busiest_neighborhood(_calls(spark, tables_dir), YEAR, "SAN FRANCISCO")


def slowest_response_2018(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood and Delay of the slowest 2018 response in 'San Francisco'."""
    return slowest_response(_calls(spark, tables_dir), YEAR, "San Francisco")


def busiest_week_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week of 2018 with most calls."""
    return busiest_week(_calls(spark, tables_dir), YEAR)


def busiest_week_fire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week of 2018 with most fire calls."""
    return busiest_week(_calls(spark, tables_dir), YEAR, FIRE_PATTERN)


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of City, NULL included."""
    return distinct_values(_calls(spark, tables_dir), "City")


def call_type_frequency_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per non-NULL call type over all years, with position."""
    return call_type_frequency(_calls(spark, tables_dir))


def alarms_delay_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of NumAlarms and Delay, NULL read as 0."""
    return correlation(_calls(spark, tables_dir), "NumAlarms", "Delay")


def numeric_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 21 pairs of int/float call columns, NULL read as 0, one scan."""
    return corr_matrix(_calls(spark, tables_dir))


def numeric_corr_matrix_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 21 pairs, using only rows where both values are present."""
    return corr_matrix(_calls(spark, tables_dir), nulls="drop")


def flagship_fire_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five San Francisco neighborhoods with most 2018 fire calls ('SF' or 'San Francisco')."""
    return busiest_neighborhood(_calls(spark, tables_dir), YEAR, SF_ALIASES, FIRE_PATTERN, k=5)


# ------------------------------------------------- DuckDB reference queries

CALL_TYPES_IN_YEAR_SQL = CALL_DAYS + """
SELECT DISTINCT CallType FROM calls
WHERE call_day >= DATE '2018-01-01' AND call_day < DATE '2019-01-01'
"""

CALL_TYPES_IN_YEAR_TEXT_SQL = """
SELECT DISTINCT CallType FROM fire_calls WHERE CallDate LIKE '%2018%'
"""

BUSIEST_MONTH_ALL_SQL = CALL_DAYS + """
SELECT CAST(month(call_day) AS INT) AS Month, count(*) AS n FROM calls
WHERE year(call_day) = 2018
GROUP BY 1 ORDER BY n DESC, Month ASC NULLS FIRST LIMIT 1
"""

BUSIEST_MONTH_FIRE_SQL = CALL_DAYS + """
SELECT CAST(month(call_day) AS INT) AS Month, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND CallType LIKE '%Fire%'
GROUP BY 1 ORDER BY n DESC, Month ASC NULLS FIRST LIMIT 1
"""

BUSIEST_MONTH_FIRE_TEXT_SQL = CALL_DAYS + """
SELECT CAST(month(call_day) AS INT) AS Month, count(*) AS n FROM calls
WHERE CallDate LIKE '%2018%' AND CallType LIKE '%Fire%'
GROUP BY 1 ORDER BY n DESC, Month ASC NULLS FIRST LIMIT 1
"""

TOP_NEIGHBORHOOD_ALL_SQL = CALL_DAYS + """
SELECT Neighborhood, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND City = 'SAN FRANCISCO'
GROUP BY 1 ORDER BY n DESC, Neighborhood ASC NULLS FIRST LIMIT 1
"""

TOP_NEIGHBORHOOD_FIRE_ALIASES_SQL = CALL_DAYS + """
SELECT Neighborhood, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND CallType LIKE '%Fire%' AND City IN ('SF', 'San Francisco')
GROUP BY 1 ORDER BY n DESC, Neighborhood ASC NULLS FIRST LIMIT 1
"""

TOP_NEIGHBORHOOD_FIRE_SQL = CALL_DAYS + """
SELECT Neighborhood, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND CallType LIKE '%Fire%' AND City = 'San Francisco'
GROUP BY 1 ORDER BY n DESC, Neighborhood ASC NULLS FIRST LIMIT 1
"""

SLOWEST_RESPONSE_SQL = CALL_DAYS + """
SELECT Neighborhood, Delay FROM calls
WHERE year(call_day) = 2018 AND City = 'San Francisco'
ORDER BY Delay DESC NULLS LAST, Neighborhood ASC NULLS FIRST LIMIT 1
"""

BUSIEST_WEEK_ALL_SQL = CALL_DAYS + """
SELECT CAST(weekofyear(call_day) AS INT) AS Week, count(*) AS n FROM calls
WHERE year(call_day) = 2018
GROUP BY 1 ORDER BY n DESC, Week ASC LIMIT 1
"""

BUSIEST_WEEK_FIRE_SQL = CALL_DAYS + """
SELECT CAST(weekofyear(call_day) AS INT) AS Week, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND CallType LIKE '%Fire%'
GROUP BY 1 ORDER BY n DESC, Week ASC LIMIT 1
"""

DISTINCT_CITIES_SQL = "SELECT DISTINCT City FROM fire_calls"

CALL_TYPE_FREQUENCY_SQL = """
SELECT CallType, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CallType) AS INT) AS position
FROM fire_calls WHERE CallType IS NOT NULL GROUP BY CallType
"""

# Pearson coefficient with NULL read as 0; NULL where a variance is zero or
# there are fewer than two rows.
ALARMS_DELAY_CORR_SQL = """
WITH v AS (
  SELECT coalesce(CAST(NumAlarms AS DOUBLE), 0) AS x, coalesce(CAST(Delay AS DOUBLE), 0) AS y
  FROM fire_calls)
SELECT CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
            ELSE covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS corr
FROM v
"""

NUMERIC_COLUMNS = (
    "CallNumber", "IncidentNumber", "Zipcode", "FinalPriority",
    "NumAlarms", "UnitSequenceInCallDispatch", "Delay",
)


def _corr_pairs_sql(null_as_zero: bool) -> str:
    parts = []
    for i, a in enumerate(NUMERIC_COLUMNS):
        for b in NUMERIC_COLUMNS[i + 1:]:
            if null_as_zero:
                x = f"coalesce(CAST({a} AS DOUBLE), 0)"
                y = f"coalesce(CAST({b} AS DOUBLE), 0)"
                src = "fire_calls"
            else:
                x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
                src = f"fire_calls WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN count(*) < 2 OR var_pop({x}) = 0 OR var_pop({y}) = 0 THEN NULL "
                f"ELSE covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y})) END AS corr FROM {src}"
            )
    return "\nUNION ALL\n".join(parts)


NUMERIC_CORR_MATRIX_SQL = _corr_pairs_sql(null_as_zero=True)
NUMERIC_CORR_MATRIX_DROP_NULLS_SQL = _corr_pairs_sql(null_as_zero=False)

FLAGSHIP_FIRE_NEIGHBORHOODS_SQL = CALL_DAYS + """
SELECT Neighborhood, count(*) AS n FROM calls
WHERE year(call_day) = 2018 AND CallType LIKE '%Fire%' AND City IN ('SF', 'San Francisco')
GROUP BY 1 ORDER BY n DESC, Neighborhood ASC NULLS FIRST LIMIT 5
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "call_types_in_year": call_types_in_year,
    "call_types_in_year_text": call_types_in_year_text,
    "busiest_month_all": busiest_month_all,
    "busiest_month_fire": busiest_month_fire,
    "busiest_month_fire_text": busiest_month_fire_text,
    "top_neighborhood_all": top_neighborhood_all,
    "top_neighborhood_fire_aliases": top_neighborhood_fire_aliases,
    "top_neighborhood_fire": top_neighborhood_fire,
    "top_neighborhood_tiebreak": top_neighborhood_tiebreak,
    "slowest_response": slowest_response_2018,
    "busiest_week_all": busiest_week_all,
    "busiest_week_fire": busiest_week_fire,
    "distinct_cities": distinct_cities,
    "call_type_frequency": call_type_frequency_all,
    "alarms_delay_corr": alarms_delay_corr,
    "numeric_corr_matrix": numeric_corr_matrix,
    "numeric_corr_matrix_drop_nulls": numeric_corr_matrix_drop_nulls,
    "flagship_fire_neighborhoods": flagship_fire_neighborhoods,
}
