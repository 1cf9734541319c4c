"""Projections, filters, sorts and derived columns.

Most are one or two Spark operators with the dispatch semantics spelled out
(exact text, NULL never matches, strict dates), so they compose with
``DataFrame.transform`` and Catalyst can push filters and column pruning
into the scan.  Positions along a sort use the distributed numbering of
``sirenlake.operators.ranking``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, call_in_year, parse_12h_timestamp, parse_date, with_calendar
from sirenlake.functions.predicates import FIRE_PATTERN, city_in, is_fire
from sirenlake.operators.ranking import group_count, top_rows, with_global_position, with_small_position
from sirenlake.operators.rows import drop_duplicate_rows as _drop_duplicate_rows
from sirenlake.plans.sql import CALL_DAYS
from sirenlake.schema import select_by_dtype
from sirenlake.session import read_table

YEAR = 2018


def select_by_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Columns by name, matched without regard to case, in the order asked.

    Output columns carry the table's own spelling.
    """
    lookup = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in lookup]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.select(*[lookup[n.lower()] for n in names])


def filter_sql(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate string is true (NULL drops the row).

    Column names in the predicate resolve as the session resolves them:
    without regard to case under Spark's default ``spark.sql.caseSensitive``.
    """
    return df.where(predicate)


def with_year(calls: DataFrame) -> DataFrame:
    """Add Year, the year of the strictly parsed CallDate (NULL if it does not parse)."""
    return calls.withColumn("Year", F.year(call_date(calls)))


def calls_by_delay(calls: DataFrame) -> DataFrame:
    """Every call with its position along Delay descending: NaN first, NULL last."""
    return with_global_position(calls, [F.desc_nulls_last("Delay")])


def neighborhoods_ranked(calls: DataFrame, year: int = YEAR) -> DataFrame:
    """Neighborhood counts of ``year`` with a total-order position (count desc, name asc, NULL first)."""
    counts = group_count(calls.where(call_in_year(calls, year)), "Neighborhood")
    ranked = with_global_position(counts, [F.desc("n"), F.asc_nulls_first("Neighborhood")])
    return ranked.select("Neighborhood", "n", F.col("position").cast("int").alias("position"))


def top_delays(calls: DataFrame, year: int = YEAR, k: int = 10) -> DataFrame:
    """The k calls of ``year`` with the largest Delay, with positions 1..k."""
    order = [F.desc_nulls_last("Delay"), F.asc_nulls_first("Neighborhood"), F.asc_nulls_first("RowID")]
    kept = calls.where(call_in_year(calls, year)).select("RowID", "Neighborhood", "Delay")
    return with_small_position(top_rows(kept, order, k), order).select(
        "RowID", "Neighborhood", "Delay", F.col("position").cast("int").alias("position")
    )


def parse_dates(calls: DataFrame) -> DataFrame:
    """The three text dates of a call as date, date and wall-clock timestamp."""
    return calls.select(
        "RowID",
        parse_date("CallDate").alias("CallDay"),
        parse_date("WatchDate").alias("WatchDay"),
        parse_12h_timestamp("AvailableDtTm").alias("AvailableAt"),
    )


def keep_where(calls: DataFrame, year: int | None = None, type_like: str | None = None,
               cities: str | Iterable[str] | None = None) -> DataFrame:
    """Conjunction of the optional year, call-type pattern and city predicates."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & call_in_year(calls, year)
    if type_like is not None:
        cond = cond & is_fire(type_like)
    if cities is not None:
        cond = cond & city_in(cities)
    return calls.where(cond)


# ---------------------------------------------------------------- entries



def _calls(spark, tables_dir):
    return read_table(spark, tables_dir, "fire_calls")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood, Delay and CallType asked for as 'neighborhood', 'delay', 'CallType'."""
    return select_by_name(_calls(spark, tables_dir), ["neighborhood", "delay", "CallType"])


def select_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the 32-bit integer and float columns, in schema order."""
    return select_by_dtype(_calls(spark, tables_dir))


def filter_sql_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls with derived Year filtered by the SQL text 'year = 2018'."""
    calls = with_year(_calls(spark, tables_dir))
    return filter_sql(calls, "year = 2018").select("RowID", "CallDate", "CallType", "Year")


def filter_city_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose City is exactly 'SAN FRANCISCO'."""
    calls = _calls(spark, tables_dir)
    return calls.where(city_in("SAN FRANCISCO")).select("RowID", "City", "Neighborhood", "CallDate")


def filter_city_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose City is exactly 'SF' or 'San Francisco'."""
    calls = _calls(spark, tables_dir)
    return calls.where(city_in(["SF", "San Francisco"])).select("RowID", "City", "Neighborhood", "CallDate")


def filter_fire_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire calls: CallType LIKE '%Fire%' (case-sensitive)."""
    return _calls(spark, tables_dir).where(is_fire(FIRE_PATTERN)).select("RowID", "CallType", "CallDate")


def filter_year_and_fire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2018 fire calls from 'SF' or 'San Francisco'."""
    kept = keep_where(_calls(spark, tables_dir), YEAR, FIRE_PATTERN, ["SF", "San Francisco"])
    return kept.select("RowID", "CallType", "CallDate", "City", "Neighborhood")


def filter_call_type_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls with a CallType (empty text counts as present)."""
    return _calls(spark, tables_dir).where(F.col("CallType").isNotNull()).select("RowID", "CallType")


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct full row once."""
    return _drop_duplicate_rows(_calls(spark, tables_dir), [
        "CallNumber", "UnitID", "CallType", "CallDate", "CallFinalDisposition",
        "City", "Neighborhood", "RowID", "Delay",
    ])


def calls_sorted_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All calls with their position along Delay, slowest first."""
    return calls_by_delay(_calls(spark, tables_dir).select("RowID", "Delay"))


def neighborhoods_by_count_then_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2018 neighborhoods by count descending, then name (NULL first), with position."""
    return neighborhoods_ranked(_calls(spark, tables_dir), YEAR)


def top_rows_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten 2018 calls with the largest Delay."""
    return top_delays(_calls(spark, tables_dir), YEAR, 10)


def limit_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any twenty calls, untruncated."""
    calls = _calls(spark, tables_dir)
    return calls.select("RowID", "CallType", "CallDate", "Neighborhood", "Delay").limit(20)


def derive_calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call with its parsed date, Year, Month and ISO Week."""
    enriched = with_calendar(_calls(spark, tables_dir), parsed="CallDateParsed")
    return enriched.select("RowID", "CallDate", "CallDateParsed", "Year", "Month", "Week")


def parse_date_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CallDate and WatchDate as dates, AvailableDtTm as a wall-clock timestamp."""
    return parse_dates(_calls(spark, tables_dir))


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call timestamps turned into calendar dates, with the ISO week; the time of day is dropped.

    Timestamps carry no time zone, so the session's zone can't shift a day.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    timed = _calls(spark, tables_dir).withColumn("day", parse_date("CallDate")).select(
        "RowID", midnight.alias("CallDate"), parse_12h_timestamp("AvailableDtTm").alias("available"))
    day = call_date(timed)
    return timed.select(
        "RowID", "CallDate", day.alias("CallDay"), F.weekofyear(day).alias("Week"), F.to_date("available").alias("AvailableDay"))


# ------------------------------------------------- DuckDB reference queries

TIMESTAMP_TO_DATE_SQL = CALL_DAYS + """
SELECT RowID, CAST(call_day AS TIMESTAMP) AS CallDate, CAST(call_day AS DATE) AS CallDay,
       CAST(weekofyear(call_day) AS INT) AS Week,
       CASE WHEN regexp_full_match(AvailableDtTm, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M')
            THEN CAST(try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') AS DATE) END AS AvailableDay
FROM calls
"""

SELECT_COLUMNS_SQL = "SELECT Neighborhood, Delay, CallType FROM fire_calls"

SELECT_NUMERIC_COLUMNS_SQL = """
SELECT CallNumber, IncidentNumber, Zipcode, FinalPriority, NumAlarms,
       UnitSequenceInCallDispatch, Delay FROM fire_calls
"""

FILTER_SQL_YEAR_SQL = CALL_DAYS + """
SELECT RowID, CallDate, CallType, CAST(year(call_day) AS INT) AS Year FROM calls
WHERE year(call_day) = 2018
"""

FILTER_CITY_EQUALS_SQL = """
SELECT RowID, City, Neighborhood, CallDate FROM fire_calls WHERE City = 'SAN FRANCISCO'
"""

FILTER_CITY_IN_SQL = """
SELECT RowID, City, Neighborhood, CallDate FROM fire_calls WHERE City IN ('SF', 'San Francisco')
"""

FILTER_FIRE_LIKE_SQL = "SELECT RowID, CallType, CallDate FROM fire_calls WHERE CallType LIKE '%Fire%'"

FILTER_YEAR_AND_FIRE_SQL = CALL_DAYS + """
SELECT RowID, CallType, CallDate, City, Neighborhood FROM calls
WHERE year(call_day) = 2018 AND CallType LIKE '%Fire%' AND City IN ('SF', 'San Francisco')
"""

FILTER_CALL_TYPE_NOT_NULL_SQL = "SELECT RowID, CallType FROM fire_calls WHERE CallType IS NOT NULL"

DROP_DUPLICATE_ROWS_SQL = """
SELECT CallNumber, UnitID, CallType, CallDate, CallFinalDisposition, City, Neighborhood, RowID, Delay
FROM (SELECT DISTINCT * FROM fire_calls)
"""

NEIGHBORHOODS_BY_COUNT_THEN_NAME_SQL = CALL_DAYS + """
SELECT Neighborhood, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Neighborhood ASC NULLS FIRST) AS INT) AS position
FROM calls WHERE year(call_day) = 2018 GROUP BY Neighborhood
"""

TOP_ROWS_BY_DELAY_SQL = CALL_DAYS + """
SELECT RowID, Neighborhood, Delay,
       CAST(row_number() OVER (ORDER BY Delay DESC NULLS LAST, Neighborhood ASC NULLS FIRST,
                                        RowID ASC NULLS FIRST) AS INT) AS position
FROM calls WHERE year(call_day) = 2018
ORDER BY position LIMIT 10
"""

DERIVE_CALENDAR_COLUMNS_SQL = CALL_DAYS + """
SELECT RowID, CallDate, call_day AS CallDateParsed, CAST(year(call_day) AS INT) AS Year,
       CAST(month(call_day) AS INT) AS Month, CAST(weekofyear(call_day) AS INT) AS Week
FROM calls
"""

PARSE_DATE_FIELDS_SQL = """
SELECT RowID,
  CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS CallDay,
  CASE WHEN regexp_full_match(WatchDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(WatchDate, '%m/%d/%Y') AS DATE) END AS WatchDay,
  CASE WHEN regexp_full_match(AvailableDtTm, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
       THEN try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') END AS AvailableAt
FROM fire_calls
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "timestamp_to_date": timestamp_to_date,
    "select_columns": select_columns,
    "select_numeric_columns": select_numeric_columns,
    "filter_sql_year": filter_sql_year,
    "filter_city_equals": filter_city_equals,
    "filter_city_in": filter_city_in,
    "filter_fire_like": filter_fire_like,
    "filter_year_and_fire": filter_year_and_fire,
    "filter_call_type_not_null": filter_call_type_not_null,
    "drop_duplicate_rows": drop_duplicate_rows,
    "calls_sorted_by_delay": calls_sorted_by_delay,
    "neighborhoods_by_count_then_name": neighborhoods_by_count_then_name,
    "top_rows_by_delay": top_rows_by_delay,
    "limit_preview": limit_preview,
    "derive_calendar_columns": derive_calendar_columns,
    "parse_date_fields": parse_date_fields,
}
