"""Storing calls: Parquet round trips, the year-partitioned archive and the
validated CSV ingest.

Writers return the stored folder read back.  Output paths come from the
caller; the ``(spark, tables_dir)`` entries take a fresh folder below the
cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, with_calendar
from sirenlake.schema import CALL_COLUMNS, CALLS_SCHEMA
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.calls import field_count, split_call_records
from sirenlake.sources.text import is_blank
from sirenlake.sources.parquet import read_parquet, read_year, write_by_year, write_new, write_overwrite
from sirenlake.streaming.common import (
    BATCH_COL,
    read_output,
    read_parquet_stream,
    run_until_drained,
    stored_table_glob,
)

YEAR = 2018
LISTED = ["CallNumber", "CallType", "CallDate", "City", "Neighborhood", "RowID", "Delay"]


def enrich_dates(calls: DataFrame) -> DataFrame:
    """Replace CallDate by its parsed date and add Year and Month."""
    return with_calendar(calls, "CallDate", parsed=None, week=False)


def with_calendar_keys(calls: DataFrame) -> DataFrame:
    """Add Year, Month and ISO Week of the parsed CallDate, keeping the text."""
    d = call_date(calls)
    return calls.withColumns({"Year": F.year(d), "Month": F.month(d), "Week": F.weekofyear(d)})


def archive_by_year(calls: DataFrame, path: str, year: int) -> DataFrame:
    """Write all calls with calendar keys split by Year, then read back one year."""
    write_by_year(with_calendar_keys(calls), path, "Year")
    return read_year(calls.sparkSession, path, year, "Year")


def scan_archived_days(
    calls: DataFrame, path: str, year: int, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Write all calls with their date as CallDay, split by Year; read the days of ``year`` from ``start`` to before ``end``.

    The year selects one folder, and the range of days reaches the Parquet scan
    as a pushed filter.
    """
    day = call_date(calls)
    write_by_year(calls.withColumns({"CallDay": day, "Year": F.year(day)}), path, "Year")
    in_range = (F.col("CallDay") >= F.lit(start)) & (F.col("CallDay") < F.lit(end))
    return read_year(calls.sparkSession, path, year, "Year").where(in_range)


def ingest_call_lines(lines: DataFrame, archive_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw CSV lines in one batch and store good rows and quarantined lines.

    Both folders are overwritten, so re-running the job after a stop leaves
    exactly one copy of every line.  ``ingest_call_lines_incremental`` is
    the resumable form for large feeds.
    """
    rows, quarantine = split_call_records(lines)
    write_overwrite(quarantine, quarantine_path)
    return write_overwrite(rows, archive_path)


def feed_file_report(lines: DataFrame, width: int = len(CALL_COLUMNS), header_lines: int = 1) -> DataFrame:
    """Per feed file: lines, blank lines, good records and records that would be quarantined.

    A record is good when it has exactly ``width`` fields.  One aggregate over
    the lines; a file's counts satisfy n_lines = header + blank + good + bad.
    """
    record = (F.col("line_no") > header_lines) & ~is_blank("line")
    nf = field_count("line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("line_no") > header_lines) & is_blank("line")).alias("n_blank"),
        F.count_if(record & (nf == width)).alias("n_good"),
        F.count_if(record & (nf != width)).alias("n_bad"),
    )


def ingest_call_lines_incremental(
    spark: SparkSession,
    folder: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate the raw-line files of ``folder`` incrementally; return the archive.

    The line files are read as a stream that processes what is present and
    stops.  Its checkpoint records which files are done, so a stopped job
    resumes with the files it had not finished; each batch writes its good
    rows and quarantined lines to folders named by batch id, which a
    replayed batch overwrites.  Lines are independent (each carries its
    file and line number), so any split of the files gives the same result.
    """
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder).schema
    lines = read_parquet_stream(spark, folder, schema, glob, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows, bad = split_call_records(batch)
        bad.write.mode("overwrite").parquet(f"{quarantine}/{BATCH_COL}={batch_id}")
        rows.write.mode("overwrite").parquet(f"{archive}/{BATCH_COL}={batch_id}")

    run_until_drained(lines.writeStream.foreachBatch(store), checkpoint)
    return read_output(spark, archive, CALLS_SCHEMA).select(*CALL_COLUMNS)


# ---------------------------------------------------------------- entries



def _calls(spark, tables_dir):
    return read_table(spark, tables_dir, "fire_calls")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored calls table read with its own names and types."""
    calls = read_parquet(spark, f"{tables_dir.rstrip('/')}/fire_calls.parquet")
    return calls.select(
        "CallNumber", "UnitID", "IncidentNumber", "CallType", "CallDate", "City",
        "Zipcode", "ALSUnit", "Neighborhood", "RowID", "Delay",
    )


def parquet_write_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls written to a new Parquet folder and read back."""
    return write_new(_calls(spark, tables_dir), new_output_path(spark, "calls-new")).select(*LISTED)


def parquet_write_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls written over a Parquet folder and read back."""
    return write_overwrite(_calls(spark, tables_dir), new_output_path(spark, "calls-overwrite")).select(*LISTED)


def parquet_roundtrip_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-enriched calls stored at a new path and reloaded."""
    stored = write_new(enrich_dates(_calls(spark, tables_dir)), new_output_path(spark, "calls-enriched"))
    return stored.select(*LISTED, "Year", "Month")


def parquet_roundtrip_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw calls table written over an archive and reloaded."""
    return write_overwrite(_calls(spark, tables_dir), new_output_path(spark, "calls-raw")).select(*LISTED)


def calls_archive_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls archived by Year; the 2018 folder read back."""
    stored = archive_by_year(_calls(spark, tables_dir), new_output_path(spark, "calls-by-year"), YEAR)
    return stored.select(*LISTED, "Year", "Month", "Week")


def fire_calls_by_year_archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls of the third quarter of 2018, read from an archive split by Year."""
    stored = scan_archived_days(
        _calls(spark, tables_dir), new_output_path(spark, "calls-by-day"), YEAR,
        datetime.date(YEAR, 7, 1), datetime.date(YEAR, 10, 1))
    return stored.select("CallNumber", "CallType", "CallDate", "CallDay", "City", "Neighborhood", "RowID", "Delay", "Year")


def calls_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw CSV calls feed validated into a typed archive, bad lines quarantined; resumable."""
    base = new_output_path(spark, "calls-ingest")
    return ingest_call_lines_incremental(
        spark, stored_table_glob(tables_dir, "call_csv_lines"), f"{base}/calls", f"{base}/quarantine",
        f"{base}/checkpoint",
    )


def feed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of each file of the CSV calls feed: blank, good and malformed records."""
    return feed_file_report(read_table(spark, tables_dir, "call_csv_lines"))


# ------------------------------------------------- DuckDB reference queries

PARQUET_SCAN_SQL = """
SELECT CallNumber, UnitID, IncidentNumber, CallType, CallDate, City, Zipcode, ALSUnit, Neighborhood,
       RowID, Delay FROM fire_calls
"""

PARQUET_WRITE_NEW_SQL = "SELECT CallNumber, CallType, CallDate, City, Neighborhood, RowID, Delay FROM fire_calls"
PARQUET_WRITE_OVERWRITE_SQL = PARQUET_WRITE_NEW_SQL
PARQUET_ROUNDTRIP_RAW_SQL = PARQUET_WRITE_NEW_SQL

PARQUET_ROUNDTRIP_ENRICHED_SQL = """
WITH calls AS (
  SELECT *, CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS call_day
  FROM fire_calls)
SELECT CallNumber, CallType, call_day AS CallDate, City, Neighborhood, RowID, Delay,
       CAST(year(call_day) AS INT) AS Year, CAST(month(call_day) AS INT) AS Month
FROM calls
"""

CALLS_ARCHIVE_BY_YEAR_SQL = """
WITH calls AS (
  SELECT *, CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS call_day
  FROM fire_calls)
SELECT CallNumber, CallType, CallDate, City, Neighborhood, RowID, Delay,
       CAST(year(call_day) AS INT) AS Year, CAST(month(call_day) AS INT) AS Month,
       CAST(weekofyear(call_day) AS INT) AS Week
FROM calls WHERE year(call_day) = 2018
"""

FIRE_CALLS_BY_YEAR_ARCHIVE_SCAN_SQL = """
WITH calls AS (
  SELECT *, CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS call_day
  FROM fire_calls)
SELECT CallNumber, CallType, CallDate, call_day AS CallDay, City, Neighborhood, RowID, Delay,
       CAST(year(call_day) AS INT) AS Year
FROM calls WHERE call_day >= DATE '2018-07-01' AND call_day < DATE '2018-10-01'
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "parquet_scan": parquet_scan,
    "parquet_write_new": parquet_write_new,
    "parquet_write_overwrite": parquet_write_overwrite,
    "parquet_roundtrip_enriched": parquet_roundtrip_enriched,
    "parquet_roundtrip_raw": parquet_roundtrip_raw,
    "calls_archive_by_year": calls_archive_by_year,
    "fire_calls_by_year_archive_scan": fire_calls_by_year_archive_scan,
    "calls_csv_ingest": calls_csv_ingest,
    "feed_quality_by_file": feed_quality_by_file,
}

# Fields are counted as commas outside double-quoted fields, plus one; a quote opens a field only at its start.
FEED_QUALITY_BY_FILE_SQL = """
WITH l AS (
  SELECT file_name, line_no, line,
         regexp_matches(line, '^\\s*$') AS blank,
         length(regexp_replace(line, '(^|,)"([^"]|"")*"', '\\1', 'g'))
           - length(replace(regexp_replace(line, '(^|,)"([^"]|"")*"', '\\1', 'g'), ',', '')) + 1 AS nf
  FROM call_csv_lines)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE line_no > 1 AND blank) AS n_blank,
       count(*) FILTER (WHERE line_no > 1 AND NOT blank AND nf = 28) AS n_good,
       count(*) FILTER (WHERE line_no > 1 AND NOT blank AND nf <> 28) AS n_bad
FROM l GROUP BY file_name
"""
