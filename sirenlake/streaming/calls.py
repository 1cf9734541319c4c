"""Streaming jobs over call records: archive, running counts, dedup, weekly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.dates import call_date
from sirenlake.functions.predicates import FIRE_PATTERN, is_fire
from sirenlake.operators.rows import row_fingerprint
from sirenlake.session import new_output_path
from sirenlake.streaming.common import (
    latest_per_key,
    read_output,
    run_until_drained,
    stream_stored_table,
    write_batch_folder,
)

LISTED = ["CallNumber", "CallType", "CallDate", "City", "Neighborhood", "RowID", "Delay"]


def archive_writer(calls: DataFrame, archive: str) -> DataStreamWriter:
    """A stream writer appending every arriving row to a Parquet archive.

    The file sink records each committed batch in its log, and readers of
    the folder see only committed files, so a restart repeats nothing.
    Start it with a checkpoint location and any trigger.
    """
    return calls.writeStream.format("parquet").option("path", archive).outputMode("append")


def archive_stream(calls: DataFrame, archive: str, checkpoint: str) -> DataFrame:
    """Drain the stream into the archive; return the archive."""
    run_until_drained(archive_writer(calls, archive), checkpoint)
    return read_output(calls.sparkSession, archive, calls.schema)


def running_counts_writer(calls: DataFrame, keys: list[str], out: str) -> DataStreamWriter:
    """A stream writer keeping running row counts per key in checkpointed state.

    Each micro-batch emits only the keys it changed (update mode) into its
    own folder, which a replay overwrites; ``latest_per_key`` reads the
    current totals.  No watermark: late rows always count.
    """
    counts = calls.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.writeStream.outputMode("update").foreachBatch(write_batch_folder(out))


def running_counts(calls: DataFrame, keys: list[str], out: str, checkpoint: str) -> DataFrame:
    """Drain the stream into running counts; return the current totals."""
    writer = running_counts_writer(calls, keys, out)
    run_until_drained(writer, checkpoint)
    schema = calls.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).schema
    return latest_per_key(calls.sparkSession, out, keys, ["n"], schema)


def distinct_writer(calls: DataFrame, out: str) -> DataStreamWriter:
    """A stream writer emitting each distinct full row once across the whole stream.

    The state store remembers the 16-byte fingerprint of every row seen,
    not the row itself, which keeps state a small fraction of the data
    (RocksDB is recommended for large state).  The emitted rows are whole;
    the file sink makes each emitted batch exactly-once.
    """
    keyed = calls.withColumn("_sl_row_key", row_fingerprint(calls))
    distinct = keyed.dropDuplicates(["_sl_row_key"]).drop("_sl_row_key")
    return distinct.writeStream.format("parquet").option("path", out).outputMode("append")


def distinct_stream(calls: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Drain the stream through the dedup; return the distinct rows emitted."""
    run_until_drained(distinct_writer(calls, out), checkpoint)
    return read_output(calls.sparkSession, out, calls.schema)


def weekly_windows_writer(calls: DataFrame, out: str, lateness: str = "14 days",
                          type_like: str | None = FIRE_PATTERN) -> DataStreamWriter:
    """A stream writer of fire calls per Monday-to-Sunday week, closed after ``lateness``.

    Event time is the call date at midnight UTC.  A week is emitted once the
    watermark (latest date seen minus ``lateness``) passes its end; rows for
    a week already closed are dropped.  Weeks still open when the input is
    drained stay in state until later data closes them.
    """
    if type_like:
        calls = calls.where(is_fire(type_like))
    d = call_date(calls)
    events = calls.where(d.isNotNull()).select(
        F.timestamp_seconds(F.unix_date(d).cast("long") * 86400).alias("event_time")
    )
    # 1970-01-01 was a Thursday, so windows offset by four days start on Monday.
    weeks = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "7 days", "7 days", "4 days").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            # From epoch seconds, not to_date(), which would read the UTC
            # midnight in the session time zone and could shift the day.
            F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("week_start"),
            F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int") + 6).alias("week_end"),
            "n",
        )
    )
    return weeks.writeStream.format("parquet").option("path", out).outputMode("append")


def weekly_windows(calls: DataFrame, out: str, checkpoint: str, lateness: str = "14 days",
                   type_like: str | None = FIRE_PATTERN) -> DataFrame:
    """Drain the stream into closed weekly counts; return the weeks emitted so far."""
    run_until_drained(weekly_windows_writer(calls, out, lateness, type_like), checkpoint)
    return read_output(calls.sparkSession, out, "week_start date, week_end date, n bigint")


# ---------------------------------------------------------------- entries



def _stream(spark, tables_dir):
    return stream_stored_table(spark, tables_dir, "fire_calls")


def stream_calls_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table streamed into a Parquet archive."""
    base = new_output_path(spark, "stream-archive")
    return archive_stream(_stream(spark, tables_dir), f"{base}/archive", f"{base}/checkpoint").select(*LISTED)


def stream_fire_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running fire-call counts per (Year, Month) of the parsed call date."""
    calls = _stream(spark, tables_dir)
    d = call_date(calls)
    fires = calls.where(is_fire(FIRE_PATTERN) & d.isNotNull()).select(
        F.year(d).alias("Year"), F.month(d).alias("Month")
    )
    base = new_output_path(spark, "stream-fire-months")
    return running_counts(fires, ["Year", "Month"], f"{base}/updates", f"{base}/checkpoint")


def stream_call_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running call counts per non-NULL call type."""
    calls = _stream(spark, tables_dir).where(F.col("CallType").isNotNull()).select("CallType")
    base = new_output_path(spark, "stream-call-types")
    return running_counts(calls, ["CallType"], f"{base}/updates", f"{base}/checkpoint")


def stream_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct full call row once, across the stream."""
    base = new_output_path(spark, "stream-distinct")
    out = distinct_stream(_stream(spark, tables_dir), f"{base}/rows", f"{base}/checkpoint")
    return out.select(
        "CallNumber", "CallType", "CallDate", "CallFinalDisposition", "City", "Neighborhood", "RowID", "Delay"
    )


def stream_weekly_fire_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly fire-call counts, each week closed two weeks after its end."""
    base = new_output_path(spark, "stream-weekly")
    return weekly_windows(_stream(spark, tables_dir), f"{base}/weeks", f"{base}/checkpoint")


# ------------------------------------------------- DuckDB reference queries

STREAM_CALLS_ARCHIVE_SQL = "SELECT CallNumber, CallType, CallDate, City, Neighborhood, RowID, Delay FROM fire_calls"

STREAM_FIRE_MONTH_COUNTS_SQL = """
WITH calls AS (
  SELECT *, CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS call_day
  FROM fire_calls)
SELECT CAST(year(call_day) AS INT) AS Year, CAST(month(call_day) AS INT) AS Month, count(*) AS n
FROM calls WHERE CallType LIKE '%Fire%' AND call_day IS NOT NULL GROUP BY 1, 2
"""

STREAM_CALL_TYPE_FREQUENCY_SQL = """
SELECT CallType, count(*) AS n FROM fire_calls WHERE CallType IS NOT NULL GROUP BY 1
"""

STREAM_DISTINCT_ROWS_SQL = """
SELECT CallNumber, CallType, CallDate, CallFinalDisposition, City, Neighborhood, RowID, Delay
FROM (SELECT DISTINCT * FROM fire_calls)
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "stream_calls_archive": stream_calls_archive,
    "stream_fire_month_counts": stream_fire_month_counts,
    "stream_call_type_frequency": stream_call_type_frequency,
    "stream_distinct_rows": stream_distinct_rows,
    "stream_weekly_fire_windows": stream_weekly_fire_windows,
}
