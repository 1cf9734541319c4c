"""Streaming ingest of the CSV calls feed.

Feed files land in a folder over time, in any order.  Each micro-batch
takes new files, numbers their lines, validates every record
(exactly 28 fields), and writes good rows and quarantined lines to a folder
per batch id.  The file source's checkpoint remembers which files were
taken and a replayed batch overwrites its own folders, so the archive holds
every good line exactly once however often the job restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.schema import CALL_COLUMNS, CALLS_SCHEMA
from sirenlake.sources.calls import split_call_records
from sirenlake.sources.text import LINE_OPTIONS, number_lines
from sirenlake.streaming.common import BATCH_COL, read_output, run_until_drained


def read_feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of new feed files as a stream (``value`` plus ``_metadata``)."""
    reader = spark.readStream.options(**LINE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select("value", "_metadata")


def feed_ingest_writer(
    spark: SparkSession,
    source: str,
    archive: str,
    quarantine: str,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """A stream writer validating new feed files into the archive and quarantine.

    Start it with a checkpoint location and any trigger (a processing-time
    trigger for a standing ingest).
    """
    files = read_feed_stream(spark, source, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows, bad = split_call_records(number_lines(batch))
        bad.write.mode("overwrite").parquet(f"{quarantine}/{BATCH_COL}={batch_id}")
        rows.write.mode("overwrite").parquet(f"{archive}/{BATCH_COL}={batch_id}")

    return files.writeStream.foreachBatch(store)


def ingest_feed_stream(
    spark: SparkSession,
    source: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the feed ingest until every present file is taken; return the archive."""
    writer = feed_ingest_writer(spark, source, archive, quarantine, max_files_per_trigger)
    run_until_drained(writer, checkpoint)
    return read_feed_archive(spark, archive)


def read_feed_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The ingested calls, without the batch folders' column (empty before any file arrives)."""
    return read_output(spark, archive, CALLS_SCHEMA).select(*CALL_COLUMNS)
