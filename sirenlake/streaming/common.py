"""Stream sources, draining runs and per-batch result folders."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_COL = "batch_id"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_stored_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The stored table ``name`` of ``tables_dir`` read as a stream, be it one file or a folder of parts."""
    table = stored_table_glob(tables_dir, name)
    return read_parquet_stream(spark, table, spark.read.parquet(table).schema, None, max_files_per_trigger)


def stored_table_glob(tables_dir: str, name: str) -> str:
    """The path of a stored table as a glob, which streams accept for a single file as for a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start with ``availableNow``, process everything present, wait for the stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch_folder(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    A replayed batch id overwrites its own folder, so replays after a
    restart leave exactly one copy of every batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream's output folder, or an empty table of ``schema`` if no batch ever wrote one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str], schema=None) -> DataFrame:
    """Compact update-mode output: for each key, the values of its latest batch."""
    if schema is not None:
        empty = spark.createDataFrame([], schema)
        updates = read_output(spark, path, empty.withColumn(BATCH_COL, F.lit(0)).schema)
    else:
        updates = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_sl_latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_sl_latest.{v}").alias(v) for v in values])
