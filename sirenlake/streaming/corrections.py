"""A year-split archive of current records, kept up to date from a stream of arrivals.

Each batch rewrites only the years it touches: those of its own records and
those that hold an older version of them.  New files never replace old ones.
They go to a folder named by the batch, and a small table of year and batch,
written last, says which folder holds each year.  A batch that is replayed
after a stop starts from the table of the batch before it and overwrites its own
folders, so nothing is lost or applied twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.dates import call_date
from sirenlake.operators.versions import latest_versions
from sirenlake.session import new_output_path
from sirenlake.streaming.common import BATCH_COL, read_output, run_until_drained, stream_stored_table

# Stands for the part of records whose date does not parse.
NO_YEAR = -1
_PLACES = "year int, stored_by bigint"


def _part() -> Column:
    """The part of the archive that a record belongs to."""
    return F.coalesce("Year", F.lit(NO_YEAR))


class CurrentArchive:
    """The archive below ``path`` of the records of ``schema``; ``Year`` is added from CallDate."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = T.StructType([*schema.fields, T.StructField("Year", T.IntegerType())])

    def _places(self, batch_id: int) -> dict[int, int]:
        """Which batch stored each year, as of ``batch_id``."""
        table = read_output(self.spark, f"{self.path}/places/{BATCH_COL}={batch_id}", _PLACES)
        return {row["year"]: row["stored_by"] for row in table.collect()}

    def _read_years(self, places: dict[int, int]) -> DataFrame:
        """The stored records of some years, each from the folder that holds it."""
        parts = [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/records/{BATCH_COL}={batch_id}")
            .where(_part().isin([year for year, stored_by in places.items() if stored_by == batch_id]))
            for batch_id in sorted(set(places.values()))
        ]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], self.schema))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the archive up to date with the arrivals of one batch."""
        stored_changes = f"{self.path}/changes/{BATCH_COL}={batch_id}"
        latest_versions(batch).withColumn("Year", F.year(call_date(batch))).write.mode("overwrite").parquet(stored_changes)
        changes = self.spark.read.schema(self.schema).parquet(stored_changes)
        places = self._places(batch_id - 1)
        older = self._read_years(places).join(changes.select("RowID"), "RowID", "left_semi")
        touched = {row[0] for row in changes.select(_part()).union(older.select(_part())).distinct().collect()}
        stored = self._read_years({year: at for year, at in places.items() if year in touched})
        merged = latest_versions(stored.unionByName(changes))
        (merged.hint("rebalance", "Year").write.mode("overwrite").partitionBy("Year")
         .parquet(f"{self.path}/records/{BATCH_COL}={batch_id}"))
        places |= dict.fromkeys(touched, batch_id)
        self.spark.createDataFrame(sorted(places.items()), _PLACES).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/places/{BATCH_COL}={batch_id}")

    def read(self) -> DataFrame:
        """The archive as the last complete batch left it."""
        tables = read_output(self.spark, f"{self.path}/places", f"{_PLACES}, {BATCH_COL} bigint")
        last = tables.agg(F.max(BATCH_COL)).first()[0]
        return self._read_years({} if last is None else self._places(last))


def current_archive_writer(arrivals: DataFrame, archive: CurrentArchive) -> DataStreamWriter:
    """A stream writer that applies every batch of ``arrivals`` to the archive."""
    return arrivals.writeStream.foreachBatch(archive.apply)


def current_calls_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call records as received, kept as a year-split archive of their current versions."""
    base = new_output_path(spark, "current-calls")
    arrivals = stream_stored_table(spark, tables_dir, "call_arrivals")
    archive = CurrentArchive(spark, f"{base}/archive", arrivals.schema)
    run_until_drained(current_archive_writer(arrivals, archive), f"{base}/checkpoint")
    return archive.read().select(
        "ArrivalNo", "RowID", "CallNumber", "CallType", "CallDate", "CallFinalDisposition", "City", "Neighborhood",
        "Delay", "Year")


# ------------------------------------------------- DuckDB reference query

CURRENT_CALLS_ARCHIVE_JOB_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY RowID, CASE WHEN RowID IS NULL THEN ArrivalNo END ORDER BY ArrivalNo DESC) AS place
  FROM call_arrivals)
SELECT ArrivalNo, RowID, CallNumber, CallType, CallDate, CallFinalDisposition, City, Neighborhood, Delay,
       CAST(CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN year(try_strptime(CallDate, '%m/%d/%Y')) END AS INT) AS Year
FROM ranked WHERE place = 1
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {"current_calls_archive_job": current_calls_archive_job}
