"""Corrections that reach dispatch records of a period already closed, reported as they arrive.

A correction is a record that an earlier one (by arrival number) has the row id
of.  It is late if calls of a day more than ``closes_after`` days later had
arrived before it.  Records may be delivered in any order, so either fact can
come to light after the correction itself.  Both only ever turn true, which lets
every batch report what has become late and never look at it again:

* a running aggregate keeps the least number and the count of deliveries for each row
  id, and nothing else of the records.  Records of a batch with a greater number are
  corrections.  Older records are read again only where a batch brought an earlier
  version of them;
* a small table with one row per calendar day says from which arrival number on
  corrections to that day are late.  Corrections of older batches are read again
  only where a batch moved that number.

A batch that is replayed after a stop starts from the day table of the batch
before it and overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sirenlake.functions.dates import call_date
from sirenlake.session import new_output_path
from sirenlake.streaming.common import BATCH_COL, read_output, run_until_drained, stream_stored_table

_RECORD = ["ArrivalNo", "RowID", "CallNumber", "CallType", "CallDay", "Delay"]
_REPORT = "ArrivalNo bigint, RowID string, CallNumber int, CallType string, CallDay date, Delay float"
_DAYS = "CallDay date, first_no bigint, late_from bigint, late_before bigint"
_FIRSTS = "RowID string, first_no bigint, n_delivered bigint"


def beside_first_delivered(arrivals: DataFrame) -> DataFrame:
    """The records of the stream ``arrivals``, and beside them one row for each of their row ids.

    In that row ArrivalNo is the least number delivered so far for the row id, and
    ``n_delivered``, which is missing in records, the number of deliveries, copies included.
    """
    records = arrivals.withColumn("CallDay", call_date(arrivals)).select(*_RECORD)
    firsts = arrivals.where("RowID IS NOT NULL").groupBy("RowID").agg(
        F.min("ArrivalNo").alias("ArrivalNo"), F.count("*").alias("n_delivered"))
    return records.unionByName(firsts, allowMissingColumns=True)


def _earlier_versions(repeated: DataFrame) -> DataFrame:
    """Row ids whose first version is in a batch's ``repeated`` records while others came in older batches."""
    delivered = repeated.groupBy("RowID", "first_no", "n_delivered").agg(F.min("ArrivalNo").alias("least"), F.count("*").alias("n"))
    return delivered.where("least = first_no AND n < n_delivered").select("RowID", "first_no")


def _turned_corrections(earlier: DataFrame, known: DataFrame) -> DataFrame:
    """Those of the older records ``known`` that are corrections now that ``earlier`` versions have come."""
    return known.join(earlier, "RowID").where("ArrivalNo > first_no").select(*_RECORD)


class LateCorrections:
    """Reports below ``path`` of the corrections that came after their period had closed."""

    def __init__(self, spark: SparkSession, path: str, closes_after: int = 60):
        self.spark = spark
        self.path = path
        self.closes_after = closes_after

    def _move_days(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The day table brought up to date with one batch; ``late_before`` is ``late_from`` before it."""
        firsts = records.where("CallDay IS NOT NULL").groupBy("CallDay").agg(F.min("ArrivalNo").alias("first_no"))
        before = read_output(self.spark, f"{self.path}/days/{BATCH_COL}={batch_id - 1}", _DAYS)
        # One row per calendar day, so one task can look ahead from each.
        later = Window.orderBy(F.unix_date("CallDay")).rangeBetween(self.closes_after + 1, Window.unboundedFollowing)
        days = (
            before.unionByName(firsts, allowMissingColumns=True).groupBy("CallDay")
            .agg(F.min("first_no").alias("first_no"), F.min("late_from").alias("late_before"))
            .withColumn("late_from", F.min("first_no").over(later))
        )
        folder = f"{self.path}/days/{BATCH_COL}={batch_id}"
        days.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(_DAYS).parquet(folder)

    def _read(self, name: str, schema: str) -> DataFrame:
        return read_output(self.spark, f"{self.path}/{name}", f"{schema}, {BATCH_COL} bigint")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Report what one batch of ``beside_first_delivered`` made late."""
        this, older = F.col(BATCH_COL) == batch_id, F.col(BATCH_COL) < batch_id
        # A row id that was delivered once has no corrections.
        batch.where("n_delivered IS NULL OR n_delivered > 1").write.mode("overwrite").parquet(f"{self.path}/records/{BATCH_COL}={batch_id}")
        written = self._read("records", f"{_REPORT}, n_delivered bigint")
        records = written.where("n_delivered IS NULL").drop("n_delivered")
        # Stored on their own, so that their size decides how they are joined.
        (written.where(this).where("n_delivered > 1").select("RowID", F.col("ArrivalNo").alias("first_no"), "n_delivered")
         .write.mode("overwrite").parquet(f"{self.path}/firsts/{BATCH_COL}={batch_id}"))
        firsts = self._read("firsts", _FIRSTS).where(this).drop(BATCH_COL)
        days = self._move_days(records.where(this), batch_id)
        repeated = records.where(this).join(firsts, "RowID").persist()
        found = repeated.where("ArrivalNo > first_no").select(*_RECORD)
        earlier = _earlier_versions(repeated)
        if not earlier.isEmpty():
            found = found.unionByName(_turned_corrections(earlier, records.where(older)))
        known = self._read("corrections", _REPORT).where(older).select("ArrivalNo")
        (found.dropDuplicates(["ArrivalNo"]).join(known, "ArrivalNo", "left_anti")
         .write.mode("overwrite").parquet(f"{self.path}/corrections/{BATCH_COL}={batch_id}"))
        repeated.unpersist()
        corrections = self._read("corrections", _REPORT)
        late = corrections.where(this).join(days, "CallDay").where("ArrivalNo > late_from")
        moved = days.where("late_from < late_before OR (late_from IS NOT NULL AND late_before IS NULL)")
        least, first_day, last_day = moved.agg(F.min("late_from"), F.min("CallDay"), F.max("CallDay")).first()
        if least is not None:
            late = late.unionByName(
                corrections.where(older & (F.col("ArrivalNo") > least) & F.col("CallDay").between(first_day, last_day))
                .join(moved, "CallDay")
                .where("ArrivalNo > late_from AND (late_before IS NULL OR ArrivalNo <= late_before)"))
        late.select(*_RECORD).write.mode("overwrite").parquet(f"{self.path}/reports/{BATCH_COL}={batch_id}")

    def read(self) -> DataFrame:
        """All reports so far."""
        return self._read("reports", _REPORT).select(*_RECORD)


def late_corrections_writer(arrivals: DataFrame, reports: LateCorrections) -> DataStreamWriter:
    """A stream writer that reports the late corrections of ``arrivals`` batch by batch."""
    return beside_first_delivered(arrivals).writeStream.outputMode("update").foreachBatch(reports.apply)


def stream_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that arrived when calls of more than 60 days later were already on record."""
    base = new_output_path(spark, "late-corrections")
    reports = LateCorrections(spark, base)
    arrivals = stream_stored_table(spark, tables_dir, "call_arrivals")
    run_until_drained(late_corrections_writer(arrivals, reports), f"{base}/checkpoint")
    return reports.read()


# ------------------------------------------------- DuckDB reference query

STREAM_LATE_CORRECTIONS_SQL = """
WITH arrived AS (
  SELECT DISTINCT ArrivalNo, RowID, CallNumber, CallType, Delay,
         CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS CallDay
  FROM call_arrivals),
placed AS (
  SELECT *, min(ArrivalNo) OVER (PARTITION BY RowID) AS first_no,
         max(CallDay) OVER (ORDER BY ArrivalNo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_day
  FROM arrived)
SELECT ArrivalNo, RowID, CallNumber, CallType, CallDay, Delay
FROM placed WHERE RowID IS NOT NULL AND ArrivalNo > first_no AND latest_day > CallDay + 60
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {"stream_late_corrections": stream_late_corrections}
