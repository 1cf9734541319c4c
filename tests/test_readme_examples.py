"""The usage examples of the README run as written (with local paths)."""

import os
import uuid

from pyspark.sql import functions as F

from sirenlake.plans import archives, breakdowns, jobs, questions
from sirenlake.session import read_table
from sirenlake.sources.calls import CSV_OPTIONS, read_calls_csv
from sirenlake.streaming.calls import archive_writer
from sirenlake.streaming.common import read_parquet_stream


def test_readme_examples(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    base = os.path.join(scratch, f"readme-{uuid.uuid4().hex}")

    calls = spark.read.parquet(os.path.join(tables, "fire_calls.parquet"))
    top = questions.busiest_neighborhood(calls, year=2018, cities=["SF", "San Francisco"],
                                         type_like="%Fire%", k=5)
    assert top.columns == ["Neighborhood", "n"] and 0 < top.count() <= 5
    assert breakdowns.monthly_fire_counts_by_year(spark, tables).count() > 0

    # A folder of CSV calls and a folder of raw-line files, as a landing area would hold them.
    (calls.write.options(**CSV_OPTIONS).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{base}/landing/calls"))
    read_table(spark, tables, "call_csv_lines").write.parquet(f"{base}/landing/call-lines")

    answers = jobs.run_declared_job(spark, f"{base}/landing/calls", f"{base}/archive/calls")
    assert {r["question"] for r in answers.collect()} == {
        "cities", "types", "month", "neighborhood", "slowest", "week", "corr"}
    rows = archives.ingest_call_lines_incremental(
        spark, f"{base}/landing/call-lines", f"{base}/archive/calls-typed", f"{base}/archive/quarantine",
        f"{base}/checkpoints/call-lines")
    assert rows.count() > 0
    assert read_calls_csv(spark, f"{base}/landing/calls").count() == calls.count()

    stream = read_parquet_stream(spark, tables, calls.schema, "fire_calls.parquet", max_files_per_trigger=100)
    query = (archive_writer(stream, f"{base}/archive/stream")
             .option("checkpointLocation", f"{base}/checkpoints/calls-archive")
             .trigger(processingTime="1 second")
             .start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{base}/archive/stream").where(F.col("RowID").isNotNull()).count() > 0
