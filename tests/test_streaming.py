"""Streaming jobs drained, restarted with new files, and compared with batch answers."""

import os
import uuid

from pyspark.sql import functions as F

from sirenlake.schema import CALL_COLUMNS
from sirenlake.sources.calls import split_call_records
from sirenlake.sources.text import read_text_lines
from sirenlake.streaming.calls import archive_stream, distinct_stream, running_counts, weekly_windows
from sirenlake.streaming.common import read_parquet_stream
from sirenlake.streaming.feed import ingest_feed_stream
from tests.fixtures import EDGE_ROWS, calls_from


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


_ARRIVALS = iter(range(1_700_000_000, 1_800_000_000, 10))


def _drop_file(df, folder, name):
    """Write one Parquet file into the stream's source folder.

    Each file gets a later modification time than the one before, so the
    stream takes files in the order they were dropped.
    """
    tmp = folder + "-staging-" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(tmp, part), target)
    arrival = next(_ARRIVALS)
    os.utime(target, (arrival, arrival))


def test_restarts_neither_lose_nor_repeat(spark, scratch):
    calls = calls_from(spark, EDGE_ROWS + EDGE_ROWS[:3])
    schema = calls.schema
    src, out = _fresh(scratch, "src"), _fresh(scratch, "out")
    parts = calls.randomSplit([1.0, 1.0, 1.0], seed=11)
    _drop_file(parts[0], src, "f0")
    _drop_file(parts[1], src, "f1")

    def run():
        stream = read_parquet_stream(spark, src, schema, max_files_per_trigger=1)
        counts = running_counts(stream.select("CallType"), ["CallType"], f"{out}/counts", f"{out}/ck-counts")
        archive = archive_stream(stream, f"{out}/archive", f"{out}/ck-archive")
        distinct = distinct_stream(stream, f"{out}/distinct", f"{out}/ck-distinct")
        return counts, archive, distinct

    run()
    _drop_file(parts[2], src, "f2")
    counts, archive, distinct = run()

    want = {r["CallType"]: r["n"] for r in calls.groupBy("CallType").count().withColumnRenamed("count", "n").collect()}
    assert {r["CallType"]: r["n"] for r in counts.collect()} == want
    assert archive.count() == calls.count() == 14
    assert archive.select(*CALL_COLUMNS).exceptAll(calls).count() == 0
    assert distinct.count() == 11
    assert distinct.select(*CALL_COLUMNS).exceptAll(calls.distinct()).count() == 0


def test_weekly_windows_close_after_lateness(spark, scratch):
    early = calls_from(spark, [(f"a{i}", "Structure Fire", "01/02/2018", "SF", "N", 1, 3, 1.0) for i in range(3)])
    later = calls_from(spark, [
        ("b1", "Structure Fire", "03/01/2018", "SF", "N", 1, 3, 1.0),
        ("b2", "Outside Fire", "01/03/2018", "SF", "N", 1, 3, 1.0),
    ])
    src, out = _fresh(scratch, "wsrc"), _fresh(scratch, "wout")
    _drop_file(early, src, "f0")
    _drop_file(later, src, "f1")
    stream = read_parquet_stream(spark, src, early.schema, max_files_per_trigger=1)
    weekly_windows(stream, f"{out}/weeks", f"{out}/ck", lateness="14 days")
    # A third batch moves the watermark past the first week so it is emitted.
    _drop_file(calls_from(spark, [("c1", "Brush Fire", "06/01/2018", "SF", "N", 1, 3, 1.0)]), src, "f2")
    got = weekly_windows(read_parquet_stream(spark, src, early.schema, max_files_per_trigger=1),
                         f"{out}/weeks", f"{out}/ck", lateness="14 days")
    weeks = {str(r["week_start"]): r["n"] for r in got.collect()}
    # The week of 1 January 2018 (a Monday) closed with the three early rows
    # plus the 3 January row, which arrived before the watermark passed it.
    assert weeks.get("2018-01-01") == 4


def test_feed_ingest_matches_batch_validation(spark, scratch):
    header = ",".join(CALL_COLUMNS)
    good = ",".join(["7", "E1", "70", "Structure Fire", "01/02/2018"] + [""] * 22 + ["1.5"])
    short = ",".join(["8", "E2"])
    src, out = _fresh(scratch, "feed"), _fresh(scratch, "feedout")
    os.makedirs(src)
    # Invented feed files: a header, good records, a short one and a blank line.
    with open(os.path.join(src, "calls-1.csv"), "w") as fh:
        fh.write("\n".join([header, good, short, "", good]) + "\n")
    ingest_feed_stream(spark, src, f"{out}/calls", f"{out}/q", f"{out}/ck", max_files_per_trigger=1)
    with open(os.path.join(src, "calls-2.csv"), "w") as fh:
        fh.write("\n".join([header, good]) + "\n")
    rows = ingest_feed_stream(spark, src, f"{out}/calls", f"{out}/q", f"{out}/ck", max_files_per_trigger=1)
    want, _ = split_call_records(read_text_lines(spark, src))
    assert rows.count() == 3 == want.count()
    assert rows.exceptAll(want).count() == 0
    q = spark.read.parquet(f"{out}/q").collect()
    assert [(r["file_name"], r["line_no"], r["n_fields"]) for r in q] == [("calls-1.csv", 3, 2)]
    assert rows.where(F.col("Delay") == 1.5).count() == 3


def test_row_fingerprint_separates_null_positions(spark):
    from sirenlake.operators.rows import row_fingerprint

    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("x", "y", float("nan")), ("x", "y", float("nan")),
            ("a ", None, 1.0)]
    df = spark.createDataFrame(rows, "p string, q string, v double")
    keys = [r[0] for r in df.select(row_fingerprint(df)).collect()]
    assert len(set(keys)) == 4
    assert keys[0] == keys[2] and keys[3] == keys[4] and keys[0] != keys[1] and keys[0] != keys[5]


def test_standing_archive_with_processing_time_trigger(spark, scratch):
    from sirenlake.streaming.calls import archive_writer

    calls = calls_from(spark, EDGE_ROWS)
    src, out = _fresh(scratch, "live"), _fresh(scratch, "liveout")
    _drop_file(calls, src, "f0")
    stream = read_parquet_stream(spark, src, calls.schema)
    query = (archive_writer(stream, f"{out}/archive").option("checkpointLocation", f"{out}/ck")
             .trigger(processingTime="1 second").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{out}/archive").count() == len(EDGE_ROWS)


def test_row_fingerprint_follows_grouping_equality(spark):
    from sirenlake.operators.rows import row_fingerprint

    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (float("nan"), "a")], "v double, s string")
    keys = [r[0] for r in df.select(row_fingerprint(df)).collect()]
    assert keys[0] == keys[1] != keys[2]
    assert df.distinct().count() == len(set(keys))


def test_drained_empty_sources_give_empty_results(spark, scratch):
    calls = calls_from(spark, EDGE_ROWS)
    src, out = _fresh(scratch, "empty"), _fresh(scratch, "emptyout")
    os.makedirs(src)
    stream = read_parquet_stream(spark, src, calls.schema)
    assert archive_stream(stream, f"{out}/a", f"{out}/ck-a").count() == 0
    counts = running_counts(stream.select("CallType"), ["CallType"], f"{out}/c", f"{out}/ck-c")
    assert counts.columns == ["CallType", "n"] and counts.count() == 0
    assert weekly_windows(stream, f"{out}/w", f"{out}/ck-w").columns == ["week_start", "week_end", "n"]
    rows = ingest_feed_stream(spark, src, f"{out}/f", f"{out}/q", f"{out}/ck-f")
    assert rows.columns == CALL_COLUMNS and rows.count() == 0


def test_weekly_windows_ignore_session_time_zone(spark, scratch):
    rows = [(f"a{i}", "Structure Fire", "01/02/2018", "SF", "N", 1, 3, 1.0) for i in range(2)]
    calls = calls_from(spark, rows + [("z", "Outside Fire", "03/01/2018", "SF", "N", 1, 3, 1.0)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        src, out = _fresh(scratch, "tz"), _fresh(scratch, "tzout")
        _drop_file(calls, src, "f0")
        got = weekly_windows(read_parquet_stream(spark, src, calls.schema), f"{out}/w", f"{out}/ck")
        weeks = {str(r["week_start"]): (str(r["week_end"]), r["n"]) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert weeks["2018-01-01"] == ("2018-01-07", 2)
