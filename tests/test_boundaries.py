"""Inputs at the edges of what the analyses promise: folder tables, constant columns, odd lines."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, parse_12h_timestamp
from sirenlake.functions.stats import pearson
from sirenlake.operators.approx import heaviest
from sirenlake.operators.correlation import corr_by_group, corr_matrix, least_squares
from sirenlake.plans import archives
from sirenlake.sources.calls import field_count
from sirenlake.sources.posts import split_post_lines
from sirenlake.streaming import calls as streaming_calls


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, scratch):
    """The stored tables again, each as a folder of several Parquet files."""
    for name in ("fire_calls", "call_csv_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/folders/{name}.parquet")
    return os.path.join(scratch, "folders")


@pytest.mark.parametrize("analysis", [
    streaming_calls.stream_calls_archive, streaming_calls.stream_distinct_rows,
    streaming_calls.stream_fire_month_counts, streaming_calls.stream_call_type_frequency,
    streaming_calls.stream_weekly_fire_windows, archives.calls_csv_ingest,
], ids=lambda f: f.__name__)
def test_streams_read_folder_tables(spark, sf001, folder_tables, analysis):
    one, many = analysis(spark, sf001), analysis(spark, folder_tables)
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def constant(spark):
    rows = spark.range(0, 98, 1, 2)
    return rows.select((F.col("id") % 7).cast("float").alias("a"), F.lit(0.1).alias("b"), F.lit("g").alias("g"))


def test_constant_column_has_no_correlation(constant):
    assert constant.agg(pearson("a", "b"), pearson("b", "a", "drop")).first() == (None, None)
    assert corr_matrix(constant, ["a", "b"]).first()["corr"] is None
    assert corr_by_group(constant, "g", "a", "b").first()["corr"] is None
    assert {r["coefficient"] for r in least_squares(constant, "a", ["b"]).collect()} == {None}


@pytest.mark.parametrize("limit", ["100", "1000"])
def test_empty_matrix_lists_every_pair(spark, sf001, limit):
    before = spark.conf.get("spark.sql.codegen.maxFields")
    spark.conf.set("spark.sql.codegen.maxFields", limit)
    try:
        matrix = corr_matrix(spark.read.parquet(f"{sf001}/fire_calls.parquet").limit(0)).collect()
    finally:
        spark.conf.set("spark.sql.codegen.maxFields", before)
    assert len(matrix) == 21 and all(r["corr"] is None for r in matrix)


def test_quotes_inside_a_plain_field_are_text(spark):
    lines = spark.createDataFrame([('1,5" hose, 6" hose,x',), ('"a,b","c ""d"" , e",f',), ("",)], "line string")
    assert [r[0] for r in lines.select(field_count()).collect()] == [4, 3, 1]
    pipes = spark.createDataFrame([('a|"b|c"|d,e',)], "line string")
    assert pipes.select(field_count(sep="|")).first()[0] == 3


def test_text_behind_a_json_object_is_set_aside(spark):
    # Invented lines: one complete object, and four that only begin like one.
    lines = ['{"Id":1}', '{"Id":1} garbage', '{"Id":2}{"Id":3}', '{"Id":4},{"Id":5}', '{"Id":6}]']
    posts, quarantine = split_post_lines(spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string"))
    assert [r["Id"] for r in posts.collect()] == [1]
    assert quarantine.count() == 4


def test_timestamps_with_a_trailing_newline_are_null(spark):
    times = spark.createDataFrame([("01/01/2014 08:22:28 AM\n",), ("01/01/2014 11:59:59 PM",)], "t string")
    parsed = [r[0] for r in times.select(parse_12h_timestamp("t")).collect()]
    assert parsed == [None, datetime.datetime(2014, 1, 1, 23, 59, 59)]


def test_call_date_of_a_timestamp_drops_the_time(spark):
    calls = spark.sql("SELECT TIMESTAMP_NTZ '2018-12-31 23:59:59' AS CallDate")
    assert calls.select(call_date(calls)).first()[0] == datetime.date(2018, 12, 31)


def test_bounded_counters_keep_every_heavy_key():
    counts: dict = {}
    for batch in range(200):
        for key in ["heavy"] * 30 + [f"rare-{batch}-{i}" for i in range(70)]:
            counts[key] = counts.get(key, 0) + 1
        counts = heaviest(counts, 10)
        assert len(counts) <= 10
    assert "heavy" in counts
