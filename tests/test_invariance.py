"""Answers do not depend on ANSI mode, the session time zone or how the input is partitioned."""

import os

import pytest

from sirenlake.operators.correlation import corr_matrix
from sirenlake.plans import questions as q
from sirenlake.plans.breakdowns import quality_report
from sirenlake.plans.primitives import parse_dates
from sirenlake.session import read_table
from tests.compare import assert_same_rows, spark_rows

ANALYSES = {
    "types": lambda c: q.call_types(c, 2018),
    "month_text": lambda c: q.busiest_month(c, 2018, "%Fire%", year_match="text"),
    "neighborhood": lambda c: q.busiest_neighborhood(c, 2018, ["SF", "San Francisco"], "%Fire%", k=5),
    "slowest": lambda c: q.slowest_response(c, 2018, "San Francisco"),
    "week": lambda c: q.busiest_week(c, 2018, "%Fire%"),
    "corr": lambda c: corr_matrix(c),
    "dates": lambda c: parse_dates(c),
    "quality": lambda c: quality_report(c),
}


@pytest.fixture(scope="module")
def calls(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "fire_calls")


@pytest.mark.parametrize("name", sorted(ANALYSES))
def test_same_under_ansi_and_partitioning(spark, calls, name):
    fn = ANALYSES[name]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = spark_rows(fn(calls))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = spark_rows(fn(calls))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    reshuffled = spark_rows(fn(calls.repartition(7)))
    assert_same_rows(lenient, strict)
    assert_same_rows(reshuffled, strict)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert_same_rows(spark_rows(fn(calls)), strict)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
