"""The dispatch questions on eleven invented calls that separate the definitions."""

import pytest
from pyspark.sql import functions as F

from sirenlake.functions.dates import with_calendar
from sirenlake.operators.correlation import corr_matrix
from sirenlake.plans import questions as q
from tests.fixtures import calls_from, edge_calls


@pytest.fixture(scope="module")
def calls(spark):
    return edge_calls(spark).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_call_types_parsed_year_skips_impossible_date(calls):
    got = sorted(rows(q.call_types(calls, 2018)), key=str)
    assert len(got) == 6 and (None,) in got and ("Alarms",) not in got


def test_call_types_text_year_admits_impossible_date(calls):
    got = {r[0] for r in rows(q.call_types(calls, 2018, year_match="text"))}
    assert len(got) == 7 and "Alarms" in got and None in got


def test_busiest_month_every_type(calls):
    assert rows(q.busiest_month(calls, 2018)) == [(7, 4)]


def test_busiest_month_fire_only(calls):
    assert rows(q.busiest_month(calls, 2018, "%Fire%")) == [(3, 3)]
    assert rows(q.busiest_month(calls, 2018, "%Fire%", year_match="text")) == [(3, 3)]


def test_top_neighborhood_tie_goes_to_smaller_name(calls):
    assert rows(q.busiest_neighborhood(calls, 2018, "SAN FRANCISCO")) == [("Cedar", 1)]


def test_top_neighborhood_city_aliases(calls):
    assert rows(q.busiest_neighborhood(calls, 2018, ["SF", "San Francisco"], "%Fire%")) == [("Birch", 3)]
    assert rows(q.busiest_neighborhood(calls, 2018, "San Francisco", "%Fire%")) == [("Alder", 2)]


def test_slowest_response_is_single_largest_delay(calls):
    assert rows(q.slowest_response(calls, 2018, "San Francisco")) == [("Elm", 9.5)]


def test_busiest_week(calls):
    assert rows(q.busiest_week(calls, 2018)) == [(28, 4)]


def test_year_end_counts_in_week_one(calls):
    assert rows(q.busiest_week(calls, 2018, "%Fire%")) == [(1, 2)]


def test_correlation_reads_null_as_zero(calls):
    (zero,) = rows(q.correlation(calls, "NumAlarms", "Delay"))
    (drop,) = rows(q.correlation(calls, "NumAlarms", "Delay", nulls="drop"))
    assert round(zero[0], 6) == 0.583903
    assert round(drop[0], 6) == 0.730462


def test_constant_column_gives_null(calls):
    m = {(a, b): c for a, b, c in rows(corr_matrix(calls, ["FinalPriority", "Delay"]))}
    assert m[("FinalPriority", "Delay")] is None


def test_cities_keep_spellings(calls):
    assert sorted(rows(q.distinct_values(calls, "City")), key=str) == sorted(
        [(None,), ("SAN FRANCISCO",), ("SF",), ("San Francisco",)], key=str
    )


def test_call_type_frequency(calls):
    got = rows(q.call_type_frequency(calls))
    assert len(got) == 7 and sum(r[1] for r in got) == 10
    assert [r[2] for r in sorted(got, key=lambda r: r[2])] == list(range(1, 8))
    assert got[0][0] in {"Medical Incident", "Outside Fire", "Structure Fire"}
    first = sorted(got, key=lambda r: r[2])[0]
    assert first == ("Medical Incident", 2, 1)


def test_empty_answer_keeps_columns(spark, calls):
    out = q.busiest_month(calls, 1999)
    assert out.columns == ["Month", "n"] and out.count() == 0


def test_nan_delay_ranks_first_and_null_last(spark):
    t = calls_from(spark, [
        ("a", "X", "01/01/2018", "San Francisco", "N1", 1, 3, 5.0),
        ("b", "X", "01/01/2018", "San Francisco", "N2", 1, 3, float("nan")),
        ("c", "X", "01/01/2018", "San Francisco", "N3", 1, 3, None),
    ])
    (nb, delay), = rows(q.slowest_response(t, 2018, "San Francisco"))
    assert nb == "N2" and delay != delay
    (corr,), = rows(q.correlation(t, "NumAlarms", "Delay"))
    assert corr is None or corr != corr


def test_enriched_archive_uses_stored_date(spark, calls):
    enriched = with_calendar(calls, parsed=None, week=False)
    assert rows(q.busiest_month(enriched, 2018)) == [(7, 4)]
    assert dict(enriched.dtypes)["CallDate"] == "date"


def test_timestamp_parsing(spark):
    import datetime

    from sirenlake.functions.dates import parse_12h_timestamp, parse_timestamp

    rows = [("01/01/2014 12:08:50 AM",), ("01/01/2014 12:08:50 PM",), ("02/30/2014 01:00:00 PM",),
            ("01/01/2014 13:08:50 PM",), ("1/1/2014 08:22:28 AM",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_12h_timestamp("s")).collect()]
    assert got[:2] == [datetime.datetime(2014, 1, 1, 0, 8, 50), datetime.datetime(2014, 1, 1, 12, 8, 50)]
    assert got[2:] == [None, None, None, None]
    day = df.select(parse_timestamp(F.lit("03/05/2018")).alias("t")).first()["t"]
    assert (day.year, day.month, day.day, day.hour) == (2018, 3, 5, 0)


def test_matrix_counts_rows_per_pair(spark, calls):
    got = {(r["col_a"], r["col_b"]): (r["corr"], r["n"])
           for r in corr_matrix(calls, ["NumAlarms", "Delay"], nulls="drop", with_count=True).collect()}
    corr, n = got[("NumAlarms", "Delay")]
    assert n == 8 and round(corr, 6) == 0.730462
    zero = corr_matrix(calls, ["NumAlarms", "Delay"], with_count=True).collect()
    assert zero[0]["n"] == 11


def test_constant_column_wins_over_nan(spark):
    # Invented rows: FinalPriority is constant, Delay holds a NaN.
    t = calls_from(spark, [
        ("a", "X", "01/02/2018", "SF", "N", 1, 3, float("nan")),
        ("b", "X", "01/03/2018", "SF", "N", 2, 3, 1.0),
        ("c", "X", "01/04/2018", "SF", "N", 3, 3, 2.0),
    ])
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in corr_matrix(t, ["FinalPriority", "NumAlarms", "Delay"]).collect()}
    assert m[("FinalPriority", "Delay")] is None
    assert m[("FinalPriority", "NumAlarms")] is None
    assert m[("NumAlarms", "Delay")] != m[("NumAlarms", "Delay")]


def test_wall_clock_survives_session_time_zone(spark):
    import datetime

    from sirenlake.functions.dates import parse_12h_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on 11 March 2018 does not exist in Los Angeles (clocks jump to 03:00).
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("03/11/2018 02:30:00 AM",), ("11/04/2018 01:30:00 AM",)], "s string")
        got = [r[0] for r in df.select(parse_12h_timestamp("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime.datetime(2018, 3, 11, 2, 30), datetime.datetime(2018, 11, 4, 1, 30)]
