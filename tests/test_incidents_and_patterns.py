"""Corrections, cleaning, associations and hot spots on small tables (invented rows, not real calls)."""

import datetime
import math
from collections import Counter

import pytest

from sirenlake.operators.versions import latest_versions
from sirenlake.plans.cleaning import clean_calls
from sirenlake.plans.incidents import incidents
from sirenlake.plans.patterns import association_matrix, hotspot_cells, weekly_series
from sirenlake.schema import CALLS_SCHEMA
from sirenlake.session import new_output_path
from sirenlake.streaming.common import read_parquet_stream, run_until_drained
from sirenlake.streaming.corrections import CurrentArchive, current_archive_writer
from tests.fixtures import calls_from

ARRIVALS = "ArrivalNo long, RowID string, CallDate string, Delay float"
# Record a moves from 2017 to 2018 and back in time of arrival; b loses its delay; two rows have no id.
BATCHES = [
    [(1, "a", "12/31/2017", 1.0), (2, "b", "01/01/2018", 2.0), (3, None, "01/01/2018", 3.0), (3, None, "01/01/2018", 3.0)],
    [(9, "a", "01/01/2018", 9.0), (4, None, "no date", 4.0)],
    [(5, "a", "05/05/2016", 5.0), (6, "b", "01/01/2018", None), (3, None, "01/01/2018", 3.0)],
]
CURRENT = {(9, "a", 2018), (6, "b", 2018), (3, None, 2018), (4, None, None)}


def test_archive_follows_corrections_over_batches_and_restarts(spark):
    base = new_output_path(spark, "arrivals-test")
    schema = spark.createDataFrame([], ARRIVALS).schema
    archive = CurrentArchive(spark, f"{base}/archive", schema)
    assert archive.read().count() == 0
    for batch in BATCHES:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        arrivals = read_parquet_stream(spark, f"{base}/in", schema)
        run_until_drained(current_archive_writer(arrivals, archive), f"{base}/checkpoint")
    rows = archive.read().collect()
    assert {(r["ArrivalNo"], r["RowID"], r["Year"]) for r in rows} == CURRENT and len(rows) == 4
    # The last batch is applied again, as after a stop between its end and the stream's own note of it.
    archive.apply(spark.createDataFrame(BATCHES[2], schema), 2)
    assert sorted(map(str, archive.read().collect())) == sorted(map(str, rows))


def test_latest_versions_are_stable(spark):
    table = spark.createDataFrame([row for batch in BATCHES for row in batch], ARRIVALS)
    once = latest_versions(table)
    assert {(r["ArrivalNo"], r["RowID"], r["Delay"]) for r in once.collect()} == {(9, "a", 9.0), (6, "b", None), (3, None, 3.0), (4, None, 4.0)}
    assert once.exceptAll(latest_versions(once)).count() == 0 and once.columns == table.columns


def test_incident_ignores_unusable_values(spark):
    rows = [(1, 7, "E1", "no date", None, None, float("nan"), "Elm"), (1, 7, "E1", "01/02/2018", "Brush fire", 2, 4.0, "Birch"),
            (1, 8, None, "01/01/2018", "Outside Fire", 1, None, None), (2, None, None, None, None, None, float("nan"), None),
            (None, 9, "E9", "01/01/2018", "Alarms", 1, 1.0, "Elm")]
    table = calls_from(spark, rows, ["IncidentNumber", "CallNumber", "UnitID", "CallDate", "CallType", "NumAlarms", "Delay", "Neighborhood"])
    assert {tuple(r) for r in incidents(table).collect()} == {
        (1, 2, 1, datetime.date(2018, 1, 1), True, 2, 4.0, "Birch"), (2, 0, 0, None, False, None, None, None)}


def test_clean_calls(spark):
    given = ["RowID", "CallType", "CallDate", "WatchDate", "City", "Address", "Delay"]
    nan = float("nan")
    rows = [("1", "Structure Fire ", "3/5/2018", "2018-03-05", "s.f.", " 1  Elm St\t", nan),
            ("1", "structure  fire", "03/05/2018", "03/5/2018", "SAN  FRANCISCO", "1 Elm St", nan),
            ("2", "Structure Fire", "02/31/2018", "18-03-05", "Daly City", " ", 1.0),
            ("3", "ALARMS", "3/5/18", "2018-3-5", None, None, None), ("4", "Alarms", None, "2018-02-30", "SFO", "x", None)]
    cleaned = clean_calls(calls_from(spark, rows, given))
    assert cleaned.columns == CALLS_SCHEMA.names and dict(cleaned.dtypes)["CallDate"] == "date"
    day = datetime.date(2018, 3, 5)
    assert {tuple(map(str, r)) for r in cleaned.select(given).collect()} == {tuple(map(str, r)) for r in [
        ("1", "Structure Fire", day, day, "San Francisco", "1 Elm St", nan), ("2", "Structure Fire", None, None, "Daly City", None, 1.0),
        ("3", "ALARMS", None, None, None, None, None), ("4", "ALARMS", None, None, "SFO", "x", None)]}
    assert cleaned.count() == 4


def test_association_matrix(spark):
    rows = [("a", "x", None, "1"), ("a", "x", "u", "1"), ("b", "y", None, "1"), ("b", "z", "u", "1"), (None, "z", "u", "1")]
    table = spark.createDataFrame(rows, "p string, q string, r string, one string")
    names = table.columns
    found = {(r["col_a"], r["col_b"]): r["v"] for r in association_matrix(table, names).collect()}
    for i, a in enumerate(names):
        for j in range(i + 1, 4):
            x, y = Counter(r[i] for r in rows), Counter(r[j] for r in rows)
            both, k = Counter((r[i], r[j]) for r in rows), min(len(x), len(y)) - 1
            chi = sum((both[u, w] - x[u] * y[w] / 5) ** 2 / (x[u] * y[w] / 5) for u in x for w in y)
            assert found[a, names[j]] == (pytest.approx(math.sqrt(chi / 5 / k)) if k else None)
    assert {r["v"] for r in association_matrix(table.limit(0), names).collect()} == {None}


def test_series_and_cells_of_odd_tables(spark):
    rows = [("Outside Fire", "12/31/2018", None, "(-0.005, 1.29)"), ("Alarms", "02/04/2019", "Elm", "(-0.01, 1.3)"),
            ("Alarms", "01/01/2019", None, "(0, 12345678901)"), ("Alarms", "bad", None, "somewhere")]
    table = calls_from(spark, rows, ["CallType", "CallDate", "Neighborhood", "Location"])
    series = {(r[0], str(r[1])): (r[2], r[3]) for r in weekly_series(table, new_output_path(spark, "counts")).collect()}
    assert len(series) == 12 and series[None, "2018-12-31"] == (2, None) and series[None, "2019-01-28"] == (0, 0.5)
    assert series["Elm", "2019-02-04"] == (1, 0.0)
    cells = {tuple(r) for r in hotspot_cells(table, new_output_path(spark, "cells")).collect()}
    assert cells == {(-1, 129, 1, None), (-1, 130, 0, None)}
    assert weekly_series(table.limit(0), new_output_path(spark, "counts")).count() == 0
    assert hotspot_cells(table.limit(0), new_output_path(spark, "cells")).count() == 0
