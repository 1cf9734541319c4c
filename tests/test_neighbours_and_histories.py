"""Nearest fires, series, the map archive, level shifts and record histories against plain versions (invented rows)."""

import datetime
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenlake.operators import components
from sirenlake.operators.components import connected_groups
from sirenlake.plans import histories, neighbours
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.calls import split_call_records
from sirenlake.sources.parquet import write_new
from sirenlake.sources.text import read_text_lines
from tests.compare import assert_same_rows, duck_rows
from tests.fixtures import calls_from

COLUMNS = ["CallNumber", "CallType", "CallDate", "Location", "Address"]


def _distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = a, b
    chord = math.sin(math.radians(lat_b - lat_a) / 2) ** 2 + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * math.sin(math.radians(lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(chord, 1)))


def _fires(seed: int, spread: float, centre: tuple[float, float], n: int = 150) -> list[tuple]:
    """Invented fires as (call, day, (lat, lon)), some calls with several rows and places shared."""
    pick = random.Random(seed)
    places = [(round(max(-90, min(90, centre[0] + pick.uniform(-spread, spread))), 5),
               round((centre[1] + pick.uniform(-spread, spread) + 180) % 360 - 180, 5)) for _ in range(n // 2)]
    return [(pick.randrange(n), datetime.date(2017, 12, 1) + datetime.timedelta(pick.randrange(60)), pick.choice(places)) for _ in range(n)]


def _table(spark, fires):
    rows = [(call, "Outside Fire", f"{day:%m/%d/%Y}", f"({lat:.5f}, {lon:.5f})") for call, day, (lat, lon) in fires]
    rows += [(900, "Medical Incident", "01/01/2018", "(37.7, -122.4)"), (None, "Outside Fire", "01/01/2018", "(37.7, -122.4)"),
             (901, "Outside Fire", "13/01/2018", "(37.7, -122.4)"), (902, "Outside Fire", "01/01/2018", "37.7, -122.4"), rows[0]]
    return neighbours.located_fires(calls_from(spark, rows, COLUMNS))


# A city, the date line, a pole, and the whole globe.
@pytest.mark.parametrize(("spread", "centre"), [(0.004, (37.7, -122.4)), (0.3, (10.0, 180.0)), (2.0, (90.0, 0.0)), (90.0, (0.0, 0.0))])
def test_nearest_earlier_fire_anywhere(spark, spread, centre):
    fires = _fires(1, spread, centre)
    found = neighbours.nearest_earlier(_table(spark, fires), 2018, new_output_path(spark, "nearest-test")).collect()
    asked = {(call, day, f"({lat:.5f}, {lon:.5f})"): (lat, lon) for call, day, (lat, lon) in fires if day.year == 2018}
    assert {tuple(row)[:3] for row in found} == asked.keys() and len(found) == len(asked)
    for row in found:
        call, day, location = tuple(row)[:3]
        earlier = {(c, d): p for c, d, p in fires if d < day and c != call}
        ways = [_distance(asked[call, day, location], p) for c, d, p in fires if d < day and c != call]
        if not ways:
            assert tuple(row)[3:] == (None, None, None)
            continue
        assert row["distance_m"] == pytest.approx(min(ways), abs=1e-3) and (row["near_call"], row["near_day"]) in earlier


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_earlier_fire_on_stored_calls(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    found = [tuple(row)[:4] for row in neighbours.nearest_earlier_fire(spark, tables).collect()]
    assert_same_rows(found, duck_rows(neighbours.NEAREST_EARLIER_DISTANCE_SQL, tables), 1e-5)


@pytest.mark.parametrize(("spread", "centre"), [(0.004, (37.7, -122.4)), (0.004, (0.0, 180.0)), (0.004, (90.0, 0.0))])
def test_fire_series(spark, spread, centre):
    fires = _fires(2, spread, centre)
    found = {row["CallNumber"]: tuple(row)[1:] for row in neighbours.fire_series(_table(spark, fires)).collect()}
    series = {call: call for call, *_ in fires}
    changed = True
    while changed:
        changed = False
        for a, day_a, at_a in fires:
            for b, day_b, at_b in fires:
                if series[a] < series[b] and (a == b or abs((day_a - day_b).days) <= 7 and _distance(at_a, at_b) <= 100):
                    series[b], changed = series[a], True
    for call, least in series.items():
        days = [day for c, day, _ in fires if series[c] == least]
        assert found[call] == (least, sum(s == least for s in series.values()), min(days), max(days))
    assert found.keys() == series.keys()


def test_first_ring_narrows_where_places_are_dense(spark):
    def places(step):
        return spark.range(2500).selectExpr(f"37.7 + id % 50 * {step} AS near_lat", f"-122.4 + floor(id / 50) * {step} AS near_lon")

    assert neighbours.first_ring(places(0.01)) == neighbours.FIRST_RING_M
    assert neighbours.first_ring(places(0.0001)) < 20


def test_dense_fires_form_few_links(spark, monkeypatch):
    pick = random.Random(4)
    # Invented: 600 fires within 40 metres and 30 days, each near a large part of the others.
    fires = [(call, datetime.date(2018, 1, 1) + datetime.timedelta(call % 30), (37.7 + pick.randrange(36) / 1e5, -122.4)) for call in range(600)]
    seen = []

    def counted(links):
        seen.append(links.count())
        return connected_groups(links)

    monkeypatch.setattr(neighbours, "connected_groups", counted)
    series = neighbours.fire_series(_table(spark, fires)).collect()
    assert {tuple(row)[1:3] for row in series} == {(0, 600)}
    assert seen[0] < 2 * len(fires)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    # Invented: a chain of 1,000 members in random order, and one that is linked with itself only.
    chain = random.Random(6).sample(range(1000), 1000)
    stored = []
    monkeypatch.setattr(components, "write_new", lambda df, path: stored.append(path) or write_new(df, path))
    links = spark.createDataFrame([*zip(chain, chain[1:]), (2000, 2000)], "a int, b int")
    found = {tuple(row) for row in components.connected_groups(links).collect()}
    assert found == {(member, 0) for member in chain} | {(2000, 2000)}
    assert len(stored) < 20


def test_series_do_not_pass_through_the_driver(spark, capsys):
    neighbours.fire_series(_table(spark, _fires(5, 0.004, (37.7, -122.4)))).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_map_archive_skips_most_files(spark, data_root):
    calls = read_table(spark, os.path.join(data_root, "sf0.01"), "fire_calls")
    path = new_output_path(spark, "map-test")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        archive = neighbours.archive_by_map(calls, path)
        # What file statistics tell: the least and greatest value of each axis.
        boxes = archive.selectExpr("_metadata.file_name AS f", "CallDay", "lat", "lon").groupBy("f").agg(
            *[f(c) for c in ("CallDay", "lat", "lon") for f in (F.min, F.max)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert archive.count() == calls.count() and set(calls.columns) < set(archive.columns)
    asked = (datetime.date(2018, 6, 1), datetime.date(2018, 8, 31)), (37.72, 37.76), (-122.5, -122.45)
    read = [b for b in boxes if all(b[2 * i + 1] is not None and b[2 * i + 1] <= high and b[2 * i + 2] >= low for i, (low, high) in enumerate(asked))]
    assert 0 < len(read) <= len(boxes) / 3


def _cheapest_split(values: list[int]) -> list[tuple[int, int]]:
    """All splits, tried one after another."""
    splits = []
    for choice in range(2 ** (len(values) - 1)):
        starts = [0, *(i + 1 for i in range(len(values) - 1) if choice >> i & 1), len(values)]
        runs = [(a, b - a) for a, b in zip(starts, starts[1:], strict=False)]
        cost = sum(2 * s * math.log(n / s) + 3 if (s := sum(values[a : a + n])) else 3 for a, n in runs)
        splits.append((round(cost, 7), starts[1:], runs))
    return min(splits)[2]


def test_level_runs_are_the_cheapest_split():
    pick = random.Random(6)
    for _ in range(60):
        values = [pick.choice([0, 0, 1, 5, 9]) for _ in range(pick.randrange(1, 10))]
        assert histories.level_runs(np.array(values), 3.0) == _cheapest_split(values), values


def test_shifts_cover_every_week(spark, data_root):
    runs = histories.neighborhood_fire_shifts(spark, os.path.join(data_root, "sf0.1")).collect()
    weeks = {}
    for row in runs:
        weeks[row["Neighborhood"]] = weeks.get(row["Neighborhood"], 0) + row["n_weeks"]
        assert row["first_week"].weekday() == 0 and row["weekly_mean"] == pytest.approx(row["n_calls"] / row["n_weeks"])
    assert len(set(weeks.values())) == 1 and len(runs) > len(weeks)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_addresses_by_month_are_close(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    true = dict(duck_rows(histories.FIRE_ADDRESSES_BY_MONTH_SQL, tables))
    found = {row["month_end"]: row["n_addresses"] for row in histories.fire_address_ranges_job(spark, tables).collect()}
    assert found.keys() == true.keys()
    assert all(abs(found[month] - n) <= 0.05 * n for month, n in true.items())


def test_no_fires_have_no_history(spark):
    none = calls_from(spark, [(1, "Alarms", "01/01/2018", "(1.0, 2.0)", "x")], COLUMNS)
    assert histories.level_shifts(none, new_output_path(spark, "none")).collect() == []
    assert histories.addresses_by_month(histories.daily_address_sketches(none)).collect() == []
    assert neighbours.nearest_earlier(neighbours.located_fires(none), 2018, new_output_path(spark, "none")).collect() == []
    assert neighbours.fire_series(neighbours.located_fires(none)).collect() == []


def test_record_history(spark):
    nan = float("nan")
    rows = [(5, "a", nan, "x"), (1, "a", nan, None), (1, "a", nan, None), (9, "a", 1.0, "y"), (2, None, 1.0, "x"), (3, None, 1.0, "x")]
    history = histories.record_history(spark.createDataFrame(rows, "ArrivalNo long, RowID string, Delay double, City string"))
    assert {(r["ArrivalNo"], r["version"], r["replaced_by"], r["changed"] and tuple(r["changed"])) for r in history.collect()} == {
        (1, 1, 5, None), (5, 2, 9, ("City",)), (9, 3, None, ("Delay", "City")), (2, 1, None, None), (3, 1, None, None)}


def test_lines_split_by_file_keep_the_files_name(spark, tmp_path):
    lines = [("calls-1.csv", "a"), ("calls-1.csv", "b"), ("calls-2.csv", "c")]
    spark.createDataFrame(lines, "file_name string, line string").coalesce(1).write.partitionBy("file_name").text(str(tmp_path / "feed"))
    assert {(r["file_name"], r["line_no"], r["line"]) for r in read_text_lines(spark, str(tmp_path / "feed")).collect()} == {
        ("calls-1.csv", 1, "a"), ("calls-1.csv", 2, "b"), ("calls-2.csv", 1, "c")}


def test_a_quote_that_is_never_closed_goes_to_quarantine(spark):
    # Made-up records: a quote never closed at the start, in the middle, and one that is fine.
    lines = [("f", 2, '1,"E27,' + "," * 25), ("f", 3, '"1,E27,' + "," * 25), ("f", 4, '1,"E""2,7",' + "," * 25)]
    rows, bad = split_call_records(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [r["UnitID"] for r in rows.collect()] == ['E"2,7'] and {r["line_no"] for r in bad.collect()} == {2, 3}


def test_subtotals_keep_apart_only_calls_of_several_groups(spark):
    pick = random.Random(7)
    dates = ["01/05/2018", "03/01/2018", "01/05/2019", "bad", None]
    single = [(number, pick.choice(["Alarms", None]), pick.choice(dates), pick.choice(["B01", "B02"]), 1.0) for number in range(30)]
    rows = single * 2 + [
        (pick.choice([None, *range(25, 40)]), pick.choice(["Alarms", "Other", "", None]), pick.choice(dates), pick.choice(["B01", "b01", None]),
         pick.choice([None, float("nan"), 0.5, 2.0])) for _ in range(120)]
    expected = {}
    for number, kind, date, battalion, delay in rows:
        year = int(date[-4:]) if date and date != "bad" else None
        for totals in itertools.product((False, True), repeat=3):
            key = (*(None if total else value for total, value in zip(totals, (year, battalion, kind), strict=True)), *totals)
            count, calls, delays = expected.setdefault(key, ([], set(), []))
            count.append(1)
            calls |= {number} - {None}
            delays += [delay] if delay is not None and not math.isnan(delay) else []
    found = histories.subtotals(calls_from(spark, rows, ["CallNumber", "CallType", "CallDate", "Battalion", "Delay"]))
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found.collect()} == {
        key: (len(count), len(calls), sum(delays) / len(delays) if delays else None) for key, (count, calls, delays) in expected.items()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "spark_grouping_id" in plan and not re.search(r"spark_grouping_id#\w+, CallNumber", plan)
