"""Late corrections, batch by batch, against a plain comparison of all pairs of records."""

import datetime
import random

from sirenlake.session import new_output_path
from sirenlake.streaming.common import read_parquet_stream, run_until_drained
from sirenlake.streaming.late_corrections import LateCorrections, beside_first_delivered, late_corrections_writer

ARRIVALS = "ArrivalNo bigint, RowID string, CallNumber int, CallType string, CallDate string, Delay float"


def _day(text):
    try:
        return datetime.datetime.strptime(text or "", "%m/%d/%Y").date()
    except ValueError:
        return None


def _late(rows):
    """(ArrivalNo, RowID) of the corrections that came over 60 days late, by comparing every pair."""
    found = set()
    for number, row_id, _, _, date, _ in rows:
        before = [r for r in rows if r[0] < number]
        if row_id is not None and _day(date) and any(r[1] == row_id for r in before) and any(
                _day(r[4]) and (_day(r[4]) - _day(date)).days > 60 for r in before):
            found.add((number, row_id))
    return found


def test_reports_follow_records_in_any_order(spark):
    rng = random.Random(5)
    start = datetime.date(2018, 1, 1)
    rows = []
    for number in range(90):
        day = start + datetime.timedelta(days=rng.choice([number, number, rng.randrange(90)]) * 2)
        date = rng.choice([f"{day:%m/%d/%Y}"] * 9 + [None, "02/31/2018"])
        rows.append((number, rng.choice([None, "", "a", "a", "b", "c", str(number % 30)]), number, None, date, float("nan")))
    rng.shuffle(rows)
    batches = [rows[:25], rows[25:50] + rows[:5], rows[50:], rows[60:70]]
    base = new_output_path(spark, "late-test")
    schema = spark.createDataFrame([], ARRIVALS).schema
    reports = LateCorrections(spark, f"{base}/reports")
    assert reports.read().count() == 0
    seen = []
    for batch in batches:
        seen += batch
        spark.createDataFrame(batch, schema).write.mode("append").parquet(f"{base}/in")
        stream = read_parquet_stream(spark, f"{base}/in", schema)
        run_until_drained(late_corrections_writer(stream, reports), f"{base}/checkpoint")
        got = [(r["ArrivalNo"], r["RowID"]) for r in reports.read().collect()]
        assert len(got) == len(set(got)) and set(got) == _late(seen)
    assert len(got) > 10
    # The last batch, which held only copies, is applied again, as after a stop before the stream noted its end.
    reports.apply(beside_first_delivered(spark.createDataFrame([], schema)), 3)
    assert {(r["ArrivalNo"], r["RowID"]) for r in reports.read().collect()} == set(got)


def test_state_holds_one_row_per_row_id(spark):
    """Neither records without a row id nor copies and later versions add to what the stream keeps."""
    base = new_output_path(spark, "late-state-test")
    schema = spark.createDataFrame([], ARRIVALS).schema
    reports = LateCorrections(spark, f"{base}/reports")
    first = [(3, "b", 1, None, "06/01/2018", 0.0), (5, "a", 2, "Alarms", "01/01/2018", None), (6, None, 3, None, "01/01/2018", 1.0),
             (6, None, 3, None, "01/01/2018", 1.0), (7, "", 4, None, None, 1.0), (8, "a", 5, None, "bad", 1.0)]
    # An earlier version of "a" makes number 5, delivered before it, a correction; number 8 comes again.
    second = [(1, "a", 6, None, "01/02/2018", 2.0), (8, "a", 5, None, "bad", 1.0)]
    for batch, expected in ((first, []), (second, [(5, "a", 2, "Alarms", datetime.date(2018, 1, 1), None)])):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
        writer = late_corrections_writer(read_parquet_stream(spark, f"{base}/in", schema), reports)
        query = writer.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        assert sum(state["numRowsTotal"] for state in query.lastProgress["stateOperators"]) == 3
        assert [tuple(row) for row in reports.read().collect()] == expected
