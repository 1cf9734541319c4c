"""Empty input, invalid dates, all-NULL delays, count sums and other delimiters."""

import os
import uuid

from pyspark.sql import functions as F

from sirenlake.operators.correlation import corr_matrix
from sirenlake.plans import breakdowns
from sirenlake.plans import questions as q
from sirenlake.schema import CALLS_SCHEMA, columns_of_type
from sirenlake.session import read_table
from sirenlake.sources.calls import read_calls_csv, read_calls_csv_inferred
from tests.fixtures import calls_from


def test_empty_input_gives_empty_answers(spark):
    empty = spark.createDataFrame([], CALLS_SCHEMA)
    assert q.busiest_month(empty, 2018).count() == 0
    assert q.busiest_neighborhood(empty, 2018, "SF").count() == 0
    assert q.slowest_response(empty, 2018, "SF").count() == 0
    assert q.call_type_frequency(empty).count() == 0
    m = corr_matrix(empty).collect()
    assert len(m) == 21 and all(r["corr"] is None for r in m)


def test_text_year_separates_invalid_dates(spark):
    # Invented fire calls: three of 2018 with impossible dates, two valid in March.
    t = calls_from(spark, [
        ("a", "Structure Fire", "02/30/2018", "SF", "N", 1, 3, 1.0),
        ("b", "Structure Fire", "02/31/2018", "SF", "N", 1, 3, 1.0),
        ("c", "Outside Fire", "3/5/2018", "SF", "N", 1, 3, 1.0),
        ("d", "Outside Fire", "03/05/2018", "SF", "N", 1, 3, 1.0),
        ("e", "Outside Fire", "03/06/2018", "SF", "N", 1, 3, 1.0),
    ])
    assert [tuple(r) for r in q.busiest_month(t, 2018, "%Fire%", year_match="text").collect()] == [(None, 3)]
    assert [tuple(r) for r in q.busiest_month(t, 2018, "%Fire%").collect()] == [(3, 2)]


def test_all_null_delays_still_answer(spark):
    t = calls_from(spark, [
        ("a", "X", "01/02/2018", "San Francisco", "Birch", 1, 3, None),
        ("b", "X", "01/02/2018", "San Francisco", "Alder", 1, 3, None),
    ])
    assert [tuple(r) for r in q.slowest_response(t, 2018, "San Francisco").collect()] == [("Alder", None)]


def test_group_counts_sum_to_rows(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = read_table(spark, tables, "fire_calls").count()
    for fn in (breakdowns.neighborhood_call_counts, breakdowns.city_spelling_counts,
               breakdowns.weekly_call_counts, breakdowns.call_type_year_counts):
        assert fn(spark, tables).agg(F.sum("n")).first()[0] == rows


def test_numeric_discovery_can_widen(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4.0, "x")], "a int, b bigint, c float, d double, e string")
    assert columns_of_type(df) == ["a", "c"]
    assert columns_of_type(df, None) == ["a", "b", "c", "d"]


def test_csv_with_other_delimiter_and_codes(spark, scratch):
    folder = os.path.join(scratch, f"semi-{uuid.uuid4().hex}")
    os.makedirs(folder)
    header = ";".join(CALLS_SCHEMA.fieldNames())
    fields = ["5", "E1", "x", "Structure Fire", "01/02/2018", "", "", "", '"1 Main; St"', "SF", "941x0",
              "B01", "03", "", "", "", "3", "false", "", "2", "", "1", "", "", "N", "", "5-E1", "1.5"]
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write(header + "\n" + ";".join(fields) + "\n")
    row = read_calls_csv(spark, folder, sep=";").first()
    assert row["Address"] == "1 Main; St" and row["StationArea"] == "03"
    assert row["IncidentNumber"] is None and row["Zipcode"] is None and row["Delay"] == 1.5
    inferred = read_calls_csv_inferred(spark, folder, sep=";")
    assert dict(inferred.dtypes)["StationArea"] == "int" and inferred.first()["StationArea"] == 3
