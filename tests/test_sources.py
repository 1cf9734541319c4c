"""Feed validation, JSON typing and Parquet archive semantics on invented input."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from sirenlake.schema import CALL_COLUMNS, CALLS_SCHEMA
from sirenlake.sources.calls import field_count, read_calls_csv, split_call_records
from sirenlake.sources.parquet import read_year, write_by_year, write_new, write_overwrite
from sirenlake.sources.posts import read_json_lines, split_post_lines
from sirenlake.sources.text import read_text_lines

HEADER = ",".join(CALL_COLUMNS)


def _record(**over):
    """An invented 28-field call record as CSV text, with some fields replaced."""
    base = {c: "" for c in CALL_COLUMNS}
    base.update(CallNumber="101", UnitID="E1", CallType="Structure Fire", CallDate="01/02/2018",
                City="San Francisco", Zipcode="94110", ALSUnit="true", NumAlarms="1",
                Neighborhood="Alder", RowID="101-E1", Delay="2.5")
    base.update(over)
    return ",".join(base[c] for c in CALL_COLUMNS)


def _lines(spark, texts, name="calls-0.csv"):
    rows = [(name, i + 1, t) for i, t in enumerate([HEADER] + texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_field_count_respects_quotes(spark):
    df = spark.createDataFrame([('a,"b,c","d""e",',), ("x",), ('"only, one"',)], "line string")
    assert [r[0] for r in df.select(field_count()).collect()] == [4, 1, 1]


def test_split_call_records(spark):
    good_quoted = _record(Address='"100 Block of ""Main"", St"', Zipcode="N/A", NumAlarms="one", Delay="")
    texts = [
        _record(),
        good_quoted,
        "",
        "   ",
        ",".join(_record().split(",")[:12]),
        _record() + ",extra",
        _record(City=" San Francisco", ALSUnit="TRUE"),
    ]
    rows, quarantine = split_call_records(_lines(spark, texts))
    got = rows.collect()
    assert len(got) == 3
    assert got[1]["Address"] == '100 Block of "Main", St'
    assert got[1]["Zipcode"] is None and got[1]["NumAlarms"] is None and got[1]["Delay"] is None
    assert got[2]["City"] == " San Francisco" and got[2]["ALSUnit"] is True
    assert rows.schema == CALLS_SCHEMA
    bad = sorted((r["line_no"], r["n_fields"]) for r in quarantine.collect())
    assert bad == [(6, 12), (7, 29)]


def test_declared_csv_reader_binds_by_position(spark, scratch):
    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join([HEADER, _record(), "", ",".join(_record().split(",")[:12]), _record() + ",x"]) + "\n")
    df = read_calls_csv(spark, folder)
    got = df.collect()
    assert len(got) == 3 and got[1]["Delay"] is None and got[1]["City"] == "San Francisco"
    lines = read_text_lines(spark, folder)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]


POSTS = [
    # Invented blog posts, including malformed and oddly typed lines.
    '{"Id":1,"First":"A","Last":"B","Url":"u","Published":"1/4/2016","Hits":4535,"Campaigns":["twitter","LinkedIn"]}',
    '{"Id": 2, "First": 5, "Hits": "1,234", "Campaigns": ["web", 7, "web"]}',
    '{"Id":3,"First":"S\\u00f8ren","Published":"05/05/2018","Hits":12}',
    '{"Id":4,"First":"trunc',
    '',
    '[1, 2]',
    '{"id":5,"Hits":1.5}',
]


def test_post_lines_typed_per_field(spark):
    lines = spark.createDataFrame([("p.json", i + 1, t) for i, t in enumerate(POSTS)],
                                  "source_file string, line_no long, line string")
    posts, quarantine = split_post_lines(lines)
    got = {r["Id"]: r for r in posts.collect()}
    assert set(got) == {1, 2, 3, None}
    assert got[1]["Campaigns"] == ["twitter", "LinkedIn"] and got[1]["Hits"] == 4535
    assert got[2]["First"] is None and got[2]["Hits"] is None and got[2]["Campaigns"] is None
    assert got[3]["First"] == "Søren" and got[3]["Published"] == "05/05/2018"
    assert got[None]["Hits"] is None
    assert sorted(r["line_no"] for r in quarantine.collect()) == [4, 6]


def test_json_lines_reader_gives_null_rows_for_bad_lines(spark, scratch):
    folder = os.path.join(scratch, f"json-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.json"), "w") as fh:
        fh.write("\n".join(POSTS) + "\n")
    got = read_json_lines(spark, folder).collect()
    assert len(got) == 6
    # the truncated line, the array, and the object with no field of the right key or type
    assert sum(all(v is None for v in r) for r in got) == 3


def test_write_new_fails_and_keeps_content(spark, scratch):
    path = os.path.join(scratch, f"new-{uuid.uuid4().hex}")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    assert sorted(r.x for r in write_new(first, path).collect()) == [1, 2]
    with pytest.raises(AnalysisException):
        write_new(spark.createDataFrame([(3,)], "x int"), path)
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]


def test_overwrite_replaces_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, f"over-{uuid.uuid4().hex}")
    write_overwrite(spark.createDataFrame([(1,), (2,), (2,)], "x int"), path)
    second = spark.createDataFrame([(5,), (5,)], "x int")
    write_overwrite(second, path)
    assert sorted(r.x for r in write_overwrite(second, path).collect()) == [5, 5]


def test_year_partitions_prune(spark, scratch):
    path = os.path.join(scratch, f"years-{uuid.uuid4().hex}")
    df = spark.createDataFrame([(2017, "a"), (2018, "b"), (2018, "b"), (None, "c")], "Year int, v string")
    write_by_year(df, path)
    one = read_year(spark, path, 2018)
    assert sorted(r.v for r in one.collect()) == ["b", "b"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Year" in plan
    assert os.path.isdir(os.path.join(path, "Year=__HIVE_DEFAULT_PARTITION__"))


def test_calls_round_trip_through_csv_and_parquet(spark, data_root, scratch):
    from sirenlake.session import read_table
    from sirenlake.sources.calls import CSV_OPTIONS

    calls = read_table(spark, os.path.join(data_root, "odd"), "fire_calls")
    csv_dir = os.path.join(scratch, f"rt-csv-{uuid.uuid4().hex}")
    (calls.write.options(**CSV_OPTIONS).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv_dir))
    back = read_calls_csv(spark, csv_dir)
    assert back.schema == calls.schema
    assert back.exceptAll(calls).count() == 0 and calls.exceptAll(back).count() == 0

    pq = write_overwrite(calls, os.path.join(scratch, f"rt-pq-{uuid.uuid4().hex}"))
    assert pq.exceptAll(calls).count() == 0 and calls.exceptAll(pq).count() == 0


def test_ingest_rerun_leaves_one_copy(spark, scratch):
    from sirenlake.plans.archives import ingest_call_lines

    lines = _lines(spark, [_record(), _record(RowID="2-E1"), "x,y", ""])
    base = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    first = sorted(tuple(r) for r in ingest_call_lines(lines, f"{base}/calls", f"{base}/q").collect())
    again = sorted(tuple(r) for r in ingest_call_lines(lines, f"{base}/calls", f"{base}/q").collect())
    assert first == again and len(again) == 2
    assert spark.read.parquet(f"{base}/q").count() == 1


def test_incremental_ingest_resumes_by_file(spark, scratch):
    from sirenlake.plans.archives import ingest_call_lines_incremental

    folder = os.path.join(scratch, f"lines-{uuid.uuid4().hex}")
    texts = [_record(), _record(RowID="2-E1"), "x,y", "", _record(RowID="3-E1")]
    everything = _lines(spark, texts)
    # The lines table split into three files, the last arriving after a stop.
    for i, part in enumerate(everything.randomSplit([1.0, 1.0, 1.0], seed=5)):
        staging = os.path.join(scratch, f"stage-{uuid.uuid4().hex}")
        part.coalesce(1).write.parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(staging, name), os.path.join(folder, f"lines-{i}.parquet"))
        os.utime(os.path.join(folder, f"lines-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
        if i == 1:
            out = os.path.join(scratch, f"inc-{uuid.uuid4().hex}")
            ingest_call_lines_incremental(spark, folder, f"{out}/calls", f"{out}/q", f"{out}/ck",
                                          max_files_per_trigger=1)
    got = ingest_call_lines_incremental(spark, folder, f"{out}/calls", f"{out}/q", f"{out}/ck",
                                        max_files_per_trigger=1)
    want, bad = split_call_records(everything)
    assert got.count() == 3 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{out}/q").count() == bad.count() == 1


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    # Made-up lines of uneven length, some blank, some ending in a carriage return.
    (tmp_path / "day").mkdir()
    wanted = {}
    for name, n in (("one.csv", 3000), ("two.csv", 1), ("three.csv", 40)):
        lines = [f"{name} {i} " + "x" * (i % 37) if i % 11 else "" for i in range(n)]
        (tmp_path / "day" / name).write_bytes("".join(line + ("\r\n" if i % 3 else "\n") for i, line in enumerate(lines)).encode())
        wanted |= {(name, i + 1): line for i, line in enumerate(lines)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        assert spark.read.text(str(tmp_path / "day")).rdd.getNumPartitions() > 5
        rows = read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == len(wanted) and {(r["file_name"], r["line_no"]): r["line"] for r in rows} == wanted
