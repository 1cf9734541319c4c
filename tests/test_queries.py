"""Registered analyses without a SQL statement, checked by brute force on the stored tables."""

import datetime
import json
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenlake.plans import breakdowns, posts, primitives
from sirenlake.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _delay_key(d):
    """Sort key for Delay descending: NaN first, numbers high to low, NULL last."""
    if d is None:
        return (2, 0.0)
    if math.isnan(d):
        return (0, 0.0)
    return (1, -d)


def test_positions_follow_delay_order(spark, tables):
    got = primitives.calls_sorted_by_delay(spark, tables).collect()
    n = read_table(spark, tables, "fire_calls").count()
    assert sorted(r["position"] for r in got) == list(range(1, n + 1))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [_delay_key(r["Delay"]) for r in ordered]
    assert keys == sorted(keys)


def test_preview_is_a_sub_multiset(spark, tables):
    cols = ["RowID", "CallType", "CallDate", "Neighborhood", "Delay"]
    got = primitives.limit_preview(spark, tables).collect()
    assert len(got) == 20
    table = Counter(tuple(r) for r in read_table(spark, tables, "fire_calls").select(*cols).collect())
    for row, k in Counter(tuple(r) for r in got).items():
        assert table[row] >= k


def test_least_squares_fit_matches_numpy(spark, tables):
    got = {r["term"]: (r["coefficient"], r["n"]) for r in breakdowns.delay_least_squares_fit(spark, tables).collect()}
    pdf = read_table(spark, tables, "fire_calls").select(
        "Delay", "NumAlarms", "FinalPriority", "UnitSequenceInCallDispatch").toPandas()
    pdf = pdf.dropna()
    pdf = pdf[~np.isnan(pdf["Delay"].astype(float))]
    x = np.column_stack([np.ones(len(pdf)), pdf[["NumAlarms", "FinalPriority", "UnitSequenceInCallDispatch"]]
                         .to_numpy(float)])
    beta = np.linalg.lstsq(x, pdf["Delay"].to_numpy(float), rcond=None)[0]
    for term, b in zip(["intercept", "NumAlarms", "FinalPriority", "UnitSequenceInCallDispatch"], beta):
        assert math.isclose(got[term][0], b, rel_tol=1e-7, abs_tol=1e-9)
        assert got[term][1] == len(pdf)


def test_sampled_matrix_shape(spark, tables):
    got = breakdowns.sampled_corr_matrix(spark, tables).collect()
    assert len(got) == 21
    total = read_table(spark, tables, "fire_calls").count()
    assert len({r["n"] for r in got}) == 1 and 0.05 * total < got[0]["n"] < 0.15 * total
    for r in got:
        assert r["corr"] is None or math.isnan(r["corr"]) or -1.0 - 1e-9 <= r["corr"] <= 1.0 + 1e-9


def _objects(spark, tables):
    """Lines parsed by Python's json module (a brute-force reading of the posts)."""
    out = []
    for r in read_table(spark, tables, "post_json_lines").collect():
        if not r["line"].strip():
            continue
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append(obj)
    return out


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def test_campaign_counts_brute_force(spark, tables):
    want_n, want_hits = Counter(), {}
    for obj in _objects(spark, tables):
        camps = obj.get("Campaigns")
        hits = obj.get("Hits") if _is_int(obj.get("Hits")) else None
        if isinstance(camps, list):
            for c in camps:
                if isinstance(c, str):
                    want_n[c] += 1
                    if hits is not None:
                        want_hits[c] = want_hits.get(c, 0) + hits
    got = {r["campaign"]: (r["n"], r["total_hits"]) for r in posts.blog_campaign_counts(spark, tables).collect()}
    assert got == {c: (n, want_hits.get(c)) for c, n in want_n.items()}


def test_posts_per_year_brute_force(spark, tables):
    want = Counter()
    for obj in _objects(spark, tables):
        pub = obj.get("Published")
        if not isinstance(pub, str):
            continue
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", pub)
        year = None
        if m:
            try:
                year = datetime.date(int(m[3]), int(m[1]), int(m[2])).year
            except ValueError:
                year = None
        want[year] += 1
    got = {r["year"]: r["n"] for r in posts.blog_posts_per_year(spark, tables).collect()}
    assert got == dict(want)


def test_blog_ingest_brute_force(spark, tables):
    objs = _objects(spark, tables)
    stored = posts.blog_json_ingest(spark, tables).collect()
    assert len(stored) == len(objs)
    want = Counter(o.get("Id") if _is_int(o.get("Id")) else None for o in objs)
    assert Counter(r["Id"] for r in stored) == want


def test_sampled_matrix_matches_numpy_on_the_same_sample(spark, tables):
    calls = read_table(spark, tables, "fire_calls")
    cols = ["CallNumber", "IncidentNumber", "Zipcode", "FinalPriority", "NumAlarms",
            "UnitSequenceInCallDispatch", "Delay"]
    # NULL becomes 0 in Spark, where it stays distinct from NaN; pandas would merge them.
    sample = calls.sample(fraction=0.1, seed=7).select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]).toPandas()
    got = {(r["col_a"], r["col_b"]): r for r in breakdowns.sampled_corr_matrix(spark, tables).collect()}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x, y = sample[a].to_numpy(), sample[b].to_numpy()
            row = got[(a, b)]
            assert row["n"] == len(sample)
            if np.isnan(x).any() or np.isnan(y).any():
                assert row["corr"] is not None and math.isnan(row["corr"])
            elif x.std() == 0 or y.std() == 0:
                assert row["corr"] is None
            else:
                assert math.isclose(row["corr"], float(np.corrcoef(x, y)[0, 1]), rel_tol=1e-9, abs_tol=1e-12)


def test_weekly_windows_on_the_table_match_exact_weeks(spark, tables):
    from sirenlake.streaming.calls import stream_weekly_fire_windows

    got = {r["week_start"]: (r["week_end"], r["n"]) for r in stream_weekly_fire_windows(spark, tables).collect()}
    pdf = read_table(spark, tables, "fire_calls").select("CallType", "CallDate").toPandas()
    counts = Counter()
    for ctype, text in zip(pdf["CallType"], pdf["CallDate"]):
        if ctype is None or "Fire" not in ctype or text is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", text):
            continue
        try:
            day = datetime.date(int(text[6:]), int(text[:2]), int(text[3:5]))
        except ValueError:
            continue
        counts[day - datetime.timedelta(days=day.weekday())] += 1
    assert got, "no week was closed"
    # One batch holds the whole table, so every closed week holds all of its rows.
    for start, (end, n) in got.items():
        assert start.weekday() == 0 and end == start + datetime.timedelta(days=6)
        assert n == counts[start]
    latest = max(counts)
    assert set(counts) - set(got) <= {w for w in counts if w > latest - datetime.timedelta(days=21)}
