"""Operators checked against brute-force answers on small invented tables."""

import math
import os
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sirenlake.operators.approx import (
    approx_distinct_per_group,
    approx_quantiles_per_group,
    count_min_heavy_hitters,
)
from sirenlake.operators.correlation import least_squares
from sirenlake.operators.ranking import dense_rank_in_group, dense_rank_top_n, with_global_position
from sirenlake.operators.rows import drop_duplicate_rows, duplicate_key_report, units_per_call
from sirenlake.session import read_table


def _skewed_products(spark, n=3000, seed=3):
    """Invented revenue rows: one category holds half the rows, heavy ties, NULLs."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cat = "hot" if i % 2 == 0 else rnd.choice(["a", "b", "c", None, "Ünïcode"])
        rev = None if rnd.random() < 0.03 else rnd.choice([500, 1000, 1500, 2000, -500]) * rnd.randint(1, 20)
        rows.append((f"p{i}", cat, rev))
    return spark.createDataFrame(rows, "product string, category string, revenue bigint").repartition(13)


def _pandas_dense_rank(pdf):
    out = pdf.copy()
    key = out["category"].fillna("\x00null")
    # NULL revenue ranks after every number: rank by (is_null, -revenue).
    order = out["revenue"].isna().astype(int) * 10**15 - out["revenue"].fillna(0)
    out["rank"] = order.groupby(key).rank(method="dense").astype(int)
    return out


def test_global_position_is_a_permutation_along_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(11)
    got = with_global_position(df, [F.desc("v")]).toPandas().sort_values("position")
    assert list(got["position"]) == list(range(1, 5001))
    assert list(got["v"]) == sorted(got["v"], reverse=True)


def test_dense_rank_in_group_matches_pandas(spark):
    df = _skewed_products(spark)
    got = dense_rank_in_group(df, "category", "revenue").toPandas()
    want = _pandas_dense_rank(df.toPandas())
    key = ["product"]
    merged = got.merge(want, on=key, suffixes=("", "_want"))
    assert len(merged) == len(want) == len(got)
    assert (merged["rank"] == merged["rank_want"]).all()


def test_dense_rank_top_n_keeps_every_tied_row(spark):
    df = _skewed_products(spark)
    got = dense_rank_top_n(df, "category", "revenue", 2).toPandas()
    want = _pandas_dense_rank(df.toPandas())
    want = want[want["rank"] <= 2]
    assert sorted(got["product"]) == sorted(want["product"])
    merged = got.merge(want, on="product", suffixes=("", "_want"))
    assert (merged["rank"] == merged["rank_want"]).all()


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    n = 400
    x = rnd.integers(1, 6, size=(n, 3)).astype(float)
    y = 2.0 + x @ np.array([0.5, -1.25, 3.0]) + rnd.normal(0, 0.1, n)
    rows = [(int(a), int(b), int(c), float(v)) for (a, b, c), v in zip(x, y)]
    rows[0] = (None,) + rows[0][1:]
    rows[1] = rows[1][:3] + (float("nan"),)
    df = spark.createDataFrame(rows, "a int, b int, c int, y double")
    pdf = pd.DataFrame(rows, columns=["a", "b", "c", "y"])
    got = {r["term"]: (r["coefficient"], r["n"]) for r in least_squares(df, "y", ["a", "b", "c"]).collect()}
    used = pdf.dropna()
    design = np.column_stack([np.ones(len(used)), used[["a", "b", "c"]].to_numpy(float)])
    beta = np.linalg.lstsq(design, used["y"].to_numpy(), rcond=None)[0]
    for term, b in zip(["intercept", "a", "b", "c"], beta):
        assert math.isclose(got[term][0], b, rel_tol=1e-9, abs_tol=1e-9)
        assert got[term][1] == len(used)


def test_least_squares_not_unique_gives_null(spark):
    rows = [(1, 2, 1, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b int, c int, y double")
    got = least_squares(df, "y", ["a", "b", "c"]).collect()
    assert all(r["coefficient"] is None for r in got) and all(r["n"] == 10 for r in got)


def test_approximations_within_their_bounds(spark, data_root):
    calls = read_table(spark, os.path.join(data_root, "sf0.01"), "fire_calls").cache()
    pdf = calls.select("CallType", "Neighborhood", "Delay").toPandas()

    est = approx_distinct_per_group(calls.where("CallType IS NOT NULL"), "CallType", "Neighborhood").toPandas()
    exact = pdf.dropna(subset=["CallType"]).groupby("CallType")["Neighborhood"].nunique()
    est = est.set_index("CallType")["n_distinct"]
    assert set(est.index) == set(exact.index)
    assert ((est - exact).abs() <= 0.05 * exact.clip(lower=1)).mean() >= 0.95

    q = approx_quantiles_per_group(calls, "Neighborhood", "Delay").toPandas()
    vals = pdf[pdf["Delay"].notna() & ~np.isnan(pdf["Delay"].astype(float))]
    for _, row in q.iterrows():
        group = vals[vals["Neighborhood"].isna()] if row["Neighborhood"] is None else \
            vals[vals["Neighborhood"] == row["Neighborhood"]]
        d = np.sort(group["Delay"].to_numpy(float))
        assert row["n"] == len(d)
        for p, name in [(0.5, "p50"), (0.9, "p90")]:
            lo = np.searchsorted(d, row[name], side="left")
            hi = np.searchsorted(d, row[name], side="right")
            target = p * len(d)
            assert lo - 0.01 * len(d) - 1 <= target <= hi + 0.01 * len(d) + 1

    fires = calls.where(F.col("CallType").like("%Fire%"))
    hh = count_min_heavy_hitters(fires, "Neighborhood").toPandas()
    fpdf = pdf[pdf["CallType"].fillna("").str.contains("Fire")]
    n_total = len(fpdf)
    true = fpdf["Neighborhood"].fillna("\x00").value_counts()
    got = {("\x00" if k is None else k): v for k, v in zip(hh["Neighborhood"], hh["n"])}
    for key, count in true.items():
        if count > 0.01 * n_total:
            assert key in got
        if key in got:
            assert count <= got[key] <= count + 0.001 * n_total + 1e-9
    calls.unpersist()


def test_duplicate_and_unit_reports(spark):
    rows = [("r1", 1, "x"), ("r1", 1, "x"), ("r1", 1, "y"), ("r2", 2, "x"), (None, 3, "x"), (None, 3, "x")]
    df = spark.createDataFrame(rows, "RowID string, CallNumber int, v string")
    rep = {r["RowID"]: (r["n_rows"], r["n_versions"]) for r in duplicate_key_report(df, "RowID").collect()}
    assert rep == {"r1": (3, 2)}
    dist = {r["units"]: r["n_calls"] for r in units_per_call(df, "CallNumber").collect()}
    assert dist == {2: 1, 1: 2}


def test_rows_are_compared_whole_when_few_columns_are_asked_for(spark):
    nan = float("nan")
    rows = [("r1", 1.0, "x", None, 0.0), ("r1", 1.0, "x", None, -0.0), ("r1", 1.0, None, "x", 0.0), ("r1", 1.0, "X", None, 0.0),
            ("r2", nan, "", None, nan), ("r2", nan, "", None, nan), ("r2", nan, None, None, nan), (None, None, None, None, None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "RowID string, Delay float, a string, b string, c double")
    found = drop_duplicate_rows(df, ["Delay", "RowID"])
    assert found.columns == ["Delay", "RowID"]
    assert sorted(str(r["RowID"]) for r in found.collect()) == ["None", "r1", "r1", "r1", "r2", "r2"]
    assert drop_duplicate_rows(df).count() == 6
    # Of the other columns only the fingerprint is shuffled.
    dealt = re.search(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())[1]
    assert [name.split("#")[0] for name in dealt.split(", ")] == ["Delay", "RowID", "_sl_rest"]


def test_join_bounded_broadcasts_only_small_sides(spark):
    from sirenlake.operators.joins import join_bounded

    big = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), "id")
    small = spark.range(0, 10).select(F.col("id").alias("k2"), (F.col("id") * 2).alias("v"))
    cond = F.col("k") == F.col("k2")
    fast = join_bounded(big, small, cond)
    assert "BroadcastHashJoin" in fast._jdf.queryExecution().executedPlan().toString()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        slow = join_bounded(big, small, cond)
        assert "SortMergeJoin" in slow._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(fast.collect()) == sorted(slow.collect())
    assert fast.count() == 1000


def test_exact_percentiles_match_nearest_rank(spark):
    from sirenlake.operators.ranking import exact_percentiles

    rnd = random.Random(9)
    # Invented delays: group "hot" holds most rows, with NULL groups and values.
    rows = [("hot" if i % 4 else rnd.choice(["a", "b", None]), rnd.choice([1, 2]),
             None if rnd.random() < 0.02 else float(rnd.randint(0, 50)) / 4) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, y int, v double").repartition(9)
    got = {(r["g"], r["y"]): (r["n"], r["p50"], r["p90"])
           for r in exact_percentiles(df, ["g", "y"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    groups = {}
    for g, y, v in rows:
        if v is not None:
            groups.setdefault((g, y), []).append(v)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        want = (n, vals[max(1, math.ceil(n * 0.5)) - 1], vals[max(1, math.ceil(n * 0.9)) - 1])
        assert got[key] == want


def test_heavy_hitters_on_high_cardinality_keys(spark):
    # Invented keys: two heavy keys (one NULL) among thousands of rare ones.
    rows = [("heavy",)] * 900 + [(None,)] * 300 + [(f"k{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(16)
    got = {r["k"]: r["n"] for r in count_min_heavy_hitters(df, "k", share=0.01).collect()}
    n = len(rows)
    assert 900 <= got["heavy"] <= 900 + 0.001 * n
    assert 300 <= got[None] <= 300 + 0.001 * n
    assert all(v > 0.01 * n for v in got.values())


def test_global_position_splits_a_repeated_key(spark):
    # Invented input where most rows share one sort key.
    df = spark.range(0, 6000).select(F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id")).alias("v"))
    got = with_global_position(df.repartition(12), [F.asc("v")]).toPandas().sort_values("position")
    assert list(got["position"]) == list(range(1, 6001))
    assert list(got["v"]) == sorted(got["v"])


def test_correlation_matrix_agrees_with_single_pairs(spark, data_root):
    from sirenlake.functions.stats import pearson
    from sirenlake.operators.correlation import corr_matrix

    calls = read_table(spark, os.path.join(data_root, "odd"), "fire_calls")
    for nulls in ("zero", "drop"):
        matrix = {(r[0], r[1]): r[2] for r in corr_matrix(calls, nulls=nulls, with_count=True).collect()}
        assert len(matrix) == 21
        single = calls.agg(*[pearson(a, b, nulls) for a, b in matrix]).first()
        for c, c2 in zip(matrix.values(), single):
            assert (c is None and c2 is None) or (c != c and c2 != c2) or math.isclose(c, c2, rel_tol=1e-9)

