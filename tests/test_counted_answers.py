"""Counting questions answered from one scan agree with a plain Python count."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sirenlake.plans.jobs import ALL, DISTINCT, TOP, counted_answers

# Invented rows: a small text key, a small numeric key and a flag, with NULLs and ties.
ROW = st.tuples(st.sampled_from(["a", "b", "B", None]), st.sampled_from([1, 2, 3, None]), st.booleans())


def _top(counter, numeric):
    def order(item):
        key, n = item
        if numeric:
            return (-n, key is not None, key if key is not None else 0)
        return (-n, key is not None, key if key is not None else "")

    return sorted(counter.items(), key=order)[0]


@settings(max_examples=3, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=60))
def test_counted_answers_match_python(spark, rows):
    df = spark.createDataFrame(rows, "t string, k int, f boolean")
    got = counted_answers(df, [
        ("text_top", TOP, F.col("f"), F.col("t")),
        ("num_top", TOP, F.lit(True), F.col("k")),
        ("text_all", ALL, F.lit(True), F.col("t")),
        ("num_distinct", DISTINCT, ~F.col("f"), F.col("k")),
    ]).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["question"], []).append((r["answer"], r["n"]))

    flagged = Counter(t for t, _, f in rows if f)
    if flagged:
        key, n = _top(flagged, numeric=False)
        assert by_q["text_top"] == [(key, n)]
    else:
        assert "text_top" not in by_q
    key, n = _top(Counter(k for _, k, _ in rows), numeric=True)
    assert by_q["num_top"] == [(None if key is None else str(key), n)]
    assert sorted(by_q["text_all"], key=str) == sorted(Counter(t for t, _, _ in rows).items(), key=str)
    want = {None if k is None else str(k) for _, k, f in rows if not f}
    assert sorted(by_q.get("num_distinct", []), key=str) == sorted(((k, None) for k in want), key=str)
