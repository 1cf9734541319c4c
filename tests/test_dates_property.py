"""Strict MM/dd/yyyy parsing, ISO weeks and loose M/d/yyyy parsing agree with Python's datetime."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sirenlake.functions.dates import parse_date, parse_loose_mdy_date

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=2)
YEARS = st.text(alphabet="0123456789", min_size=4, max_size=4)
TEXT = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", DIGITS, DIGITS, YEARS),
    st.builds(lambda m, d, y, pad: f"{pad}{m}/{d}/{y}{pad}", DIGITS, DIGITS, YEARS, st.sampled_from(["", " "])),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", YEARS, DIGITS, DIGITS),
    st.text(alphabet="0123456789/- ", max_size=12),
)


def _strict(s):
    if not re.fullmatch(r"\d{2}/\d{2}/\d{4}", s):
        return None
    try:
        return datetime.date(int(s[6:]), int(s[:2]), int(s[3:5]))
    except ValueError:
        return None


def _loose(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if not m:
        return None
    try:
        return datetime.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=300, max_size=300))
def test_date_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = df.select("i", parse_date("s").alias("d"), F.weekofyear(parse_date("s")).alias("w"),
                    parse_loose_mdy_date("s").alias("l")).collect()
    for r in got:
        s = texts[r["i"]]
        # Python's calendar starts at year 1; text naming year 0000 is left out.
        if re.search(r"(^|/)0000$", s.strip()):
            continue
        want = _strict(s)
        assert r["d"] == want, s
        assert r["w"] == (want.isocalendar()[1] if want else None), s
        assert r["l"] == _loose(s), s
