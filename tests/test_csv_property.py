"""The CSV field counter and parser agree with Python's csv module on random records."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sirenlake.sources.calls import CSV_OPTIONS, field_count

# Made-up field text: letters, spaces, commas, quotes and a non-ASCII letter.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é1')), min_size=1, max_size=8)
RECORD = st.lists(FIELD, min_size=1, max_size=6)


def _encode(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, doublequote=True, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=3, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=150, max_size=150))
def test_field_count_and_values(spark, records):
    lines = [_encode(r) for r in records]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    schema = ", ".join(f"c{j} string" for j in range(6))
    got = df.select("i", field_count().alias("nf"), F.from_csv("line", schema, CSV_OPTIONS).alias("r")).collect()
    for row in sorted(got, key=lambda r: r["i"]):
        fields = records[row["i"]]
        assert row["nf"] == len(fields), (lines[row["i"]], fields)
        parsed = [row["r"][f"c{j}"] for j in range(len(fields))]
        assert parsed == fields, (lines[row["i"]], fields, parsed)
