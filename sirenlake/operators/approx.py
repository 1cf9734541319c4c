"""Approximate aggregates for inputs too large to count exactly.

* ``approx_distinct_per_group``: HyperLogLog++ per group (``approx_count_distinct``).
  The relative standard deviation defaults to 2%, so 95% of estimates fall
  within about 4% of the true count.
* ``approx_quantiles_per_group``: Greenwald-Khanna summaries (``percentile_approx``);
  ``accuracy`` a bounds the rank error by n / a.
* ``count_min_heavy_hitters``: a count-min sketch built with Spark aggregates.
  Its size is fixed by (eps, delta), not by the data: ``depth x width`` cells;
  candidate keys are the few keys heavy within some partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_per_group(
    df: DataFrame, group: str, column: str, rsd: float = 0.02, name: str = "n_distinct"
) -> DataFrame:
    """Approximate number of distinct non-NULL ``column`` values per ``group``."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles_per_group(
    df: DataFrame,
    group: str,
    column: str,
    probs: Sequence[float] = (0.5, 0.9),
    names: Sequence[str] = ("p50", "p90"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of the non-NULL, non-NaN values of ``column`` per group.

    Each result is one of the group's values; ``n`` counts the values used.
    Groups without any usable value are omitted.
    """
    used = df.where(F.col(column).isNotNull() & ~F.isnan(F.col(column)))
    q = F.percentile_approx(column, list(probs), accuracy)
    out = used.groupBy(group).agg(q.alias("_sl_q"), F.count(F.lit(1)).alias("n"))
    return out.select(
        group, *[F.col("_sl_q")[i].alias(nm) for i, nm in enumerate(names)], "n"
    )


def heaviest(counts: dict, size: int) -> dict:
    """Cut counters to ``size`` as Misra and Gries do: all give up the count of the first one left out."""
    if len(counts) <= size:
        return counts
    over = sorted(counts.values(), reverse=True)[size]
    return {k: c - over for k, c in counts.items() if c > over}


def _partition_heavy_keys(key: str, share: float):
    """A ``mapInPandas`` function: a bounded set of keys with all above ``share`` of the partition's rows."""
    size = int(1 / share) + 1

    def heavy(batches):
        import pandas as pd

        counts: dict = {}
        for pdf in batches:
            for k, c in pdf[key].value_counts(dropna=False).items():
                k = None if pd.isna(k) else k
                counts[k] = counts.get(k, 0) + int(c)
            counts = heaviest(counts, size)
        if counts:
            yield pd.DataFrame({key: list(counts)}, dtype=object)

    return heavy


def count_min_heavy_hitters(
    df: DataFrame,
    key: str,
    share: float = 0.01,
    eps: float = 0.001,
    delta: float = 0.01,
    name: str = "n",
) -> DataFrame:
    """Keys whose estimated count exceeds ``share`` of all rows, with the estimate.

    The estimate never undercounts, and exceeds the true count by at most
    ``eps * N`` with probability ``1 - delta`` (N = number of rows).  The
    sketch has ``ceil(ln(1/delta))`` rows of ``ceil(e/eps)`` counters, built by
    one partial-then-final aggregation, and is broadcast: its size is fixed by
    ``eps`` and ``delta``, not by the data.

    Candidates are bounded too: a key holding more than ``share`` of all rows
    holds more than ``share`` of at least one partition, so each partition
    names at most ``1/share`` locally heavy keys (counted with pandas inside
    the task) and only those are probed against the sketch.  A NULL key is
    one key.
    """
    depth = max(1, math.ceil(math.log(1.0 / delta)))
    width = max(1, math.ceil(math.e / eps))

    def cells(c):
        return F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_sl_row"),
                        F.pmod(F.xxhash64(F.lit(i), c), F.lit(width)).alias("_sl_col"),
                    )
                    for i in range(depth)
                ]
            )
        ).alias("_sl_cell")

    sketch = (
        df.select(cells(F.col(key)))
        .select("_sl_cell.*")
        .groupBy("_sl_row", "_sl_col")
        .agg(F.count(F.lit(1)).alias("_sl_cnt"))
    )
    # Every sketch row sums to N, the number of rows counted.
    sketch = sketch.withColumn("_sl_total", F.sum("_sl_cnt").over(Window.partitionBy("_sl_row")))
    keyed = df.select(key)
    candidates = keyed.mapInPandas(_partition_heavy_keys(key, share), keyed.schema).distinct()
    probes = candidates.select(F.col(key), cells(F.col(key))).select(key, "_sl_cell.*")
    est = (
        probes.join(F.broadcast(sketch), ["_sl_row", "_sl_col"])
        .groupBy(key)
        .agg(F.min("_sl_cnt").alias(name), F.max("_sl_total").alias("_sl_total"))
    )
    return est.where(F.col(name) > F.lit(share) * F.col("_sl_total")).select(key, name)
