"""Frequencies, top-k, global positions, dense ranks and exact percentiles.

Scale notes
-----------
* ``top_groups`` and ``top_rows`` end in ``orderBy(...).limit(k)``, which Spark
  plans as ``TakeOrderedAndProject``: each task keeps k rows, no full sort.
* ``with_global_position`` numbers rows of a total order without moving every
  row into one task (what ``row_number()`` over an unpartitioned window does):
  a range-partitioned sort spreads the rows, the sorted rows are checkpointed
  with their partition and index, each partition's size is counted from the
  checkpoint, and the per-partition offsets (one row per partition, a
  proven bound) are broadcast back.
* Dense ranks rank the *distinct* (group, value) pairs, which collapses
  repeated values before any shuffle, then join the ranks back to the rows.
  ``dense_rank_top_n`` relies on Spark's ``WindowGroupLimit``, which keeps at
  most n distinct values per group in every partition before the shuffle, so
  a group holding a third of all rows still sends only n values per task.
  ``dense_rank_in_group`` derives ranks from global positions, so a hot group
  is split across many range partitions instead of one task.
* Ranks are joined back to the rows with ``join_bounded``: the ranked pairs
  are stored, and broadcast only when their size is small, so the full table
  is not shuffled to meet them.
* Tables that are already grouped, such as counts, hold one row per key; they
  are ranked in place by ``top_n_ranks``, without a join.
* ``exact_percentiles`` finds each group's nearest-rank values by their
  global position, so no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.operators.joins import join_bounded
from sirenlake.session import ensure_checkpoint_dir

_PID = "_sl_pid"
_MID = "_sl_mid"
_OFF = "_sl_off"


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_count(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key (NULL is a group; repeated rows count each time)."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def top_groups(df: DataFrame, keys, k: int = 1, name: str = "n") -> DataFrame:
    """The k most frequent keys with their counts.

    Ties go to the smaller key, NULL first, so the answer is deterministic.
    """
    ks = _keys(keys)
    order = [F.desc(name)] + [F.asc_nulls_first(c) for c in ks]
    return group_count(df, ks, name).orderBy(*order).limit(k)


def top_rows(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first k rows of a total order (arg-max generalised to k rows)."""
    return df.orderBy(*order).limit(k)


def with_small_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a result already bounded by a limit (a top-k report)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... along ``order``, computed in parallel.

    The sorted rows are tagged with their partition and in-partition index
    and checkpointed.  Partition sizes and the final positions are both read
    from the checkpoint, so they agree even if tasks are retried or executors
    lost; two separate sorts could sample different range bounds.  With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` on, Spark removes the
    checkpoint once the result is no longer in use.  Equal sort keys
    receive consecutive positions in an unspecified order, and a row number
    as the final sort key keeps a heavily repeated key from landing in one
    task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The last sort key numbers the input rows, so even one value shared by a
    # third of all rows is split by the range bounds over many tasks.
    sequenced = df.select("*", F.monotonically_increasing_id().alias("_sl_seq"))
    tagged = sequenced.orderBy(*order, F.col("_sl_seq")).select(
        *[F.col(c) for c in df.columns],
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    ).checkpoint()
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_sl_cnt"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_sl_cnt").over(before), F.lit(0)).alias(_OFF))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's index within its partition in the lower 33 bits.
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    # One offset per sort partition: a proven bound for the broadcast.
    return tagged.join(F.broadcast(offsets), _PID).select(
        *[F.col(c) for c in df.columns], (F.col(_OFF) + local + 1).alias(name)
    )


def _value_order(value: str, descending: bool) -> Column:
    return F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)


def _join_ranks(df: DataFrame, ranks: DataFrame, group: str, value: str, name: str) -> DataFrame:
    ranks = ranks.select(
        F.col(group).alias("_sl_g"), F.col(value).alias("_sl_v"), F.col(name).alias("_sl_rank")
    )
    cond = F.col(group).eqNullSafe(F.col("_sl_g")) & F.col(value).eqNullSafe(F.col("_sl_v"))
    joined = join_bounded(df, ranks, cond)
    return joined.select(*[F.col(c) for c in df.columns], F.col("_sl_rank").alias(name))


def dense_rank_top_n(
    df: DataFrame, group: str, value: str, n: int, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Rows whose value is among the top ``n`` distinct values of their group.

    ``rank`` is the dense rank (ties share a rank, no gaps); NULL values rank
    after all numbers; a NULL group is one group.  Every qualifying row is
    kept, repeated rows included.
    """
    return _join_ranks(df, top_n_pairs(df, group, value, n, name, descending), group, value, name)


def top_n_pairs(
    df: DataFrame, group: str, value: str, n: int, name: str = "rank", descending: bool = True
) -> DataFrame:
    """The distinct (group, value) pairs with dense rank at most ``n`` within their group."""
    return top_n_ranks(df.select(group, value).distinct(), group, value, n, name, descending)


def top_n_ranks(
    df: DataFrame, group: str, value: str, n: int, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Rows of an already grouped table with dense rank at most ``n`` within their group."""
    w = Window.partitionBy(group).orderBy(_value_order(value, descending))
    return df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= n)


def dense_rank_in_group(
    df: DataFrame, group: str, value: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Every row with the dense rank of its value within its group."""
    pairs = df.select(group, value).distinct()
    order = [F.asc_nulls_first(group), _value_order(value, descending)]
    positioned = with_global_position(pairs, order, "_sl_pos")
    starts = positioned.groupBy(group).agg(F.min("_sl_pos").alias("_sl_start"))
    starts = starts.select(F.col(group).alias("_sl_sg"), "_sl_start")
    ranked = join_bounded(positioned, starts, F.col(group).eqNullSafe(F.col("_sl_sg"))).select(
        group, value, (F.col("_sl_pos") - F.col("_sl_start") + 1).cast("int").alias(name)
    )
    return _join_ranks(df, ranked, group, value, name)


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group, without gathering a group in one task.

    The p-th percentile of n values is the value at rank ``ceil(p * n)`` in
    ascending order (at least 1).  Values are numbered along (groups, value)
    by ``with_global_position``, whose range-partitioned sort splits a large
    group across many tasks; each group's first position and size come from
    one aggregate, and the wanted values are fetched by their global
    position, a unique key, so no group skews the join.  NULL values are
    skipped.  Returns the groups, ``n`` and one column per name.
    """
    used = df.where(F.col(value).isNotNull()).select(*groups, value)
    order = [F.asc_nulls_first(g) for g in groups] + [F.asc(value)]
    positioned = with_global_position(used, order, "_sl_pos")
    bounds = positioned.groupBy(*groups).agg(
        F.min("_sl_pos").alias("_sl_start"), F.count(F.lit(1)).alias("n")
    )
    at = [F.col("_sl_start") - 1 + F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(p))) for p in probs]
    wanted = bounds.select(*groups, "n", F.posexplode(F.array(*at)).alias("_sl_i", "_sl_at"))
    picked = join_bounded(
        positioned.select(F.col("_sl_pos"), F.col(value).alias("_sl_value")),
        wanted,
        F.col("_sl_pos") == F.col("_sl_at"),
    )
    return picked.groupBy(*groups).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_sl_i") == i, F.col("_sl_value"))).alias(name) for i, name in enumerate(names)],
    )
