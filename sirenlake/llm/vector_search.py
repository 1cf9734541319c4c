"""Exact top-k inner-product search with MaxScore pruning.

Every vector component is a query term with a posting for each candidate.  A
term's contribution is counted from its least value in the shard, so it is
never negative and has an upper bound.  Terms with large bounds are essential:
their postings are traversed for all candidates.  The others are probed one by
one, only for candidates that the remaining bounds still let into the top k.
Shards are searched independently and their results merged.  A task reads its
shard first and then lets the queries pass by, so it never holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm.common import store
from sirenlake.session import read_table

SHARD_ROWS = 20_000

_FOUND = "query_id long, vec_id long, score long"


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """The ``k`` best (row, score) of one shard for one query, ties to smaller ids; never the query's own id.

    ``vectors`` has one row per term (component) and one column per candidate.
    """
    bounds = vectors.bounds
    low = np.where(query >= 0, query * bounds[0], query * bounds[1])
    high = np.where(query >= 0, query * bounds[1], query * bounds[0])
    spread = high - low
    order = np.argsort(-spread, kind="stable")
    # After order[:i], the terms still to come add at most rest[i] above their least values.
    rest = np.append(np.cumsum(spread[order][::-1])[::-1], 0)
    essential = int(np.searchsorted(-rest, -rest[0] / 2)) if len(order) else 0
    terms = order[:essential]
    partial = query[terms] @ vectors.postings[terms] + low[order[essential:]].sum()
    live = np.flatnonzero(ids != query_id)
    if len(live) > k:
        # The k candidates that lead so far are scored in full: a threshold no result may miss.
        lead = live[np.argpartition(-partial[live], k - 1)[:k]]
        threshold = (query @ vectors.postings[:, lead]).min()
        live = live[partial[live] + rest[essential] >= threshold]
    scores = partial[live]
    for i in range(essential, len(order)):
        if len(live) <= 4 * k:
            scores = query @ vectors.postings[:, live]
            break
        term = order[i]
        scores = scores + query[term] * vectors.postings[term, live] - low[term]
        if i % 4 == 3:
            competitive = scores + rest[i + 1] >= threshold
            live, scores = live[competitive], scores[competitive]
    best = np.lexsort((ids[live], -scores))[:k]
    return live[best], scores[best]


class _Shard:
    """Postings by term, with the least and largest value of each."""

    def __init__(self, vectors: np.ndarray):
        self.postings = np.ascontiguousarray(vectors.T)
        self.bounds = self.postings.min(axis=1), self.postings.max(axis=1)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` candidates with the largest inner product, all if there are fewer.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers small
    enough for exact products in double precision (below 2**53 in sum).
    Vectors of another length than the query's are no candidates of it.  Of
    rows that share an id, only the one with the least vector counts; rows
    without an id or a vector take no part.  Returns
    ``query_id, rank, vec_id, score``; an empty table gives an empty result.
    """
    stored = store(_one_per_id(candidates), "search-candidates")
    shards = max(1, -(-stored.count() // SHARD_ROWS))
    length = F.size("vector").alias("length")
    rows = stored.select(
        length, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector"
    ).unionByName(_one_per_id(queries).select(
        length, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector"))
    found = (
        rows.repartition("length", "shard").sortWithinPartitions("length", "shard", "is_query")
        .mapInArrow(lambda batches: _search(batches, k), _FOUND)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_per_id(vectors: DataFrame) -> DataFrame:
    return vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search shards one after another; the candidates of each come before its queries."""
    current, held, shard, ids = None, [], None, None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "shard", "is_query")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if a == b:
                continue
            length, number, is_query = keys[:, a].tolist()
            if (length, number) != current:
                current, held, shard = (length, number), [], None
            part = batch.slice(a, b - a)
            part_ids = part.column("vec_id").to_numpy()
            vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(b - a, length)
            if not is_query:
                held.append((part_ids, vectors))
                continue
            if held:
                ids, shard = np.concatenate([h[0] for h in held]), _Shard(np.concatenate([h[1] for h in held]))
                held = []
            if shard is None:
                continue
            hits = [search_shard(ids, shard, q, v, k) for q, v in zip(part_ids, vectors, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(part_ids, [len(at) for at, _ in hits])),
                pa.array(ids[np.concatenate([at for at, _ in hits])]),
                pa.array(np.concatenate([scores for _, scores in hits]).astype(np.int64)),
            ], names=["query_id", "vec_id", "score"])


def whole_number_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component as floor(scale * x).

    Rows with a null id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("long"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), whole.alias("vector")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding, its ten best matches among all others."""
    vectors = whole_number_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
