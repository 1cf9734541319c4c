"""Near-duplicate groups by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are looked up by multi-index hashing.  Of two that differ in at
most four bits, either the upper halves differ in at most two or the lower halves
in at most one.  So every fingerprint is filed under its upper half and all
values one bit away, where two that are two bits apart meet halfway, and under
its lower half with at most one bit cleared.  Fingerprints that share an entry
are compared in full.

Where very many different fingerprints share an entry, as within a large group
of edited copies, listing pairs would cost the square of their number.  There,
each is filed under every 64-bit value at most two bits away instead: two meet
under such a value exactly if they differ in at most four bits, so a link from
each to the least one there connects the same groups.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from sirenlake.llm.common import store
from sirenlake.llm.jaccard_join import connected_components
from sirenlake.session import read_table, shuffled

SEED = 42
MAX_DISTANCE = 4
# Entries with more fingerprints than this are settled without listing pairs.
CROWD = 64
_BLOCK = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")
_NO_ID = 2**63 - 1


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


# All 64-bit values with at most two bits set.
_NEAR = [0, *(_signed(1 << i) for i in range(64)), *(_signed(1 << i | 1 << j) for i, j in combinations(range(64), 2))]


def fingerprint(text: bytes, words: int) -> bytes:
    """The 8-byte fingerprint of a text: bits set in over half the hashes of its word shingles.

    A text with fewer words has its whole sequence as one shingle, one without
    words the fingerprint zero.  Long texts are read in blocks.
    """
    ones, n, held, at = np.zeros(64, dtype=np.int64), 0, [], 0
    while at < len(text):
        space = _SPACE.search(text, at + _BLOCK)
        end = space.start() if space else len(text)
        held += text[at:end].lower().split()
        at = end
        size = words if at < len(text) else min(words, len(held) + n * words)
        if size and len(held) >= size:
            joined = b" ".join(held)
            ends = np.cumsum([len(word) + 1 for word in held]) - 1
            starts = [0, *(ends[:-1] + 1).tolist()]
            hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=False)])
            ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
            n += len(hashes) // 8
            held = held[len(held) - words + 1 :]
    return np.packbits(2 * ones > n).tobytes()


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc, fingerprint`` for every row of ``docs``: its ``doc_id``, null ids last, and a long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = b"".join([fingerprint(text.as_py() or b"", words) for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.frombuffer(marks, dtype=">i8").astype(np.int64))], names=["doc", "fingerprint"])

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.col("text").cast("binary").alias("text"))
    return keyed.mapInArrow(compute, "doc long, fingerprint long")


def _entries(marks: DataFrame) -> DataFrame:
    """``key, x``: each fingerprint under the entries of both halves."""
    flip = F.expr("IF(i = 0, 0L, shiftleft(1L, i - 1))")
    upper, lower = F.shiftrightunsigned("x", 32), F.col("x").bitwiseAND(F.lit(2**32 - 1))
    flipped = marks.select("x", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("i")).select("x", flip.alias("flip"))
    sides = flipped.select("x", "flip", F.explode(F.array(F.lit(False), F.lit(True))).alias("low"))
    return sides.where("NOT low OR (x & flip) = flip").select(
        F.when(F.col("low"), lower.bitwiseXOR(F.col("flip")) + F.lit(2**32)).otherwise(upper.bitwiseXOR(F.col("flip"))).alias("key"), "x")


def _close(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_DISTANCE


def links(marks: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints ``x`` that connect all which differ in few bits."""
    entries = _entries(marks)
    shared = store(
        entries.groupBy("key").agg(F.count("*").alias("n"), F.min("x").alias("a"), F.max("x").alias("b")).where("n > 1"), "shared-entries")
    twos = shared.where("n = 2").select("a", "b")
    filed = store(entries.join(shuffled(shared.where("n > 2").select("key", "n")), "key"), "filed")
    few = filed.where(F.col("n") <= CROWD).select("key", F.col("x").alias("a"))
    pairs = few.join(shuffled(few.withColumnRenamed("a", "b")), "key").where("a < b").select("a", "b")
    crowd = filed.where(F.col("n") > CROWD).select("x").distinct()
    near = crowd.select("x", F.explode(F.array(*map(F.lit, _NEAR))).alias("flip")).select(F.expr("x ^ flip").alias("middle"), F.col("x").alias("b"))
    least = near.groupBy("middle").agg(F.min("b").alias("a"), F.max("b").alias("most")).where("a < most").select("middle", "a")
    met = near.join(shuffled(least), "middle").where("a < b").select("a", "b")
    return twos.unionByName(pairs).where(_close("a", "b")).unionByName(met).distinct()


def _connected(pairs: DataFrame) -> DataFrame:
    """``x, component`` for every fingerprint in ``pairs`` (``a < b``).

    Following only the least partner of each joins most of a group, so that few
    of its many pairs are left for the repeated joins of the second search.
    """
    def labelled(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        found = labels.select(F.col("name").alias(column), "component")
        return rows.join(shuffled(found), column, "left").withColumn(column, F.coalesce("component", column)).drop("component")

    first = connected_components(pairs.groupBy("b").agg(F.min("a").alias("a")))
    between = store(labelled(labelled(pairs, "a", first), "b", first).where("a <> b").distinct(), "pairs-between")
    members = pairs.select(F.explode(F.array("a", "b")).alias("x")).distinct()
    members = labelled(members.withColumn("label", F.col("x")), "label", first)
    return labelled(members, "label", connected_components(between)).withColumnRenamed("label", "component")


def similar_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their fingerprints differ in at most ``MAX_DISTANCE``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Fingerprints are written as 16 hexadecimal digits.  A null or blank text has
    the fingerprint zero and links like any other.  Null ids rank last and are
    reported as null; rows that repeat an id are each returned.
    """
    marked = store(fingerprints(docs, words), "fingerprints")
    marks = marked.groupBy(F.col("fingerprint").alias("x")).agg(F.min("doc").alias("doc"))
    components = _connected(store(links(marks.select("x")), "near-fingerprints"))
    named = store(marks.join(shuffled(components), "x", "left").withColumn("component", F.coalesce("component", "x")), "components")
    first = named.groupBy("component").agg(F.min("doc").alias("first"))
    groups = named.join(shuffled(first), "component").select(F.col("x").alias("fingerprint"), "first")
    return marked.join(shuffled(groups), "fingerprint").select(
        F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.nullif("first", F.lit(_NO_ID)).alias("component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents over their four-word shingles, and their groups."""
    return similar_fingerprints(read_table(spark, tables_dir, "documents"))
