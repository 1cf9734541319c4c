"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Two sets this similar share a token early in any order that all sets follow, so
only a short prefix of each set needs an index.  Several global orders are used,
and a pair is a candidate only if it shares a prefix token under every one; the
filters are intersected before any set is compared.

1. A scan counts tokens into bit maps of fixed size.  Every order puts tokens
   that occur once first, then rare ones, then common ones, so that common
   tokens hardly ever fall into a prefix.  Collisions only change the order.
2. A second scan files the prefix tokens that may occur elsewhere.  Each bucket
   of equal tokens links its members to the set that stands earliest in it,
   which settles large groups of near copies without listing their pairs.
3. What is left are pairs between different components; all of those that pass
   the filters are compared, so no link between components is missed.

Sets are exact up to 64-bit hashes of n-grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import chunks, identified, identity_of, store, text_bytes, whole_groups
from sirenlake.session import read_table, shuffled

ORDERS = 3
CHUNK_BYTES = 16 << 20
_BLOCK = 1 << 20
# Tokens are counted in groups by their first 12 bits, and known there by their next 32.
_GROUP_BITS = 12
# One bit map per count: tokens in at least so many sets; cells are named by a token's first bits.
COUNT_LEVELS = ((2, 27), (16, 24), (256, 24), (4096, 24))

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, ASCII letters in lower case, and the row it is in."""
    letter = ~_SPACE[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    starts[cuts] = letter[cuts]
    start = np.flatnonzero(starts)
    if not len(start):
        return np.zeros(0, dtype=np.uint64), start
    ends = letter.copy()
    ends[:-1] &= ~letter[1:]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = letter[cuts - 1]
    end = np.flatnonzero(ends) + 1
    # Horner's rule over a word, for all words at once, one byte further each step.
    length = end - start
    hashes = length.astype(np.uint64)
    at = np.arange(len(start))
    step = 0
    lowered = _LOWER[data]
    while len(at):
        hashes[at] = (hashes[at] + lowered[start[at] + step] + np.uint64(1)) * _BASE
        hashes[at] ^= hashes[at] >> np.uint64(32)
        step += 1
        at = at[length[at] > step]
        if step == 64 and len(at):
            for i in at.tolist():
                rest = bytes(lowered[start[i] + step : end[i]].astype(np.uint8))
                hashes[i] ^= np.uint64(int.from_bytes(hashlib.blake2b(rest, digest_size=8).digest(), "little"))
            break
    return hashes, np.searchsorted(offsets, start, side="right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of every row as (token, row), sorted by row and token.

    A row with fewer than ``words`` words has its whole sequence as one token;
    a row without words has none.
    """
    hashes, row = _word_hashes(data, offsets)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    tokens = np.zeros(len(hashes), dtype=np.uint64)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    in_row = counts[row]
    for i in range(words):
        inside = np.flatnonzero(place + i < in_row)
        tokens[inside] = _scramble(tokens[inside] * np.uint64(3) + hashes[inside + i])
    whole = (place + words <= in_row) | (place == 0)
    tokens, row = tokens[whole], row[whole]
    order = np.lexsort((tokens, row))
    tokens, row = tokens[order], row[order]
    new = np.ones(len(tokens), dtype=bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (row[1:] != row[:-1])
    return tokens[new], row[new]


def _set_names(tokens: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of tokens, and a 16-byte name that equal sets share."""
    sizes = np.bincount(row, minlength=rows)
    names = np.zeros((rows, 2), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        first = np.cumsum(sizes) - sizes
        names[filled, 0] = np.add.reduceat(_scramble(tokens + _BASE), first[filled])
        names[filled, 1] = np.add.reduceat(_scramble(tokens ^ _BASE), first[filled])
    return sizes, names


def _blocks(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about a block of text: (first row, bytes, offsets)."""
    data, offsets = text_bytes(table["text"])
    row = 0
    while row < table.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK, side="right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def _binary(names: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(names), [None, pa.py_buffer(np.ascontiguousarray(names))]).cast(pa.binary())


_SCANNED = "doc long, text_hash long, size int, name binary, part int, tokens binary"


def _scan(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """One row per document with its set's name, and rows of tokens to count, by group of tokens."""
    for table in chunks(batches, "text", CHUNK_BYTES):
        seen = []
        for first, data, offsets in _blocks(table):
            rows = len(offsets) - 1
            tokens, row = shingle_sets(data, offsets, words)
            sizes, names = _set_names(tokens, row, rows)
            seen.append(tokens)
            part = table.slice(first, rows)
            yield pa.RecordBatch.from_arrays([
                part["doc"].combine_chunks(), part["text_hash"].combine_chunks(), pa.array(sizes.astype(np.int32)),
                _binary(names), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names=_names(_SCANNED))
        tokens = np.sort(np.concatenate(seen))
        groups = np.searchsorted(tokens >> np.uint64(64 - _GROUP_BITS), np.arange(2**_GROUP_BITS + 1).astype(np.uint64))
        short = (tokens >> np.uint64(32 - _GROUP_BITS)).astype(np.uint32)
        some = np.flatnonzero(np.diff(groups))
        yield pa.RecordBatch.from_arrays([
            *(pa.nulls(len(some), t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.binary())),
            pa.array(some.astype(np.int32)),
            pa.array([short[groups[g] : groups[g + 1]].tobytes() for g in some.tolist()], pa.binary()),
        ], names=_names(_SCANNED))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of tokens, the part of every bit map that its tokens fall into."""
    for table in whole_groups(batches, "part"):
        parts = table["part"].to_numpy()
        blobs = table["tokens"].to_pylist()
        for part in np.unique(parts).tolist():
            tokens = np.sort(np.frombuffer(b"".join(b for b, p in zip(blobs, parts, strict=True) if p == part), np.uint32))
            new = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            counts = np.diff(np.append(new, len(tokens)))
            maps = []
            for least, bits in COUNT_LEVELS:
                cells = np.zeros(1 << (bits - _GROUP_BITS), dtype=bool)
                cells[tokens[new[counts >= least]] >> np.uint32(32 - bits + _GROUP_BITS)] = True
                maps.append(np.packbits(cells).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([maps], pa.list_(pa.binary()))], names=["part", "maps"])


def _count_maps(scanned: DataFrame) -> list[np.ndarray]:
    """The bit maps of ``COUNT_LEVELS``, 22 MB in all for any number of documents."""
    maps = [np.zeros((2**_GROUP_BITS, 1 << (bits - _GROUP_BITS - 3)), dtype=np.uint8) for _, bits in COUNT_LEVELS]
    counted = (
        scanned.where("part IS NOT NULL").select("part", "tokens").repartition("part").sortWithinPartitions("part")
        .mapInArrow(_count, "part int, maps array<binary>")
    )
    for row in counted.collect():
        for whole, part in zip(maps, row["maps"], strict=True):
            whole[row["part"]] = np.frombuffer(part, dtype=np.uint8)
    return [m.ravel() for m in maps]


def _commonness(tokens: np.ndarray, maps: list[np.ndarray]) -> np.ndarray:
    """How many count levels each token reaches; 0 means that no other set has it."""
    level = np.zeros(len(tokens), dtype=np.uint64)
    for (_, bits), cells in zip(COUNT_LEVELS, maps, strict=True):
        cell = (tokens >> np.uint64(64 - bits)).astype(np.int64)
        level += (cells[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1
    return level


_POSTING = "by int, token long, name binary, size int, at int"


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, maps) -> Iterator[pa.RecordBatch]:
    """The prefix tokens of every set under each order, but for tokens that no other set has."""
    for table in chunks(batches, "text", CHUNK_BYTES):
        known: set[bytes] = set()
        for _, data, offsets in _blocks(table):
            tokens, row = shingle_sets(data, offsets, words)
            sizes, names = _set_names(tokens, row, len(offsets) - 1)
            fresh = np.zeros(len(sizes), dtype=bool)
            for i, name in enumerate(names):
                if sizes[i] and (key := name.tobytes()) not in known:
                    known.add(key)
                    fresh[i] = True
            tokens, row = tokens[fresh[row]], row[fresh[row]]
            first = np.cumsum(np.bincount(row, minlength=len(sizes))) - np.bincount(row, minlength=len(sizes))
            level = _commonness(tokens, maps.value)
            length = sizes - -(-sizes * percent // 100) + 1
            for by in range(ORDERS):
                mixed = _scramble(tokens + np.uint64((by + 1) * int(_BASE) % 2**64))
                order = np.lexsort((level << np.uint64(60) | mixed >> np.uint64(4), row))
                at = np.arange(len(order)) - first[row]
                chosen = (at < length[row]) & (level[order] > 0)
                of = row[chosen]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(of), by, dtype=np.int32)), pa.array(tokens[order][chosen].view(np.int64)),
                    _binary(names[of]), pa.array(sizes[of].astype(np.int32)), pa.array(at[chosen].astype(np.int32)),
                ], names=_names(_POSTING))


def _may_link(a: str, b: str, percent: int):
    """Whether sets whose first common token stands at ``at`` can still be similar enough."""
    least = F.least(F.col(f"{a}.size") - F.col(f"{a}.at"), F.col(f"{b}.size") - F.col(f"{b}.at"))
    return (100 + percent) * least >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _in_every_order(pairs: DataFrame) -> DataFrame:
    """Pairs ``a < b`` that were found under every order."""
    bits = F.expr("bit_or(shiftleft(1, by))")
    ordered = pairs.select("by", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return ordered.groupBy("a", "b").agg(bits.alias("orders")).where(F.col("orders") == 2**ORDERS - 1).select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, compared token by token."""
    left = sets.select(F.col("name").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("name").alias("b"), F.col("tokens").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("left") + F.size("right") - F.col("common"))).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """``name, component`` for every name in ``links`` (``a, b``); a component is named by its least member.

    Labels spread along links and then jump to their own label's label, so the
    number of rounds grows with the logarithm of a component's width.
    """
    both = store(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "name"), "labels")
    while True:
        near = both.join(shuffled(labels.withColumnRenamed("name", "b")), "b").groupBy(F.col("a").alias("name")).agg(F.min("component").alias("near"))
        spread = labels.join(shuffled(near), "name").select("name", "component", F.least("component", "near").alias("label"))
        jump = labels.select(F.col("name").alias("label"), F.col("component").alias("further"))
        moved = store(spread.join(shuffled(jump), "label").select(
            "name", F.least("label", "further").alias("component"), (F.least("label", "further") < F.col("component")).alias("moved")), "labels")
        labels = moved.select("name", "component")
        if moved.where("moved").isEmpty():
            return labels


def similarity_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc, text_hash, size, first`` for every row of ``docs``, its identity as in :func:`identified`.

    ``size`` counts shingles and ``first`` is the identity of the group's first
    document, null for a document without shingles.
    """
    keyed = identified(docs).select("doc", "text_hash", "text")
    scanned = store(keyed.mapInArrow(lambda batches: _scan(batches, words), _SCANNED), "shingled")
    members = scanned.where("part IS NULL").select("doc", "text_hash", "size", "name")
    maps = docs.sparkSession.sparkContext.broadcast(_count_maps(scanned))
    postings = store(keyed.mapInArrow(lambda batches: _prefixes(batches, words, percent, maps), _POSTING), "postings")

    bucket = ["by", "token"]
    entry = F.struct("at", "size", "name")
    shared = store(
        postings.groupBy(bucket).agg(F.min(entry).alias("p"), F.min("name").alias("low"), F.max("name").alias("high"),
                                     F.min("size").alias("least")).where("low <> high").drop("low", "high"), "shared-tokens")
    filed = store(postings.join(shared, bucket).select(*bucket, entry.alias("x"), "p", "least"), "filed")
    owners = members.where("size > 0").groupBy("name").agg(F.min(F.struct("doc", "text_hash")).alias("owner"))
    wanted = filed.select("x.name").distinct().join(owners, "name").select("name", "owner.doc", "owner.text_hash")

    def token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, "text", CHUNK_BYTES):
            for first, data, offsets in _blocks(table):
                tokens, row = shingle_sets(data, offsets, words)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(offsets) - 1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    table["name"].slice(first, len(offsets) - 1).combine_chunks(),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.view(np.int64)))], names=["name", "tokens"])

    sets = store(
        keyed.join(wanted, ["doc", "text_hash"]).select("name", "text").mapInArrow(token_sets, "name binary, tokens array<long>")
        .dropDuplicates(["name"]), "token-sets")

    central = filed.where((F.col("x.name") != F.col("p.name")) & _may_link("x", "p", percent))
    links = store(_similar(_in_every_order(central.select("by", F.col("x.name").alias("x"), F.col("p.name").alias("y"))), sets, percent), "links")
    components = connected_components(links)

    def labelled(column: str, label: str) -> DataFrame:
        return components.select(F.col("name").alias(column), F.col("component").alias(label))

    placed = (
        filed.withColumns({"xn": F.col("x.name"), "pn": F.col("p.name")})
        .join(labelled("xn", "xc"), "xn", "left").join(labelled("pn", "pc"), "pn", "left")
        .withColumns({"xc": F.coalesce("xc", "xn"), "pc": F.coalesce("pc", "pn")}).select(*bucket, "x", "xc", "pc", "least")
    )
    placed = store(placed, "placed")
    # Outside the component of a bucket's first set, and not too different from the smallest set there.
    loose = placed.where("xc <> pc").where(
        (100 + percent) * (F.col("x.size") - F.col("x.at")) >= percent * (F.col("x.size") + F.col("least"))
    ).select(*bucket, F.col("x").alias("y"), F.col("xc").alias("yc"))
    across = placed.join(loose, bucket).where((F.col("xc") != F.col("yc")) & _may_link("x", "y", percent))
    more = _similar(_in_every_order(across.select("by", F.col("x.name").alias("x"), F.col("y.name").alias("y"))), sets, percent)
    components = connected_components(links.unionByName(more))

    labelled_members = members.join(components, "name", "left").withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "name")))
    smallest = labelled_members.where("size > 0").groupBy("component").agg(F.min(F.struct("doc", "text_hash")).alias("first"))
    return labelled_members.join(smallest, "component", "left").select("doc", "text_hash", "size", "first")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent``/100; a document with fewer words has its
    whole sequence as one shingle.  ``component_id`` is the smallest ``doc_id``
    that links lead to.  A null or blank text has no shingles and no links.  Null
    ids rank last and are reported as null.
    """
    no_id = F.lit(2**63 - 1)
    return similarity_groups(docs, words, percent).select(
        F.nullif("doc", no_id).alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
        F.nullif(F.coalesce("first.doc", "doc"), no_id).alias("component_id"))


def drop_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group, that of the smallest ``doc_id``, with its columns unchanged.

    Of different texts under one id the one of least hash comes first; rows
    that repeat both id and text count as one document and share its fate.
    """
    identity = F.struct("doc", "text_hash")
    dropped = similarity_groups(docs, words, percent).where(F.col("first") != identity).select(
        F.col("doc").alias("__doc"), F.col("text_hash").alias("__hash")).distinct()
    doc, text_hash = identity_of()
    return docs.join(dropped, (doc == F.col("__doc")) & (text_hash == F.col("__hash")), "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, one row per document."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), words=3, percent=90)
