"""Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

The method is suffix sorting by bucket-pointer refinement, carried only to the
depth that matters.  Suffixes start out in buckets of equal q-grams; a bucket
is refined by sorting its members on the bucket identifiers found at a later
offset, and each pass reuses the identifiers that the pass before refined.

1. Every 100-byte string is filed under its anchor, its 32-gram of least hash.
   Equal strings have equal anchors, so the anchors are the initial buckets and
   one anchor stands for a run of about 30 strings.
2. An anchor seen in one surrounding text only needs no refinement: repeats of
   the whole run are found at once.
3. The rest are refined to 100 bytes, by sorting bytes within their bucket.
   Buckets too large for that are split over the cluster by the identifier that
   a string has after its last refinement.

Positions are (document, byte); documents are ordered by ``doc_id``, null ids
last.  A null text counts as empty, and rows that repeat both id and text count
as one document, so they get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import chunks, identified, store, text_bytes, whole_groups, with_own_columns
from sirenlake.session import read_table

LENGTH = 100
ANCHOR = 32
_ANCHOR_CHOICES = LENGTH - ANCHOR + 1
# Text that one task compares at a time before it hands anything on.
CHUNK_BYTES = 32 << 20
_BLOCK = 1 << 19
_POSITION_BITS = np.uint64((1 << 21) - 1)
# An anchor with more surroundings than this in one chunk is refined over the cluster.
LARGE_BUCKET = 64

# What is known of a run of strings: undecided, starts earlier too, to be refined within
# its bucket, to be refined over the cluster, or only a note that its bucket is large.
OPEN, REPEATED, REFINE, SPLIT, LARGE = range(5)

_RUN = "bucket long, surrounding long, doc long, text_hash long, start int, n int, state int"
_RUN_ARROW = pa.schema([("bucket", pa.int64()), ("surrounding", pa.int64()), ("doc", pa.int64()),
                        ("text_hash", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("state", pa.int32())])


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The identifier of a string from those of its two parts."""
    x = first * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += second
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    return x


def _eight_grams(data: np.ndarray) -> np.ndarray:
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] << np.uint64(8 * width) | grams[width:]
    return grams


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[: len(values) - width + 1], behind[width - 1 : len(values)])


def _string_ids(g16: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two identifiers of the 100-byte strings at ``at``: of all of it, and of its last 64 bytes."""
    def g32(p):
        return _joined(g16[p], g16[p + 16])

    def g64(p):
        return _joined(g32(p), g32(p + 32))

    late = g64(at + LENGTH - 64)
    return _joined(g64(at), late), late


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 100-byte strings that share an anchor: (anchor, surrounding, row, start, n)."""
    found = []
    total = len(data)
    padded = np.concatenate([data, np.zeros(2 * LENGTH, dtype=np.uint8)])
    # Strings start in [offsets[i], last[i]); shorter texts have none.
    last = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    for low in range(0, total, _BLOCK):
        size = min(_BLOCK, total - low)
        grams = _eight_grams(padded[low : low + size + 2 * LENGTH])
        g16 = _joined(grams[:-8], grams[8:])
        g32 = _joined(g16[:-16], g16[16:])
        keyed = (g32 & ~_POSITION_BITS) | np.arange(len(g32), dtype=np.uint64)
        anchors = (_sliding_min(keyed, _ANCHOR_CHOICES)[:size] & _POSITION_BITS).astype(np.int64)
        breaks = np.empty(size, dtype=bool)
        breaks[0] = True
        np.not_equal(anchors[1:], anchors[:-1], out=breaks[1:])
        for cuts in (offsets[:-1], last):
            inside = cuts[(cuts >= low) & (cuts < low + size)]
            breaks[inside - low] = True
        start = np.flatnonzero(breaks)
        end = np.append(start[1:], size)
        row = np.searchsorted(offsets, start + low, side="right") - 1
        valid = start + low < last[row]
        start, end, row = start[valid], end[valid], row[valid]
        whole = _joined(_string_ids(g16, start)[0], _string_ids(g16, end - 1)[0]) + (end - start).astype(np.uint64)
        found.append((g32[anchors[start]].view(np.int64), whole.view(np.int64), row, start + low - offsets[row], end - start))
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """True where a row of the sorted columns differs from the row before."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _later_than_first(new: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For rows sorted by group and position: whether the group has an earlier position."""
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[first]) | (start != start[first])


def _runs(bucket, surrounding, doc, text_hash, start, n, state) -> pa.RecordBatch:
    columns = (bucket, surrounding, doc, text_hash, start, n, np.broadcast_to(state, len(doc)))
    return pa.RecordBatch.from_arrays(
        [pa.array(c.astype(f.type.to_pandas_dtype())) for c, f in zip(columns, _RUN_ARROW, strict=True)],
        schema=_RUN_ARROW)


def _merged(doc, text_hash, start, n) -> tuple[np.ndarray, ...]:
    """Join runs that follow one another in a document."""
    order = np.lexsort((start, text_hash, doc))
    doc, text_hash, start, n = doc[order], text_hash[order], start[order], n[order]
    new = _starts(doc, text_hash)
    new[1:] |= start[1:] > start[:-1] + n[:-1]
    first = np.flatnonzero(new)
    end = np.maximum.reduceat(start + n, first) if len(first) else start
    return doc[first], text_hash[first], start[first], end - start[first]


def _repeated(doc, text_hash, start, n) -> pa.RecordBatch:
    doc, text_hash, start, n = _merged(doc, text_hash, start, n)
    return _runs(text_hash, text_hash, doc, text_hash, start, n, REPEATED)


def _find_runs(batches: Iterator[pa.RecordBatch], large_bucket: int) -> Iterator[pa.RecordBatch]:
    """Runs of each chunk of texts; those that repeat within the chunk are settled here."""
    for table in chunks(batches, "text", CHUNK_BYTES):
        data, offsets = text_bytes(table.column("text"))
        anchor, surrounding, row, start, n = anchored_runs(data, offsets)
        docs, hashes = (table.column(c).to_numpy() for c in ("doc", "text_hash"))
        order = np.lexsort((start, docs[row], surrounding, anchor))
        anchor, surrounding, row, start, n = (x[order] for x in (anchor, surrounding, row, start, n))
        doc, text_hash = docs[row], hashes[row]
        new = _starts(anchor, surrounding)
        later = _later_than_first(new, doc, start)
        yield _repeated(doc[later], text_hash[later], start[later], n[later])
        new_anchor = _starts(anchor)
        of_anchor = np.cumsum(new_anchor) - 1
        large = (np.bincount(of_anchor, new) > large_bucket)[of_anchor] if len(new) else new
        note = new_anchor & large
        for rows, bucket, state in ((~later & ~large, anchor, OPEN), (~later & large, text_hash, SPLIT), (note, anchor, LARGE)):
            yield _runs(*(x[rows] for x in (bucket, surrounding, doc, text_hash, start, n)), state)


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each anchor's surroundings from all chunks."""
    for table in whole_groups(batches, "bucket"):
        columns = [table.column(f.name).to_numpy() for f in _RUN_ARROW]
        state = columns[6]
        settled = (state == REPEATED) | (state == SPLIT)
        if settled.any():
            yield _runs(*(c[settled] for c in columns))
        columns = [c[~settled] for c in columns]
        bucket, surrounding, doc, text_hash, start, n, state = columns
        order = np.lexsort((start, doc, surrounding, bucket))
        bucket, surrounding, doc, text_hash, start, n, state = (c[order] for c in columns)
        group = np.cumsum(_starts(bucket)) - 1
        new = _starts(bucket, surrounding)
        note = state == LARGE
        large = (np.bincount(group, note) > 0)[group] if len(group) else note
        several = (np.bincount(group, new) > 1)[group] if len(group) else note
        later = _later_than_first(new, doc, start) & ~note
        yield _runs(*(c[later] for c in (bucket, surrounding, doc, text_hash, start, n)), REPEATED)
        for rows, kind in ((large, SPLIT), (several & ~large, REFINE)):
            rows = rows & ~later & ~note
            yield _runs(*(c[rows] for c in (bucket, surrounding, doc, text_hash, start, n)), kind)


def refined_buckets(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket identifiers of the 100-byte strings at ``starts``: equal exactly for equal strings.

    Positions begin in buckets of equal 8-grams.  Each pass sorts the members
    of buckets with several positions on (own bucket, bucket at a later offset),
    which doubles the depth; lone positions are finished and keep their place.
    """
    grams = _eight_grams(np.concatenate([data, np.zeros(2 * LENGTH, dtype=np.uint8)]))
    _, bucket = np.unique(grams, return_inverse=True)
    active = np.arange(len(data))
    for offset in (8, 16, 32, LENGTH - 64):
        sizes = np.bincount(bucket)
        active = active[sizes[bucket[active]] > 1]
        later = bucket[np.minimum(active + offset, len(bucket) - 1)]
        pairs = bucket[active] * np.int64(len(sizes)) + later
        order = np.argsort(pairs, kind="stable")
        refined = np.cumsum(_starts(pairs[order])) - 1
        bucket = bucket.copy()
        bucket[active[order]] = refined + len(sizes)
        _, bucket = _renumbered(bucket)
    return bucket[starts]


def _renumbered(bucket: np.ndarray) -> tuple[int, np.ndarray]:
    used = np.zeros(int(bucket.max()) + 1, dtype=bool)
    used[bucket] = True
    return int(used.sum()), (np.cumsum(used) - 1)[bucket]


_CONTEXT = f"{_RUN}, context binary"
_CONTEXT_ARROW = _RUN_ARROW.append(pa.field("context", pa.binary()))


def _split_large_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """File each string of a large bucket under its own identifier; pass other runs on."""
    def with_context(runs: pa.RecordBatch, context=None) -> pa.RecordBatch:
        context = pa.nulls(runs.num_rows, pa.binary()) if context is None else context
        return pa.RecordBatch.from_arrays([*runs.columns, context], schema=_CONTEXT_ARROW)

    for table in chunks(batches, "context", CHUNK_BYTES // 8):
        split = table.filter(pa.compute.equal(table["state"], SPLIT))
        yield from table.filter(pa.compute.equal(table["state"], REFINE)).cast(_CONTEXT_ARROW).to_batches()
        if not split.num_rows:
            continue
        data, offsets = text_bytes(split["context"])
        doc, text_hash, start, n = (split.column(c).to_numpy() for c in ("doc", "text_hash", "start", "n"))
        row = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        grams = _eight_grams(np.concatenate([data, np.zeros(2 * LENGTH, dtype=np.uint8)]))
        first, second = (x.view(np.int64) for x in _string_ids(_joined(grams[:-8], grams[8:]), offsets[row] + step))
        doc, text_hash, start = doc[row], text_hash[row], start[row] + step
        order = np.lexsort((start, doc, second, first))
        first, second, doc, text_hash, start = (x[order] for x in (first, second, doc, text_hash, start))
        later = _later_than_first(_starts(first, second), doc, start)
        one = np.ones(len(doc), dtype=np.int32)
        yield with_context(_repeated(doc[later], text_hash[later], start[later], one[later]))
        yield with_context(_runs(*(x[~later] for x in (first, second, doc, text_hash, start, one)), SPLIT))


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle the strings of each bucket: all but the first of equal strings start earlier too."""
    for table in whole_groups(batches, "bucket"):
        known = table.filter(pa.compute.equal(table["state"], REPEATED))
        if known.num_rows:
            yield from known.drop(["context"]).cast(_RUN_ARROW).to_batches()
        split = table.filter(pa.compute.equal(table["state"], SPLIT))
        first, second, doc, text_hash, start, n = (split.column(f.name).to_numpy() for f in list(_RUN_ARROW)[:6])
        order = np.lexsort((start, doc, second, first))
        first, second, doc, text_hash, start, n = (x[order] for x in (first, second, doc, text_hash, start, n))
        later = _later_than_first(_starts(first, second), doc, start)
        yield _repeated(doc[later], text_hash[later], start[later], n[later])
        runs = table.filter(pa.compute.equal(table["state"], REFINE))
        if not runs.num_rows:
            continue
        data, offsets = text_bytes(runs["context"])
        doc, text_hash, start, n = (runs.column(c).to_numpy() for c in ("doc", "text_hash", "start", "n"))
        row = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        bucket = refined_buckets(data, offsets[row] + step)
        doc, text_hash, start = doc[row], text_hash[row], start[row] + step
        order = np.lexsort((start, doc, bucket))
        bucket, doc, text_hash, start = (x[order] for x in (bucket, doc, text_hash, start))
        later = _later_than_first(_starts(bucket), doc, start)
        yield _repeated(doc[later], text_hash[later], start[later], np.ones(int(later.sum()), dtype=np.int32))


def repeated_runs(docs: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Where 100-byte strings start that also start earlier: ``doc, text_hash, start, n`` per run of starts.

    ``docs`` comes from :func:`identified`; runs may overlap or touch.
    """
    texts = docs.select("doc", "text_hash", "text")
    runs = store(
        texts.mapInArrow(lambda batches: _find_runs(batches, large_bucket), _RUN).repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_settle_runs, _RUN), "string-runs")
    key = ["doc", "text_hash"]
    unclear = runs.where(F.col("state") != REPEATED).groupBy(key).agg(
        F.collect_list(F.struct("bucket", "surrounding", "start", "n", "state")).alias("runs"))
    contexts = texts.join(unclear, key).select(*key, F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run")).select(
        "run.bucket", "run.surrounding", *key, "run.start", "run.n", "run.state",
        F.expr(f"substring(data, run.start + 1, run.n + {LENGTH - 1})").alias("context"))
    refined = store(
        contexts.mapInArrow(_split_large_buckets, _CONTEXT).repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_refine, _RUN), "refined-runs")
    columns = [*key, "start", "n"]
    return runs.where(F.col("state") == REPEATED).select(columns).unionByName(refined.select(columns))


def remove_repeated_strings(docs: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left of each text.

    Strings are judged on the texts as they came in, not on what is left.
    Columns of ``docs`` that have one of these names are replaced; all others stay.
    """
    return with_own_columns(docs, lambda texts: _with_kept_bytes(texts, large_bucket), ["n_bytes", "n_removed", "n_spans", "kept"])


def _with_kept_bytes(docs: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    own = docs.columns
    keyed = identified(docs)
    key = ["doc", "text_hash"]
    runs = repeated_runs(keyed, large_bucket).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("__runs"))
    joined = keyed.select(*own, *key).join(runs, key, "left").select(*own, "__runs")
    schema = joined.drop("__runs").withColumns({
        "n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long"),
        "kept": F.lit(b""),
    }).schema
    text_at, runs_at = own.index("text"), len(own)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch.column(text_at).cast(pa.binary()), batch.column(runs_at), strict=True):
                text = text.as_py()
                parts, end, n = [], 0, 0
                if runs.is_valid:
                    starts, lengths = (runs.values.field(i).to_numpy() for i in (0, 1))
                    reach = np.maximum.accumulate(starts + lengths + LENGTH - 1)
                    new = np.append(True, starts[1:] > reach[:-1])
                    first = np.flatnonzero(new)
                    stops = np.append(reach[first[1:] - 1], reach[-1])
                    n = len(first)
                    for a, b in zip(starts[first].tolist(), stops.tolist(), strict=True):
                        parts.append(text[end:a])
                        end = b
                parts.append(text[end:])
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:runs_at], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                names=schema.names)

    return joined.mapInArrow(cut, schema)


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; a character cut in half goes whole.

    In texts that lose something, replacement characters (U+FFFD) go as well.
    """
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    return with_own_columns(docs, lambda texts: _with_kept_bytes(texts).withColumn("text", text))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier text and the digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
