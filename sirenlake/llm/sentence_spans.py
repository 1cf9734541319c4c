"""Remove passages that repeat across the corpus, found by sliding sentence spans.

Every run of a few consecutive sentences is hashed.  All hashes of the corpus
are joined, and each sentence covered by a span that also occurs earlier is
removed; the first occurrence of a passage stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import identified, store, with_own_columns
from sirenlake.session import read_table

SPAN_SENTENCES = 3
# Spans of fewer words (such as "Yes. No. Why?") repeat by chance, so they grow until they have as many.
MIN_WORDS = 10
# Longer sentences are cut so that any so many words in a row hold the end of a sentence.  The same
# 50 words then hold the same three whole sentences wherever they stand.
MAX_SENTENCE_WORDS = 12

_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


def _word_keys(codes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number from 1 to 2**32 - 1 for each word, mixed from the characters of the word and of the next one."""
    mixed = codes * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    words = np.add.reduceat(mixed, start)
    keys = words * np.uint32(0x85EBCA6B)
    keys[:-1] += words[1:]
    keys ^= keys >> np.uint32(13)
    keys *= np.uint32(0xC2B2AE35)
    keys ^= keys >> np.uint32(16)
    return np.maximum(keys, np.uint32(1))


def split_sentences(text: str) -> list[str]:
    """Cut a text into sentences that join up to the text again.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or at a line
    break.  Where ``MAX_SENTENCE_WORDS`` words in a row hold no such end, the one
    of least key ends a sentence too, so cuts depend on nearby words alone and
    not on how many words stand before them.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    space = _SPACE[np.minimum(codes, len(_SPACE) - 1)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    start, last = edges[::2], edges[1::2] - 1
    n = len(start)
    if not n:
        return [text] if text else []
    final = codes[last]
    ends = (final == ord(".")) | (final == ord("!")) | (final == ord("?"))
    before = np.searchsorted(last, np.flatnonzero(codes == ord("\n"))) - 1
    ends[before[before >= 0]] = True
    ends[-1] = True
    if n > MAX_SENTENCE_WORDS:
        keys = _word_keys(codes * ~space, start)
        keys[ends] = 0
        # The place, counted from the end, makes the last of equal keys the least.
        least = keys.astype(np.uint64) << np.uint64(32) | np.arange(n, 0, -1, dtype=np.uint64)
        width = 1
        while width < MAX_SENTENCE_WORDS:
            step = min(width, MAX_SENTENCE_WORDS - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        ends[n - (least & np.uint64(2**32 - 1)).astype(np.int64)] = True
    bounds = [0, *start[np.flatnonzero(ends[:-1]) + 1].tolist(), len(text)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def span_bounds(words: np.ndarray) -> list[tuple[int, int]]:
    """First sentence and end of every span, given the number of words of each sentence.

    There is one that starts with, and one that ends with, each sentence, as
    short as the limits allow; mostly they coincide.
    """
    n = len(words)
    total = np.append(0, np.cumsum(words))
    first = np.arange(n)
    end = np.maximum(first + SPAN_SENTENCES, np.searchsorted(total, total[:-1] + MIN_WORDS))
    start = np.minimum(first + 1 - SPAN_SENTENCES, np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1)
    ahead, behind = end <= n, start >= 0
    return sorted({*zip(first[ahead].tolist(), end[ahead].tolist(), strict=True),
                   *zip(start[behind].tolist(), (first[behind] + 1).tolist(), strict=True)})


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        h1, h2, row, at, size = [], [], [], [], []
        for i, text in enumerate(batch.column("text")):
            sentences = [" ".join(s.split()) for s in split_sentences(text.as_py())]
            for start, end in span_bounds(np.array([s.count(" ") + 1 for s in sentences], dtype=np.int64)):
                digest = xxhash.xxh3_128_intdigest("\n".join(sentences[start:end]))
                h1.append(digest >> 64)
                h2.append(digest & (2**64 - 1))
                row.append(i)
                at.append(start)
                size.append(end - start)
        rows = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays([
            *(pa.array(np.array(h, dtype=np.uint64).view(np.int64)) for h in (h1, h2)),
            batch.column("doc").take(rows), batch.column("text_hash").take(rows), pa.array(at, pa.int32()), pa.array(size, pa.int32()),
        ], names=["h1", "h2", "doc", "text_hash", "at", "size"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans that also occur earlier: ``doc, text_hash, at, size`` (first sentence, from 0, and how many).

    ``docs`` comes from :func:`identified`.
    """
    spans = store(
        docs.select("doc", "text_hash", "text").mapInArrow(_spans, "h1 long, h2 long, doc long, text_hash long, at int, size int"),
        "sentence-spans")
    position = F.struct("doc", "at")
    firsts = store(
        spans.groupBy("h1", "h2").agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .where("first <> last").drop("last"), "repeated-spans")
    return spans.join(firsts, ["h1", "h2"]).where(position > F.col("first")).select("doc", "text_hash", "at", "size")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated sentences cut from ``text``, and ``n_sentences`` and ``n_removed``.

    Earlier means a smaller ``doc_id`` (null ids last), or an earlier place in
    the same document.  A null text becomes empty; rows that repeat an id and
    its text count as one document.  Columns of ``docs`` named ``n_sentences``
    or ``n_removed`` are replaced.
    """
    return with_own_columns(docs, _without_repeats, ["n_sentences", "n_removed"])


def _without_repeats(docs: DataFrame) -> DataFrame:
    own = docs.columns
    keyed = identified(docs)
    key = ["doc", "text_hash"]
    found = repeated_spans(keyed).groupBy(key).agg(F.collect_list(F.struct("at", "size")).alias("__spans"))
    joined = keyed.select(*own, *key).join(found, key, "left").select(*own, "__spans")
    schema = joined.drop("__spans").withColumns({"n_sentences": F.lit(0), "n_removed": F.lit(0)}).schema
    text_at, spans_at = own.index("text"), len(own)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, spans in zip(batch.column(text_at), batch.column(spans_at), strict=True):
                sentences = split_sentences(text.as_py())
                drop = {i for span in spans.as_py() or () for i in range(span["at"], span["at"] + span["size"])}
                texts.append("".join(s for i, s in enumerate(sentences) if i not in drop))
                totals.append(len(sentences))
                removed.append(len(drop))
            columns = list(batch.columns[:spans_at])
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int32()), pa.array(removed, pa.int32())], names=schema.names)

    return joined.mapInArrow(cut, schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document, or an earlier place, holds."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
