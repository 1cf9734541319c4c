"""Best-fit packing of documents into training sequences.

Documents are tokenised once into pieces of at most one sequence, which are
spread so that every partition has the corpus's mix of lengths.  Packing is
hierarchical: every partition packs its pieces best-fit, longest first, and
emits the bins that are nearly full; the underfull bins travel on as items to
a partition that serves several, until one partition is left.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import store
from sirenlake.session import read_table

SEQUENCE_TOKENS = 2048
# Bins with at most this share of free space count as nearly full.
NEARLY_FULL_SLACK = 0.01
FAN_IN = 8
# Underfull bins a partition hands on at most, the emptiest.  After best-fit at most
# one bin of a partition is half empty, and only such bins still fit into others: the
# next round has FAN_IN of them, so more than FAN_IN others from a partition are never used.
MAX_CARRIED = 512

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, bin long, offset long, done boolean"


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """Load a byte-level BPE ``tokenizer.json`` whose ids follow merge order.

    The vocabulary file writes each byte as a printable character: printable
    Latin-1 characters stand for themselves, the other bytes in order for the
    characters from 256 on.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        bytes(to_byte[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items() if token not in special
    }
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Cut every document's ids, closed by ``end_id``, into pieces of at most ``size``.

    Only documents above ``size`` are cut; their first piece takes the
    remainder.  A null text is empty and so one piece of length 1.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, whole = byte_level_encoding(tokenizer_json), None
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                try:
                    ids = encoding.encode(text, allowed_special="all")
                except ValueError:
                    # Its pattern gives up on a million white-space characters in a row; the slower one gives the same ids.
                    whole = whole or tokenizers.Tokenizer.from_file(tokenizer_json)
                    ids = whole.encode(text, add_special_tokens=False).ids
                ids = np.array([*ids, end_id], dtype="<u4")
                first = len(ids) % size or size
                bounds = [0, *range(first, len(ids) + 1, size)]
                rows += [
                    (row, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                ]
            if rows:
                row, piece, *others = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in others)],
                    names=_names(_PIECE))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items, longest first, each into the fullest bin that takes it: (bin, offset) per item."""
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some open bin has r free places
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = size, opened, opened + 1
        bins[item], offsets[item] = chosen, size - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def _pack_round(level: int, size: int, last: bool, most_carried: int):
    """One best-fit round over a partition's pieces; bins of an earlier round are its items."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        pieces = pa.Table.from_batches(held)
        _, items = np.unique(pieces["bin"].to_numpy(), return_inverse=True)
        lengths = np.bincount(items, pieces["length"].to_numpy()).astype(np.int64)
        bins, offsets = best_fit(lengths, size)
        fill = np.bincount(bins, lengths).astype(np.int64)
        carried = np.flatnonzero(fill < size * (1 - NEARLY_FULL_SLACK))
        carried = carried[np.argsort(fill[carried], kind="stable")[:most_carried]]
        done = np.ones(len(fill), dtype=bool)
        done[carried] = last
        base = (level << 56) | (TaskContext.get().partitionId() << 32)
        placed = bins[items]
        own = [pieces[c] for c in _names(_PIECE)]
        new = [base + placed, pieces["offset"].to_numpy() + offsets[items], done[placed]]
        yield from pa.Table.from_arrays([*own, *map(pa.array, new)], names=_names(_PLACED)).to_batches(100_000)
    return pack


def pack_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every piece a sequence and its place there, gapless from 0.

    ``pieces`` needs a ``length`` of 1 to ``size`` beside the columns of
    :func:`token_pieces`.  Adds ``sequence_id`` and ``offset``.
    """
    pieces = store(pieces.withColumns({
        "bin": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "done": F.lit(False),
    }), "pieces")
    parts = max(1, pieces.rdd.getNumPartitions())
    # The checksum spreads documents without an id too.
    level, finished, rest = 1, None, pieces.repartition(parts, "doc_id", "piece", "ids_crc32")
    while True:
        last = parts == 1
        rest = rest.coalesce(1) if last and level == 1 else rest
        packed = store(rest.select(_names(_PLACED)).mapInArrow(_pack_round(level, size, last, MAX_CARRIED), _PLACED), "packed")
        emitted = packed.where("done")
        finished = emitted if finished is None else finished.unionByName(emitted)
        if last:
            return finished.select(*_names(_PIECE), F.col("bin").alias("sequence_id"), "offset")
        parts = -(-parts // FAN_IN)
        # Bits 32 to 55 of a bin's number name the partition that filled it.
        group = F.expr(f"cast(shiftright(bin, 32) & 16777215 as int) div {FAN_IN}")
        rest = packed.where("NOT done").repartition(parts, group)
        level += 1


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces packed into sequences of at most 2048 tokens."""
    return pack_sequences(token_pieces(read_table(spark, tables_dir, "documents"), default_tokenizer()))
