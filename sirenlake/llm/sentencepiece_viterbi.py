"""Encode and decode text with the pieces of a SentencePiece model.

An Aho-Corasick automaton holds all pieces.  One pass over the text finds, by
its output links, every piece that ends at each position; each of them relaxes
the best score there.  The best path back from the end is the encoding.

Scores are log probabilities of the pieces, counted over the corpus as the model
itself would split its words.  A model of merges holds only the order in which
its pieces were merged, and sums of that would favour short pieces.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import text_bytes
from sirenlake.session import read_table

SPACE = "▁"
# What a character without a piece costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
_REMEMBERED = 400_000


class PieceCoder:
    """Highest-scoring segmentation of texts into a model's pieces.

    A space is written as ``SPACE`` and one is put before the text.  Characters
    without a piece of their own become the byte pieces of their UTF-8 form, and
    so does a ``SPACE`` that the text itself holds: decoding gives back the text
    exactly.
    """

    def __init__(self, model_file: str, scores: np.ndarray | None = None):
        """``scores`` holds the log probability of every piece; by default all are alike, and few pieces are best."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.automaton = ahocorasick.Automaton()
        self.pieces: list[bytes] = []
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        scores = np.full(model.get_piece_size(), -10.0) if scores is None else scores
        joined = False
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.pieces.append(b"")
            else:
                self.pieces.append(piece.replace(SPACE, " ").encode())
                self.automaton.add_word(piece, (len(piece), float(scores[i]), i))
                joined |= re.search(f"[^{SPACE}]{SPACE}", piece) is not None
        self.automaton.make_automaton()
        self.unknown = float(min(scores)) - UNKNOWN_PENALTY
        # No piece runs from a word into the space behind it, so words are encoded one by one.
        self.unit = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def viterbi(self, unit: str) -> list[int]:
        """The ids of the best segmentation of one unit, which holds ``SPACE`` for spaces."""
        n = len(unit)
        best = [0.0] + [-np.inf] * n
        back: list[tuple[int, int]] = [(0, -1)] * (n + 1)
        done = 0
        unknown = self.unknown

        def step(end: int) -> None:
            # Every piece that ends here has been seen: a lone character is always possible.
            if best[end - 1] + unknown > best[end]:
                best[end], back[end] = best[end - 1] + unknown, (1, -1)

        for last, (length, score, piece) in self.automaton.iter(unit):
            end = last + 1
            while done < last:
                done += 1
                step(done)
            total = best[end - length] + score
            if total > best[end]:
                best[end], back[end] = total, (length, piece)
        while done < n:
            done += 1
            step(done)
        ids: list[int] = []
        while n:
            length, piece = back[n]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(unit[n - 1].encode("utf-8", "replace"))]
            else:
                ids.append(piece)
            n -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        known, parts = self.known, []
        own = np.array([self.byte_ids[b] for b in SPACE.encode()], dtype=np.int32).tobytes()
        for i, part in enumerate(f" {text}".split(SPACE)):
            if i:
                parts.append(own)
            for unit in self.unit.findall(part.replace(" ", SPACE)):
                ids = known.get(unit)
                if ids is None:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    ids = known[unit] = np.array(self.viterbi(unit), dtype=np.int32).tobytes()
                parts.append(ids)
        return np.frombuffer(b"".join(parts), dtype=np.int32)


def piece_log_probabilities(docs: DataFrame, model_file: str) -> np.ndarray:
    """The log probability of every piece, from its count in all of ``docs`` as the model itself splits their words."""
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for text in batch.column(0):
                words.update((text.as_py() or "").split())
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        counts = np.zeros(model.get_piece_size(), dtype=np.int64)
        for batch in batches:
            ids = model.encode(batch.column(0).to_pylist())
            repeats = np.repeat(batch.column(1).to_numpy(), [len(x) for x in ids])
            np.add.at(counts, np.concatenate([np.array(x, dtype=np.int64) for x in ids] or [np.zeros(0, dtype=np.int64)]), repeats)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])

    words = docs.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = words.mapInArrow(split, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size())
    for row in counted:
        counts[row["piece"]] += row["n"]
    return np.log(counts / counts.sum())


def encode_texts(docs: DataFrame, model_file: str, scores: np.ndarray | None = None) -> DataFrame:
    """``doc_id, ids`` for every row; a null or empty text has no ids.

    ``scores`` are the log probabilities of the pieces, by default those of
    :func:`piece_log_probabilities` over ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_log_probabilities(docs, model_file) if scores is None else scores)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model_file, shared.value)
        for batch in batches:
            # A few hundred rows at a time keep the arrays of ids small.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [coder.encode(text.as_py() or "") for text in part.column(1)]
                ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``text`` that the ids stand for; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(PieceCoder(model_file).pieces, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column(1).fill_null([])
                # The bytes of all pieces lie end to end, so a text runs from its first piece to the next text's.
                data, piece_starts = text_bytes(pieces.take(ids.flatten()))
                starts = piece_starts[ids.offsets.to_numpy() - ids.offsets[0].as_py()].astype(np.int32)
                # The first space of a text is the one that encoding put there.
                filled = starts[1:] > starts[:-1]
                data = np.delete(data, starts[:-1][filled])
                starts = (starts - np.append(0, np.cumsum(filled))).astype(np.int32)
                text = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), text.cast(pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as piece ids, with the digest of the text that the ids decode to."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), default_model())
    return decode_ids(encoded, default_model()).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
