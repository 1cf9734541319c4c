"""Packing, piece encoding and word counts on awkward texts and on stored documents."""

import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from sirenlake.llm import (
    exact_dedup, gated_lm, jaccard_join, language_id, packing, repeated_strings, sentence_spans, sentencepiece_viterbi,
)
from sirenlake.session import read_table


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "documents")


def test_packing_takes_any_white_space_and_any_id(spark):
    rows = [(2**62 + 1, "a" + " " * 2_000_000 + "b"), (None, "c"), (2**53 + 1, "d\n" * 3)]
    packed = packing.pack_sequences(packing.token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), packing.default_tokenizer()))
    found = packed.groupBy("doc_id").sum("length").collect()
    assert {row[0] for row in found} == {2**62 + 1, None, 2**53 + 1}


def test_bins_that_are_not_handed_on_cost_no_sequence(spark, monkeypatch):
    lengths = np.random.default_rng(2).choice([300, 700, 1030, 1100, 1500], 3000, p=[0.02, 0.03, 0.35, 0.4, 0.2])
    pieces = spark.createDataFrame(
        [(i, 0, 0, int(n), i) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long").repartition(20)
    sequences = set()
    for carried in (packing.FAN_IN, packing.MAX_CARRIED, 10**9):
        monkeypatch.setattr(packing, "MAX_CARRIED", carried)
        sequences.add(packing.pack_sequences(pieces).select("sequence_id").distinct().count())
    assert len(sequences) == 1


def test_pieces_are_as_long_as_the_models_own(stored):
    file = sentencepiece_viterbi.default_model()
    own = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {row["doc_id"]: row["text"] for row in stored.collect()}
    encoded = sentencepiece_viterbi.encode_texts(stored, file).collect()
    assert sum(len(row["ids"]) for row in encoded) <= 1.02 * sum(len(own.encode(text)) for text in texts.values())


def test_common_words_are_single_pieces(spark):
    words = "the people were walking under water and school children"
    docs = spark.createDataFrame([(1, words)], "doc_id long, text string")
    ids = sentencepiece_viterbi.encode_texts(docs, sentencepiece_viterbi.default_model()).first()["ids"]
    assert len(ids) == len(words.split())


def test_word_counts_behind_the_scores(stored):
    scored = gated_lm.score_documents(stored.select("doc_id", "text"), stored.where("doc_id % 3 > 0").select("doc_id", "text")).collect()
    texts = {row["doc_id"]: [*(row["text"] or "").encode().lower().split(), None] for row in stored.collect()}
    counts = Counter(word for doc_id, words in texts.items() if doc_id % 3 for word in words)
    total = sum(counts.values())
    for row in scored:
        words = texts[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)


def test_words_are_told_apart_wherever_they_stand():
    texts = [b"", b"One one ONE", b" a ab abcdefgh abcdefghi ", b"x" * 70, b"x" * 71, b"\xc3\x89t\xc3\xa9 a"]
    data, offsets = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])
    tokens, _, starts = gated_lm._tokens(data, offsets)
    words = [w for text in texts for w in [*text.lower().split(), None]]
    assert len(tokens) == len(words) == starts[-1]
    assert len(set(zip(tokens.tolist(), words, strict=True))) == len(set(words)) == len(set(tokens.tolist()))


def test_texts_in_no_known_language_go(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text", "lang")
    # Made up: a language without labelled texts, keys hit at random, and no letters at all.
    strange = [(-1, "привет как дела сегодня хорошо", None), (-2, "日本語のテキストはここにあります。それだけです。", None), (-3, "12 34 % 56", None)]
    kept = {row[0] for row in language_id.drop_unidentified(docs.unionByName(spark.createDataFrame(strange, docs.schema))).collect()}
    lettered = {row["doc_id"] for row in docs.collect() if row["text"] and language_id.has_letter(row["text"])}
    assert kept == lettered


CLASHING = ["doc", "text_hash", "n", "n_bytes", "kept", "base", "known", "score", "far", "__x"]


@pytest.mark.parametrize("operate", [
    language_id.drop_unidentified, exact_dedup.drop_exact_duplicates, jaccard_join.drop_similar_documents,
    repeated_strings.drop_repeated_strings, repeated_strings.remove_repeated_strings, sentence_spans.remove_repeated_passages,
    lambda docs: gated_lm.score_documents(docs, docs),
])
def test_own_columns_keep_their_values(spark, operate):
    texts = ["The stone walks under the river every morning " * 9, "Quickly seven lamps fall over the old wall.", None]
    rows = [(i, text, "en", *(f"{c}{i}" for c in CLASHING)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    result = operate(docs)
    found = result.collect()
    assert found
    for column in CLASHING:
        if result.schema[column].dataType.simpleString() == "string":
            assert all(row[column] == f"{column}{row['doc_id']}" for row in found)
        else:
            assert column in ("n_bytes", "kept", "score") and result.columns != docs.columns
