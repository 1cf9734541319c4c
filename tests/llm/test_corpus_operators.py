"""Each corpus operator against a plain brute-force version, on small tables made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sirenlake.llm import (
    chat, exact_dedup, gated_lm, jaccard_join, language_id, packing, repeated_strings, sentence_spans,
    sentencepiece_viterbi, vector_search,
)

WORDS = "the of and river stone walks under bright morning école größe niño quickly seven lamps fall".split()
SCHEMA = "doc_id long, text string, lang string, n_removed string, digest string"


def _prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ".", ",\n"]) for _ in range(words))


def _rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, a very long text, nulls and repeated rows."""
    passage = _prose(1, 80)
    base = _prose(2, 400)
    texts = [_prose(i, 60 + i) for i in range(10, 40)]
    texts += [base] * 3 + [base.replace("river", "rivers", n) for n in (1, 2, 30)]
    texts += [_prose(50, 30) + " " + passage + " " + _prose(51, 20), passage, _prose(52, 5) + passage[7:]]
    texts += ["", None, " \n", "a", "▁ ▁a▁▁", "ab " * 150, "x" * 700, "12 34", _prose(60, 20_000), _prose(3, 2) + "é" * 260]
    rows = [(i, text, "en" if i % 3 else None, "clash", "clash") for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[30], (None, passage, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _order(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def test_exact_duplicates(docs, empty):
    groups: dict = {}
    for doc_id, text, *_ in _rows():
        groups.setdefault(text or "", []).append(doc_id)
    result = exact_dedup.exact_duplicates(docs).collect()
    assert len(result) == len(_rows())
    kept = Counter(r["text_sha256"] for r in result if r["kept"])
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    for r in result:
        ids = next(v for t, v in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"])
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(r["text"] or "" for r in left.collect()) == sorted(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_index_remembers_earlier_batches(spark, docs):
    index = exact_dedup.DigestIndex(spark)
    exact_dedup.drop_exact_duplicates(docs, index).count()
    more = spark.createDataFrame([(900, "a"), (901, "new text")], "doc_id long, text string")
    assert [r["doc_id"] for r in exact_dedup.drop_exact_duplicates(more, index).collect()] == [901]


@pytest.mark.parametrize("large_bucket", [1, 64])
def test_repeated_strings(docs, empty, large_bucket):
    seen: dict = {}
    for doc_id, text, *_ in _rows():
        data = (text or "").encode()
        for i in range(len(data) - 99):
            place = (_order(doc_id), i)
            seen[data[i : i + 100]] = min(seen.get(data[i : i + 100], place), place)
    expected = Counter()
    for doc_id, text, *_ in _rows():
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if seen[data[i : i + 100]] < (_order(doc_id), i):
                gone[i : i + 100] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        expected[doc_id, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()] += 1
    result = repeated_strings.remove_repeated_strings(docs, large_bucket).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in result) == expected
    assert repeated_strings.remove_repeated_strings(empty).count() == 0
    assert repeated_strings.drop_repeated_strings(docs).columns == docs.columns


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, empty, words, percent):
    sets = []
    for doc_id, text, *_ in _rows():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        sets.append((doc_id, shingles))
    label = [_order(doc_id) for doc_id, _ in sets]
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets[:i]):
                if label[i] != label[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    expected = Counter((d, len(s), None if c == 2**63 - 1 else c) for (d, s), c in zip(sets, label, strict=True))
    assert Counter(tuple(r) for r in jaccard_join.similar_documents(docs, words, percent).collect()) == expected
    assert jaccard_join.similar_documents(empty).count() == 0
    assert jaccard_join.drop_similar_documents(docs).columns == docs.columns


def test_repeated_ids_are_told_apart_by_text(spark):
    # Made-up rows: id 1 stands for a near copy of id 0 and for an unrelated text, id 2 for two near copies.
    base, other, third = (_prose(i, 200) for i in (70, 71, 72))
    rows = [(0, base), (1, base + " end"), (1, other), (2, third), (2, third + " end"), (None, base + " stop"), (None, "alone here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in jaccard_join.drop_similar_documents(table).collect()]
    assert {(0, base), (1, other), (None, "alone here")} < set(left) and [r[0] for r in left].count(2) == 1 and len(left) == 4


def test_sentence_spans(docs, empty):
    rows = sorted(_rows(), key=lambda r: _order(r[0]))
    for _, text, *_ in rows:
        assert "".join(sentence_spans.split_sentences(text or "")) == (text or "")
    result = {r["doc_id"]: r for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert result[30]["n_removed"] == 0 and result[31]["text"] == result[32]["text"] == ""
    assert len(result[37]["text"]) < 0.3 * len(rows[37][1] or "")
    assert all(result[i]["text"] == _rows()[i][1] for i in range(30))
    assert sentence_spans.remove_repeated_passages(empty).count() == 0


def test_packing_joins_lengths_of_different_partitions(spark):
    lengths = [1100] * 300 + [900] * 300
    pieces = spark.createDataFrame(
        spark.sparkContext.parallelize([(i, 0, 0, n, i) for i, n in enumerate(lengths)], 2),
        "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack_sequences(pieces)
    assert packed.count() == 600 and packed.select("sequence_id").distinct().count() < 1.1 * 300


def test_shared_passage_is_found_at_any_place(spark):
    # Made-up words: the same 51 without a stop or line break, after 0 to 12 others and before 60 more.
    passage = " ".join(f"shared{i}" for i in range(51))
    texts = [" ".join([*(f"d{n}w{i}" for i in range(n)), passage, *(f"d{n}x{i}" for i in range(60))]) for n in range(13)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = sentence_spans.remove_repeated_passages(table).orderBy("doc_id").collect()
    assert result[0]["text"] == texts[0] and all(r["n_removed"] >= 3 and passage not in r["text"] for r in result[1:])
    assert all(f"d{n}x59" in r["text"] for n, r in enumerate(result))


def test_packing(docs, empty):
    file = packing.default_tokenizer()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    result = packing.pack_sequences(packing.token_pieces(docs, file)).collect()
    pieces: dict = {}
    sequences: dict = {}
    for r in result:
        pieces.setdefault(r["doc_id"], set()).add((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, text, *_ in _rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert sum(p[2] for p in pieces[doc_id]) == len(ids)
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in pieces[doc_id])
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= -(-sum(r["length"] for r in result) // packing.SEQUENCE_TOKENS) + 1
    assert packing.pack_sequences(packing.token_pieces(empty, file)).count() == 0


def test_maximal_conversations(spark):
    # Made-up chat turns: conversation 2 continues 1, 3 repeats 2, 4 differs in its role, 5 has null parts.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "hello <|im_end|>"), (4, 0, "system", "hi"), (5, None, None, None), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = {r["conv_id"]: r["chat"] for r in chat.render_chats(table).collect()}
    assert chats == {
        2: "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <|im_end><|im_end|>\n",
        4: "<|im_start|>system\nhi<|im_end|>\n", 5: "<|im_start|>user\n<|im_end|>\n"}
    assert chat.render_chats(table.limit(0)).count() == 0


def test_turns_stored_twice_count_once(spark):
    # Made-up chat turns: conversation 2 continues 1, and its first turn was stored twice.
    turns = [(1, 0, "user", "hi"), (1, 1, None, "hello"), (2, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, None, "hello"),
             (2, 2, "user", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert [(r["conv_id"], r["n_turns"], r["chat"].count("hi<")) for r in chat.render_chats(table).collect()] == [(2, 3, 2)]


def test_piece_encoding(docs):
    model = sentencepiece_viterbi.default_model()
    coder = sentencepiece_viterbi.PieceCoder(model)
    scores = {piece: score for length, score, piece in coder.automaton.values()}
    by_text = {key: value[1] for key, value in coder.automaton.items()}
    pick = random.Random(4)
    for _ in range(300):
        unit = sentencepiece_viterbi.SPACE + "".join(pick.choice("theandéß日") for _ in range(pick.randint(1, 12)))
        best = [0.0]
        for end in range(1, len(unit) + 1):
            best.append(max([best[end - 1] + coder.unknown] + [
                best[s] + by_text[unit[s:end]] for s in range(end) if unit[s:end] in by_text]))
        ids = coder.viterbi(unit)
        unknown = len(b"".join(coder.pieces[i] for i in ids if i not in scores).decode())
        assert sum(scores.get(i, 0) for i in ids) + unknown * coder.unknown == pytest.approx(best[-1])
    encoded = sentencepiece_viterbi.encode_texts(docs, model)
    decoded = Counter((r["doc_id"], r["text"]) for r in sentencepiece_viterbi.decode_ids(encoded, model).collect())
    assert decoded == Counter((doc_id, text or "") for doc_id, text, *_ in _rows())


def test_vector_search(spark):
    values = np.random.default_rng(5).integers(-300, 300, size=(700, 12))
    values[50:60] = values[40]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, vector array<long>").repartition(3)
    result = vector_search.top_k(table.where("vec_id % 20 = 0"), table).collect()
    expected = set()
    for q in range(0, 700, 20):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:10]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in result} == expected and len(result) == len(expected)
    odd = spark.createDataFrame([(0, None), (1, [1.0, None]), (2, [float("nan")]), (3, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.whole_number_vectors(odd).collect()] == [(3, [512])]


def test_languages(spark, data_root, empty):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.fit_language_model(stored.where("doc_id % 4 <> 2"))
    held_out = language_id.predict_languages(stored.where("doc_id % 4 = 2"), model)
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count()
    assert [model.predict(text)[0] for text in (None, "", "12 34 %", "² ½")] == ["und"] * 4
    assert language_id.fit_language_model(empty).predict("some text") == ("und", 0.0, False, False)
    unlabelled = empty.sparkSession.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.drop_unidentified(unlabelled).count() == 1


def test_language_model(spark, data_root, docs, empty):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    scored = gated_lm.score_documents(stored.where("doc_id % 7 = 2"), stored.where("doc_id % 7 <> 2"))
    better = scored.selectExpr("sum(score)", "sum(base_score)").first()
    assert better[0] > 0.97 * better[1]
    rows = gated_lm.score_documents(docs.select("doc_id", "text"), docs).collect()
    assert Counter(r["n_tokens"] for r in rows) == Counter(
        len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) + 1 for _, text, *_ in _rows())
    assert all(np.isfinite(r["score"]) and r["n_known"] == r["n_tokens"] for r in rows)
    assert gated_lm.score_documents(empty.select("doc_id", "text"), empty).count() == 0


def test_language_model_learns_from_documents_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(gated_lm, "SAMPLE_DOCUMENTS", 0)
    # Made-up texts that go round the same eight words, which equal counts cannot foresee.
    texts = [" ".join(WORDS[(i + k) % 8] for k in range(400)) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    score, base = gated_lm.score_documents(table.where("doc_id < 20"), table).selectExpr("sum(score)", "sum(base_score)").first()
    assert score > 0.7 * base


def test_language_model_ignores_case(spark):
    table = spark.createDataFrame([(1, "Stone WALKS under the river"), (2, "stone walks UNDER The riveR")], "doc_id long, text string")
    first, second = gated_lm.score_documents(table, table).orderBy("doc_id").collect()
    assert first["score"] == pytest.approx(second["score"], abs=1e-4) and first["base_score"] == second["base_score"]
