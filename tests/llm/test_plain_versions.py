"""Conversations, passages, codewords and the whole preparation of a corpus against plain versions."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sirenlake.llm import chat, exact_dedup, language_id, sentence_spans, vector_search
from sirenlake.session import read_table


def test_maximal_conversations_of_many_snapshots(spark):
    # Made-up chat turns: most conversations are snapshots of a few longer ones, some rows are stored twice.
    pick = random.Random(3)
    logs = [[(pick.choice(["user", "assistant", None]), pick.choice(["a", "b", None])) for _ in range(6)] for _ in range(12)]
    rows = []
    for conv_id in range(120):
        log = pick.choice(logs)[: pick.randint(1, 6)]
        rows += [(conv_id, at, role, text) for at, (role, text) in enumerate(log)]
    rows += pick.sample(rows, 40)
    whole: dict = {}
    for conv_id, at, role, text in sorted(set(rows), key=lambda r: r[:2]):
        whole.setdefault(conv_id, []).append((role, text))
    expected = {}
    for conv_id, turns in whole.items():
        longer = any(len(other) > len(turns) and other[: len(turns)] == turns for other in whole.values())
        if not longer and conv_id == min(c for c, other in whole.items() if other == turns):
            expected[conv_id] = turns
    found: dict = {}
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    for row in sorted(chat.maximal_conversations(table).collect()):
        found.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert found == expected


def _plain_spans(sentences: list[str]) -> set[tuple[int, int]]:
    """The shortest allowed run from, and up to, every sentence."""
    def allowed(run):
        return len(run) >= sentence_spans.SPAN_SENTENCES and sum(max(1, len(s.split())) for s in run) >= sentence_spans.MIN_WORDS

    places = range(len(sentences) + 1)
    ahead = {(a, min((b for b in places if b > a and allowed(sentences[a:b])), default=None)) for a in places}
    behind = {(max((a for a in places if a < b and allowed(sentences[a:b])), default=None), b) for b in places}
    return {span for span in ahead | behind if None not in span}


def test_repeated_passages_of_many_documents(spark):
    # Made-up sentences; every document draws runs of them from the same few stretches.
    pick = random.Random(8)
    pool = [" ".join(pick.choice("river stone lamp seven falls under wall".split()) for _ in range(pick.randint(1, 16))) + ". " for _ in range(60)]
    texts = []
    for _ in range(50):
        runs = [pool[a : a + pick.randint(1, 9)] for a in (pick.randrange(60) for _ in range(4))]
        texts.append("".join(s for run in runs for s in run))
    seen, expected = set(), []
    for text in texts:
        sentences = sentence_spans.split_sentences(text)
        drop = set()
        for a, b in sorted(_plain_spans(sentences)):
            key = tuple(" ".join(s.split()) for s in sentences[a:b])
            if key in seen:
                drop |= set(range(a, b))
            seen.add(key)
        expected.append("".join(s for i, s in enumerate(sentences) if i not in drop))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert [r["text"] for r in sentence_spans.remove_repeated_passages(table).orderBy("doc_id").collect()] == expected
    assert expected != texts


def test_nearest_codeword_decides(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents")
    model = language_id.fit_language_model(docs, 100)
    for row in docs.limit(40).collect():
        bits = [float(language_id.ngram_features(row["text"]) @ w[:-1] + w[-1]) for w in model.weights.T]
        loss = {
            lang: sum(max(0.0, 1 - bit * sign) ** 2 for bit, sign in zip(bits, code, strict=True))
            for lang, code in zip(model.languages, model.codes, strict=True)}
        assert model.predict(row["text"])[0] == min(loss, key=loss.get)


def test_many_languages_and_repeated_ids(spark):
    # Made-up languages, each with its own letters; the rows of one all have the same id.
    pick = random.Random(5)
    rows = []
    for n in range(30):
        letters = pick.sample("abcdefghijklmnopqrstuvwxyz", 5)
        rows += [(-1 if n == 7 else 1000 * n + i, " ".join("".join(pick.choices(letters, k=4)) for _ in range(30)), f"l{n:02}") for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(table, 60)
    assert len(model.languages) == 30
    found = language_id.predict_languages(table, model)
    assert found.where("lang = lang_pred").count() >= 0.97 * len(rows)


def test_repeated_vectors_take_one_place_each(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 50)
    values = np.random.default_rng(9).integers(-99, 99, size=(400, 8)).tolist()
    rows = [*enumerate(values), *[(0, values[0])] * 30, *[(5, values[5])] * 300, (900, [1, 2]), (901, [3, 4]), (902, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = vector_search.top_k(table.where("vec_id % 100 = 0"), table).collect()
    expected = set()
    for q in (0, 100, 200, 300):
        scores = {i: int(np.dot(values[q], v)) for i, v in enumerate(values) if i != q}
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:10], 1)}
    assert {tuple(r) for r in found} == expected | {(900, 1, 901, 11)} and len(found) == 41
    assert vector_search.top_k(table.limit(0), table).count() == vector_search.top_k(table, table.limit(0)).count() == 0


def test_index_tells_new_texts_from_known_ones(spark):
    index = exact_dedup.DigestIndex(spark)
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(9, "a"), (7, "c"), (8, "c"), (None, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_dedup.exact_duplicates(first, index).collect()} == {
        (1, 2, False), (2, 2, True), (3, 3, True)}
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(second, index).collect()} == {
        (9, 2, 2, False), (7, 8, 2, False), (8, 8, 2, True), (None, None, 1, True)}
    assert index.rows().count() == 4


def test_prepared_corpus(spark, data_root):
    """All filtering stages on the stored documents, each recomputed from the rows that the one before kept."""
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    left = {row["doc_id"]: row["text"] for row in docs.collect()}
    left = {d: t for d, t in left.items() if t and language_id.has_letter(t)}
    last = {t: d for d, t in sorted(left.items())}
    left = {d: t for t, d in last.items()}
    shingles = {}
    for d, t in left.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t.lower())
        shingles[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    group = {d: d for d in left}
    for a in sorted(left):
        for b in left:
            if a < b and group[a] != group[b] and 10 * len(shingles[a] & shingles[b]) >= 8 * len(shingles[a] | shingles[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    left = {d: t for d, t in left.items() if group[d] == d}
    seen, cut = set(), {}
    for d, t in sorted(left.items()):
        data = t.encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if string in seen:
                gone[i : i + 100] = True
            seen.add(string)
        text = np.frombuffer(data, np.uint8)[~gone].tobytes().decode(errors="ignore")
        if text:
            cut[d] = text
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    found = docs.collect()
    assert {row["doc_id"]: row["text"] for row in found} == cut
    assert all(row["n_chars"] == len(row["text"]) for row in found)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert Counter(row["doc_id"] for row in packed.where("piece = 0").collect()) == Counter(dict.fromkeys(cut, 1))


@pytest.mark.parametrize("rows", [10, 3000])
def test_bits_are_fitted_as_by_plain_least_squares(rows):
    random_rows = np.random.default_rng(rows).random((rows, language_id.FEATURES), dtype=np.float32)
    random_rows /= np.linalg.norm(random_rows, axis=1, keepdims=True)
    system = language_id._BitSystem()
    for i, row in enumerate(random_rows):
        system.add("ab"[i % 2], row)
    x = np.hstack([random_rows, np.ones((rows, 1), dtype=np.float32)]).astype(np.float64)
    y = np.where(np.arange(rows) % 2, -1.0, 1.0)
    ridge = max(0.02, 1e-5 * rows)
    plain = x.T @ np.linalg.solve(x @ x.T + ridge * np.eye(rows), y)
    fitted = system.solve(["a", "b"], np.array([[1.0], [-1.0]]))[:, 0]
    assert np.abs(x @ fitted - x @ plain).max() < 0.02
