"""SimHash groups against a plain comparison of all fingerprints, on made-up texts."""

import random

import pytest
from xxhash import xxh64_intdigest

from sirenlake.llm import simhash

SCHEMA = "doc_id long, text string, doc string, fingerprint string, component string"


def _texts() -> list[str | None]:
    """Made-up prose with a large group of edited copies, exact copies, odd white space and a long text."""
    pick = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    base = pick.choices(words, k=250)
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 90))) for _ in range(150)]
    for _ in range(200):
        edited = list(base)
        for _ in range(pick.randrange(1, 4)):
            edited[pick.randrange(250)] = pick.choice(words)
        texts.append("\n ".join(edited))
    return [*texts, None, "", " \t", "One", "ONE", "one two three", "é É x  y", *texts[:5], " ".join(pick.choices(words, k=700_000))]


def _plain_fingerprint(text: str | None, words: int = 4) -> int:
    found = [word for word in (text or "").encode().lower().split()]
    shingles = [b" ".join(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(marks: dict[int, int]) -> dict[int, int]:
    group: dict[int, int] = {}
    for first in sorted(marks):
        reached = [first] if first not in group else []
        while reached:
            at = reached.pop()
            group[at] = first
            reached += [x for x in marks if x not in group and x not in reached and (marks[x] ^ marks[at]).bit_count() <= 4]
    return group


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_groups_of_near_copies(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    texts = _texts()
    rows = [(i, text, "clash", None, "clash") for i, text in enumerate(texts)] + [(None, "One", None, None, None)]
    found = simhash.similar_fingerprints(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    marks = {i: _plain_fingerprint(text) for i, text in enumerate(texts)}
    groups = _groups(marks)
    want = [(i, f"{mark:016x}", groups[i]) for i, mark in marks.items()]
    one = texts.index("One")
    assert sorted(tuple(row) for row in found if row[0] is not None) == want
    assert [tuple(row) for row in found if row[0] is None] == [(None, f"{marks[one]:016x}", groups[one])]


def test_growing_tables_do_not_pass_through_the_driver(spark, capsys):
    texts = [(i, text, None, None, None) for i, text in enumerate(_texts()[:200])]
    simhash.similar_fingerprints(spark.createDataFrame(texts, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_documents(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = _texts()[200].encode()
    whole = simhash.fingerprint(text, 4)
    for block in (1, 7, 100):
        monkeypatch.setattr(simhash, "_BLOCK", block)
        assert simhash.fingerprint(text, 4) == whole
