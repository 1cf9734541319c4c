"""The tree of openings and the repair of conversations, against plain versions on made-up chats."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from sirenlake.llm.conversation_repair import cheapest_edits, repair_conversations
from sirenlake.llm.conversation_trie import SpillingQueue, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, top string, repaired string"


def _chats() -> list[tuple]:
    """Made-up chats that share openings; with copies, repeated turn numbers, nulls and a long one."""
    pick = random.Random(5)
    rows = []
    for conv_id in range(120):
        for turn in range(pick.randrange(1, 7)):
            text = pick.choice(["Hello there.", "Yes", "", " \n", "Go on!", None, "One two  three"]) if turn > 1 else "Hello there."
            rows.append((conv_id, turn, pick.choice(["user", "assistant", "system", None]) if turn else "user", text))
    rows += [(1000 + i, turn, role, "Same.") for i in range(300) for turn, role in enumerate(["user", "assistant"])]
    rows += [(70_000, turn, "user", f"Number {turn}.") for turn in range(500)]
    rows += [rows[0], rows[0], (3, None, "user", "late"), (3, None, "assistant", "late"), (None, 1, "user", "no id")]
    return [(*row, "clash", None, "clash") for row in rows]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(_chats(), SCHEMA).repartition(3)


def _by_conversation() -> dict[int, list[tuple]]:
    chats = defaultdict(list)
    for conv_id, turn, role, text, *_ in _chats():
        if conv_id is not None:
            chats[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {c: [row[1:] for row in sorted(rows, key=lambda r: (r[0], r[1] or 0, *r[2:]))] for c, rows in chats.items()}


def _plain_trie(chats: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, rows in chats.items():
        for depth in range(len(rows) + 1):
            members[tuple(row[1:] for row in rows[:depth])].append(conv_id)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    found = set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        if node:
            for total, value in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                total[node[:-1]] += value
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        found.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                   children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize(("shared_by", "room"), [(1000, 200_000), (3, 5)])
def test_trie_of_openings(spark, turns, shared_by, room):
    silent = spark.createDataFrame([(5,), (-8,), (200,), (None,)], "conv_id long")
    found = conversation_trie(turns, silent, shared_by, room).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _plain_trie(_by_conversation() | {-8: [], 200: []})


def test_trie_of_no_conversations(spark, turns):
    assert conversation_trie(turns.limit(0)).collect() == []


def test_spilling_queue_keeps_order():
    queue, messages = SpillingQueue(7), [(-(i % 5), i % 3, 0, i) for i in range(200)]
    random.Random(1).shuffle(messages)
    for message in messages:
        queue.push(message)
    receivers = sorted({m[:3] for m in messages})
    assert [sorted(queue.take(r)) for r in receivers] == [sorted(m for m in messages if m[:3] == r) for r in receivers]


def _every_repair(turns: str) -> tuple[int, str]:
    """The best of all edits, tried one after another."""
    best, open_ways = (3 * len(turns), "D" * len(turns)), [(0, "", 0, "")]
    while open_ways:
        at, roles, cost, audit = open_ways.pop()
        if cost > best[0] or not re.fullmatch("(s?(ua)*u?)", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        open_ways += [(at, roles + r, cost + 2, audit + "I") for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            cut = turn.isupper() or turn == "_"
            open_ways.append((at + 1, roles, cost + 3, audit + "D"))
            if turn != "x":
                open_ways += [(at + 1, roles + r, cost + 2 + cut, audit + "R") for r in "ua"]
                open_ways.append((at + 1, roles + turn.lower(), cost + cut, audit + "K"))
    return best


def test_cheapest_edits_are_the_best_of_all():
    pick = random.Random(3)
    cases = ["".join(c) for n in range(4) for c in itertools.product("suaUS-_x", repeat=n)]
    cases += ["".join(pick.choices("suuuaaaUA-x", k=7)) for _ in range(40)]
    for turns in cases:
        assert cheapest_edits(turns) == _every_repair(turns), turns


def test_repaired_conversations_are_sound(spark, turns):
    silent = spark.createDataFrame([(5,), (-8,)], "conv_id long")
    found = {row["conv_id"]: row for row in repair_conversations(turns, silent.unionByName(turns.select("conv_id"))).collect()}
    chats = _by_conversation() | {-8: []}
    assert found.keys() == chats.keys()
    for conv_id, rows in chats.items():
        row = found[conv_id]
        assert re.fullmatch("(s?(ua)+)?", "".join(turn["role"][0] for turn in row["repaired"]))
        assert len(rows) == len(row["audit"].replace("I", ""))
        texts = [(role, text) for _, role, text in rows]
        blank = [not text.strip() for _, text in texts]
        again = [not b and t in texts[:i] for i, (b, t) in enumerate(zip(blank, texts, strict=True))]
        cut = [not b and not a and t[1].strip()[-1] not in ".!?" for b, a, t in zip(blank, again, texts, strict=True)]
        assert (row["blank"], row["duplicate"], row["truncated"]) == (sum(blank), sum(again), sum(cut))
    assert found[70_000]["gaps"] == 0 and found[70_000]["cost"] == 500
    assert tuple(found[-8])[1:] == (0, 0, 0, 0, 0, 0, "", [])


def test_gaps_and_illegal_neighbours(spark):
    # Made-up turns with missing numbers and roles out of order.
    rows = [(1, None, "user", "A."), (1, 2, "system", "B."), (1, 2, "assistant", "C."), (1, 6, "assistant", "D"), (2, None, "tool", "E.")]
    found = {row["conv_id"]: row for row in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1]["gaps"], found[1]["illegal"], found[1]["truncated"]) == (3, 2, 1)
    assert (found[2]["gaps"], found[2]["audit"], found[2]["cost"]) == (0, "D", 3)
    assert (found[1]["audit"], found[1]["cost"]) == ("KKRK", 3)
