"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn followed by pairs
of a user and an assistant turn.  The cheapest way there is the lightest path
through a small graph: its nodes are a turn and the kind of turn before it, and
its edges keep, re-role, delete or insert a turn.

A path's weight is one integer.  Its high digits are the cost; below them every
edit has a place of three bits, the first edit highest, and zeros fill the places
after the last.  So the least integer is the cheapest path and, among equals, the
one whose letters come first in the alphabet; a plain minimum decides both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.common import whole_groups

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# Edits in the order of their letters; a place holds one more than the number here.
_LETTERS = "DIKR"
_PLACE = 3
# By the kind of turn before ("" at the start): the kinds that may follow, the one to insert or re-role to first.
_NEXT = {"": "us", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_BLANK = " \t\n\v\f\r"


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """``cost, letters`` of the best repair of a conversation.

    ``turns`` has a character for each turn: the initial of its role, a capital
    if its text is cut short, or ``-`` for another role (``_`` if cut short), and
    ``x`` if it has to go.
    """
    digits = _PLACE * (2 * len(turns) + 2)  # at most one insertion before each turn, and two at the end
    top, below = digits - _PLACE, (1 << digits) - 1

    def edit(cost: int, letter: str, rest: int) -> int:
        """The weight of an edit followed by those of ``rest``, whose letters move down one place."""
        return ((rest >> digits) + cost) << digits | (_LETTERS.index(letter) + 1) << top | (rest & below) >> _PLACE

    endless = (4 * len(turns) + 8) << digits
    later = {"": 0, "s": endless, "u": endless, "a": 0}
    for turn in [None, *reversed(turns)]:
        if turn is not None:
            role, extra = ("-", TRUNCATED) if turn == "_" else (turn.lower(), TRUNCATED * turn.isupper())
            best = {}
            for before, kinds in _NEXT.items():
                ways = [edit(DELETE, "D", later[before])]
                if turn != "x":
                    ways.append(edit(REROLE + extra, "R", later[kinds[0]]))
                    if role in kinds:
                        ways.append(edit(KEEP + extra, "K", later[role]))
                best[before] = min(ways)
            later = best
        for _ in range(2):
            later = {before: min(later[before], edit(INSERT, "I", later[kinds[0]])) for before, kinds in _NEXT.items()}
    letters = (later[""] & below) >> _PLACE * next((i for i in range(digits // _PLACE) if later[""] >> _PLACE * i & 7), digits)
    audit = ""
    while letters:
        letters, place = letters >> _PLACE, letters & 7
        audit += _LETTERS[place - 1]
    return later[""] >> digits, audit[::-1]


def repair(turns: list[tuple]) -> dict:
    """The faults of one conversation, ``(turn, role, text)`` in order, and its repaired turns."""
    seen, marks = set(), []
    faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, role, text in turns:
        words = text.strip(_BLANK)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        mark = role[:1] if role[:1] in ("s", "u", "a") else "-"
        marks.append("x" if fault in ("blank", "duplicate") else mark if not fault else "_" if mark == "-" else mark.upper())
    cost, audit = cheapest_edits("".join(marks))
    repaired, before, left = [], "", iter(turns)
    for letter in audit:
        _, role, text = ("", "", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = _ROLES[_NEXT[before][0]]
        repaired.append({"role": role, "text": text})
        before = role[0]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


_REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired array<struct<role: string, text: string>>")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns.

    ``turns`` holds ``conv_id, turn, role, text``, ordered by turn number (null
    first), then role and text.  Null roles and texts read as empty; rows without
    a ``conv_id`` are left out.  ``conversations`` (``conv_id``) may name
    conversations without turns, which need no repair.

    ``gaps`` counts missing turn numbers.  A turn's first fault counts: ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``.``, ``!``
    or ``?`` at its end).  ``illegal`` counts neighbours whose roles may not
    follow each other.  ``audit`` has a letter per edit: Keep, Rerole, Delete,
    Insert.  Blank and duplicate turns are always deleted.  A task holds one
    conversation at a time; the time for one grows with the square of its turns.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            columns = [table[c].to_pylist() for c in ("conv_id", "turn", "role", "text")]
            found: dict[int, list] = {}
            for conv_id, *turn in zip(*columns, strict=True):
                found.setdefault(conv_id, []).append(tuple(turn))
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **repair(own)} for conv_id, own in found.items()], schema)

    ordered = (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    repaired = ordered.mapInArrow(run, _REPAIRED)
    if conversations is None:
        return repaired
    everyone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return everyone.join(repaired, "conv_id", "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", F.array()).alias("repaired"))
