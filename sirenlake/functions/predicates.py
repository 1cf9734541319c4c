"""Row predicates used by the call analyses.

Text comparisons are exact and case-sensitive: ``SF``, ``San Francisco`` and
``SAN FRANCISCO`` are different cities unless the caller lists each of them.
A NULL in a tested column never matches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fire call is one whose type contains "Fire", case-sensitively.
FIRE_PATTERN = "%Fire%"


def is_fire(pattern: str = FIRE_PATTERN, column: str = "CallType") -> Column:
    """Case-sensitive SQL LIKE on the call type; Catalyst turns ``%x%`` into Contains."""
    return F.col(column).like(pattern)


def city_in(cities: str | Iterable[str], column: str = "City") -> Column:
    """City equals one of the given exact spellings."""
    if isinstance(cities, str):
        return F.col(column) == F.lit(cities)
    return F.col(column).isin(list(cities))


def text_contains(column: str, text: str) -> Column:
    """The raw text contains ``text`` anywhere (no parsing)."""
    return F.col(column).contains(text)
