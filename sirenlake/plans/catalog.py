"""Named analyses over a folder of stored tables, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sirenlake.plans import (
    archives, breakdowns, cleaning, histories, incidents, neighbours, patterns, posts, primitives, questions, revenue,
)
from sirenlake.streaming import calls as streaming_calls, corrections, late_corrections

Analysis = Callable[[SparkSession, str], DataFrame]


def analyses() -> dict[str, Analysis]:
    """Every analysis that takes ``(spark, tables_dir)``, by name."""
    modules = [
        questions, primitives, breakdowns, revenue, posts, archives, incidents, cleaning, patterns, neighbours, histories,
        streaming_calls, corrections, late_corrections,
    ]
    found: dict[str, Analysis] = {}
    for module in modules:
        found.update(module.ENTRIES)
    return found
