"""Small hand-made call tables for edge-case tests (invented rows, not real calls)."""

from __future__ import annotations

from sirenlake.schema import CALLS_SCHEMA

# Eleven invented calls covering NULLs, ties, an impossible date, the
# year-end ISO week, city spellings and a constant column.
EDGE_ROWS = [
    # RowID, CallType, CallDate, City, Neighborhood, NumAlarms, FinalPriority, Delay
    ("r01", "Structure Fire", "01/02/2018", "San Francisco", "Alder", 1, 3, 2.0),
    ("r02", "Outside Fire", "12/31/2018", "San Francisco", "Alder", 2, 3, 4.0),
    ("r03", "Vehicle Fire", "03/05/2018", "SF", "Birch", 1, 3, 1.5),
    ("r04", "Structure Fire", "03/14/2018", "SF", "Birch", 3, 3, 20.0),
    ("r05", "Outside Fire", "03/21/2018", "SF", "Birch", 1, 3, None),
    ("r06", "Medical Incident", "07/09/2018", "SAN FRANCISCO", "Dogwood", 1, 3, 3.0),
    ("r07", "Medical Incident", "07/10/2018", "SAN FRANCISCO", "Cedar", 1, 3, 2.5),
    ("r08", "Brush fire", "07/11/2018", "San Francisco", "Elm", None, 3, 9.5),
    ("r09", None, "07/12/2018", "San Francisco", None, 1, 3, None),
    ("r10", "Water Rescue", "01/01/2017", "San Francisco", "Fir", 2, 3, 30.0),
    ("r11", "Alarms", "02/30/2018", None, "Fir", 1, 3, 1.0),
]

_GIVEN = ["RowID", "CallType", "CallDate", "City", "Neighborhood", "NumAlarms", "FinalPriority", "Delay"]


def calls_from(spark, rows, columns=_GIVEN):
    """A full 28-column calls DataFrame; columns not given are NULL."""
    full = []
    for r in rows:
        given = dict(zip(columns, r))
        full.append(tuple(given.get(f.name) for f in CALLS_SCHEMA.fields))
    return spark.createDataFrame(full, CALLS_SCHEMA)


def edge_calls(spark):
    return calls_from(spark, EDGE_ROWS)
