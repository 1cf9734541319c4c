"""Current versions of records that arrive again when they are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(arrivals: DataFrame, key: str = "RowID", version: str = "ArrivalNo") -> DataFrame:
    """Of the rows with the same ``key``, the whole row with the greatest ``version``.

    Rows with equal versions are copies and count once.  A row without a key
    corrects nothing and is kept, once per version.  One shuffle on the key,
    after each task has dropped the older versions it holds.
    """
    unkeyed = F.when(F.col(key).isNull(), F.col(version)).alias("_sl_unkeyed")
    row = F.struct(*[F.col(c) for c in arrivals.columns])
    latest = arrivals.groupBy(F.col(key).alias("_sl_key"), unkeyed).agg(F.max_by(row, F.col(version)).alias("_sl_row"))
    return latest.select("_sl_row.*")
