"""Whole-row deduplication and row-identity reports.

Whole-row equality is Spark's grouping equality: NULL equals NULL and NaN
equals NaN; text compares exactly.  Grouping on all columns hashes the full
row, so even a row repeated a billion times is collapsed map-side by the
partial aggregate before it is shuffled.  Where only some columns are asked
for, a row fingerprint stands in for the others.  Reports that only count distinct
rows per key group by the key and a row fingerprint instead, so the
shuffle carries 16 bytes per row rather than every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_fingerprint(df: DataFrame) -> Column:
    """A 128-bit fingerprint of the whole row: equal rows, equal fingerprints.

    Two 64-bit xxHash values with different leading seeds, each over every
    column followed by its NULL flag (a NULL value is otherwise skipped by the
    hash, so ``(a, NULL)`` and ``(NULL, a)`` would meet).  Floating values are
    hashed by their canonical bits with -0.0 taken as 0.0, so equality is
    Spark's grouping equality: all NaNs agree, and so do both zeros.  With 10^12 distinct rows the
    chance that any two share a fingerprint is about 10^-15.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            # Spark's grouping counts -0.0 and 0.0 as equal; hash them alike.
            c = F.when(c == F.lit(0.0), F.lit(0.0).cast(field.dataType)).otherwise(c)
        parts += [c, F.isnull(F.col(field.name))]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))


def drop_duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each distinct full row once, with all its columns or only ``columns``.

    The columns not asked for are compared by their fingerprint, which is all that is
    shuffled of them.  Two different rows could only be taken for one if they had equal
    values in ``columns`` as well as equal fingerprints of the rest.
    """
    if columns is None:
        return df.dropDuplicates()
    rest = row_fingerprint(df.drop(*columns)).alias("_sl_rest")
    return df.select(*columns, rest).dropDuplicates().select(*columns)


def row_versions(df: DataFrame, key: str) -> DataFrame:
    """``key``, row fingerprint and ``_sl_copies`` for each distinct full row.

    Only the key and the fingerprint are shuffled, not the full rows.
    """
    keyed = df.select(F.col(key), row_fingerprint(df).alias("_sl_row"))
    return keyed.groupBy(key, "_sl_row").agg(F.count(F.lit(1)).alias("_sl_copies"))


def duplicate_key_report(df: DataFrame, key: str = "RowID") -> DataFrame:
    """Keys occurring more than once: ``n_rows`` and ``n_versions`` (distinct full rows).

    ``n_versions = 1`` means exact repeats; more means conflicting versions.
    NULL keys are ignored.
    """
    versions = row_versions(df.where(F.col(key).isNotNull()), key)
    return (
        versions.groupBy(key)
        .agg(F.sum("_sl_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def units_per_call(df: DataFrame, call: str = "CallNumber") -> DataFrame:
    """Distribution of unit rows per call, after dropping exact repeated rows.

    Returns ``units`` (rows of one call) and ``n_calls`` (calls with that many).
    """
    per_call = (
        row_versions(df.where(F.col(call).isNotNull()), call)
        .groupBy(call)
        .agg(F.count(F.lit(1)).alias("units"))
    )
    return per_call.groupBy("units").agg(F.count(F.lit(1)).alias("n_calls"))
