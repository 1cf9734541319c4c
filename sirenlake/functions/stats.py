"""Pearson correlation as a lazy aggregate expression.

Spark's ``DataFrame.stat.corr`` reads a NULL as 0, runs one job per call and
raises on a constant column under ANSI mode.  ``pearson`` reproduces the
NULL-as-zero reading (or skips NULL pairs), stays a lazy aggregate so any
number of pairs share one scan, and gives NULL where the coefficient is
undefined (a constant column, fewer than two rows).  A NaN input gives NaN.

It is built from Spark's co-moment aggregates (``regr_sxx`` and friends),
which merge partial results with the numerically stable pairwise update, so
the result does not degrade when summing billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c, nulls: str = "zero") -> Column:
    """Read a column as double; with ``nulls="zero"`` a NULL becomes 0."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    if nulls == "zero":
        return F.coalesce(c, F.lit(0.0))
    if nulls == "drop":
        return c
    raise ValueError(f"nulls must be 'zero' or 'drop', not {nulls!r}")


def is_constant(x: Column, used: Column | None = None) -> Column:
    """Whether all (``used``) values are one number, as an aggregate expression.

    Merged variances of a constant column can differ from zero by rounding;
    its least and greatest value can't.  A column of NaN isn't constant.
    """
    x = x if used is None else F.when(used, x)
    return (F.min(x) == F.max(x)) & ~F.isnan(F.min(x))


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column, constant: Column) -> Column:
    """Coefficient from co-moments.

    NULL when either column is ``constant`` (or there are fewer than two
    rows), even if the other column holds a NaN; otherwise a NaN input gives
    NaN.
    """
    undefined = constant | (sxx == F.lit(0.0)) | (syy == F.lit(0.0))
    return F.when(undefined, F.lit(None).cast("double")).otherwise(F.try_divide(sxy, F.sqrt(sxx * syy)))


def pearson(x, y, nulls: str = "zero") -> Column:
    """Pearson correlation of two columns as an aggregate expression.

    ``nulls="zero"`` reads NULL as 0 (as ``DataFrame.stat.corr`` does);
    ``nulls="drop"`` uses only rows where both values are present.
    """
    a, b = as_double(x, nulls), as_double(y, nulls)
    both = a.isNotNull() & b.isNotNull()
    constant = is_constant(a, both) | is_constant(b, both)
    return pearson_from_moments(F.regr_sxy(b, a), F.regr_sxx(b, a), F.regr_syy(b, a), constant)
