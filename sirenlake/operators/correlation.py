"""Correlation matrices and a least-squares fit, each in one scan.

Every pair of columns is one set of aggregate buffers inside a single
``agg``: the whole matrix costs one pass over the data and one tiny partial
row per task, instead of a job per pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.functions.stats import as_double, is_constant, pearson, pearson_from_moments
from sirenlake.schema import columns_of_type


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return list(itertools.combinations(cols, 2))


def corr_matrix(
    df: DataFrame, cols: Sequence[str] | None = None, nulls: str = "zero", with_count: bool = False
) -> DataFrame:
    """Pearson coefficient of every unordered pair of ``cols`` (schema order, no diagonal).

    ``cols`` defaults to the 32-bit integer and float columns.  Returns
    ``col_a, col_b, corr`` with one row per pair, even for an empty table;
    NULL where undefined, NaN when a NaN is used.  With ``with_count`` a column
    ``n`` gives the rows each coefficient uses.

    The data is read once: each row becomes one entry per pair, aggregated by
    pair, which stays inside whole-stage code generation however many pairs
    there are.
    """
    cols = list(cols) if cols is not None else columns_of_type(df)
    pairs = _pairs(cols)
    spark = df.sparkSession
    if not pairs:
        return spark.createDataFrame([], "col_a string, col_b string, corr double" + (", n bigint" if with_count else ""))
    entries = F.array(*[
        F.struct(F.lit(j).alias("pair"), as_double(a, nulls).alias("x"), as_double(b, nulls).alias("y"))
        for j, (a, b) in enumerate(pairs)
    ])
    x, y = F.col("x"), F.col("y")
    both = x.isNotNull() & y.isNotNull()
    per_pair = df.select(F.inline(entries)).groupBy("pair").agg(
        pearson_from_moments(
            F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x), is_constant(x, both) | is_constant(y, both)
        ).alias("corr"),
        F.regr_count(y, x).cast("bigint").alias("n"),
    )
    names = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for a, b in pairs])
    listed = spark.range(1).select(F.posexplode(names).alias("pair", "names")).select("pair", "names.*")
    matrix = listed.join(per_pair, "pair", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return matrix.select("col_a", "col_b", "corr", *(["n"] if with_count else []))


def corr_by_group(
    df: DataFrame, group, x: str, y: str, nulls: str = "zero", name: str = "corr"
) -> DataFrame:
    """Pearson coefficient of ``x`` and ``y`` within each group, with the group's row count."""
    keys = [group] if isinstance(group, (str, Column)) else list(group)
    return df.groupBy(*keys).agg(pearson(x, y, nulls).alias(name), F.count(F.lit(1)).alias("n"))


def _det(m: list[list[Column]]) -> Column:
    """Determinant by cofactor expansion (the fits here have at most a few terms)."""
    if len(m) == 1:
        return m[0][0]
    total = None
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1:] for row in m[1:]]
        term = m[0][j] * _det(minor)
        if total is None:
            total = term
        elif j % 2:
            total = total - term
        else:
            total = total + term
    return total


def least_squares(
    df: DataFrame, y: str, xs: Sequence[str], rel_tol: float = 1e-10
) -> DataFrame:
    """Ordinary least squares ``y ~ b0 + sum(b_i * x_i)`` in one aggregate pass.

    Uses rows where ``y`` and every ``x`` are present and ``y`` is not NaN.
    The normal equations are solved on centred co-moments (Cramer's rule), so
    the fit stays accurate with large, offset values.  When the design is
    rank-deficient the fit is not unique and every coefficient is NULL.
    Returns ``term, coefficient, n`` with the intercept first.
    """
    xs = list(xs)
    k = len(xs)
    used = df.where(F.col(y).isNotNull() & ~F.isnan(F.col(y)))
    for c in xs:
        used = used.where(F.col(c).isNotNull())
    yy = F.col(y).cast("double")
    xx = [F.col(c).cast("double") for c in xs]
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(yy).alias("my")]
    aggs += [F.avg(x).alias(f"mx{i}") for i, x in enumerate(xx)]
    for i in range(k):
        aggs.append(F.regr_sxy(yy, xx[i]).alias(f"sy{i}"))
        for j in range(i, k):
            aggs.append(F.regr_sxy(xx[i], xx[j]).alias(f"s{i}_{j}"))
    constant = is_constant(xx[0])
    for x in xx[1:]:
        constant = constant | is_constant(x)
    m = used.agg(*aggs, constant.alias("constant"))

    def s(i, j):
        return F.col(f"s{min(i, j)}_{max(i, j)}")

    mat = [[s(i, j) for j in range(k)] for i in range(k)]
    det = _det(mat)
    scale = None
    for i in range(k):
        scale = s(i, i) if scale is None else scale * s(i, i)
    unique = (F.col("n") > k) & ~F.col("constant") & (F.abs(det) > F.lit(rel_tol) * scale)
    betas = []
    for i in range(k):
        mi = [row[:] for row in mat]
        for r in range(k):
            mi[r][i] = F.col(f"sy{r}")
        betas.append(F.when(unique, _det(mi) / det))
    intercept = F.col("my")
    for i in range(k):
        intercept = intercept - betas[i] * F.col(f"mx{i}")
    terms = [("intercept", F.when(unique, intercept))] + list(zip(xs, betas))
    structs = [
        F.struct(F.lit(t).alias("term"), e.cast("double").alias("coefficient"), F.col("n").alias("n"))
        for t, e in terms
    ]
    return m.select(F.inline(F.array(*structs)))
