"""Product revenue ranked within its category.

Ties share a rank and ranks have no gaps (dense rank); a NULL revenue ranks
after every number and a NULL category is one category.  Ranks are computed
over distinct (category, revenue) pairs and joined back, so repeated values
are collapsed before any shuffle and a dominant category is not funnelled
through a single task (see ``sirenlake.operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.operators.ranking import dense_rank_in_group, dense_rank_top_n as _top_n
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.parquet import write_overwrite


def rank_summary(products: DataFrame, group: str = "category", value: str = "revenue") -> DataFrame:
    """Per category: rows, distinct ranks (distinct revenues, plus one for NULL) and top revenue."""
    return products.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).cast("bigint").alias("n_ranks"),
        F.max(value).alias("top_revenue"),
    )


def store_ranked(products: DataFrame, path: str) -> DataFrame:
    """Rank every product within its category and overwrite ``path`` with the ranked table."""
    ranked = dense_rank_in_group(products, "category", "revenue")
    return write_overwrite(ranked.select("product", "category", "revenue", "rank"), path)


# ---------------------------------------------------------------- entries



def _products(spark, tables_dir):
    return read_table(spark, tables_dir, "product_revenue")


def dense_rank_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose revenue is among the top two distinct revenues of their category."""
    ranked = _top_n(_products(spark, tables_dir), "category", "revenue", 2)
    return ranked.select("product", "category", "revenue", "rank")


def revenue_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product with its dense revenue rank, stored as Parquet and read back."""
    return store_ranked(_products(spark, tables_dir), new_output_path(spark, "revenue-ranks"))


def revenue_rank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ranks and top revenue per category."""
    return rank_summary(_products(spark, tables_dir))


# ------------------------------------------------- DuckDB reference queries

DENSE_RANK_TOP_N_SQL = """
SELECT product, category, revenue, rank FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INT) AS rank
  FROM product_revenue)
WHERE rank <= 2
"""

REVENUE_RANK_JOB_SQL = """
SELECT product, category, revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INT) AS rank
FROM product_revenue
"""

REVENUE_RANK_SUMMARY_SQL = """
SELECT category, count(*) AS n,
       count(DISTINCT revenue) + max(CASE WHEN revenue IS NULL THEN 1 ELSE 0 END) AS n_ranks,
       max(revenue) AS top_revenue
FROM product_revenue GROUP BY category
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "dense_rank_top_n": dense_rank_top_n,
    "revenue_rank_job": revenue_rank_job,
    "revenue_rank_summary": revenue_rank_summary,
}
