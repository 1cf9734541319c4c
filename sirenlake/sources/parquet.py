"""Parquet archives: write-once, overwrite, and year-partitioned.

Each writer returns the folder read back, so a job's result is what storage
holds, not what the job meant to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder with the names and types stored in its files."""
    return spark.read.parquet(path)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write to a path that must not exist; fails (changing nothing) if it does."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace whatever is at ``path`` with ``df``; running twice equals running once."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_by_year(df: DataFrame, path: str, year_col: str = "Year") -> DataFrame:
    """Overwrite ``path`` with ``df`` split into one folder per year (NULL year its own).

    Rows are first rebalanced by year: a task then holds few years, so the
    number of files follows the data's size, and Spark splits a year that is
    too large for one task.
    """
    df.hint("rebalance", year_col).write.mode("overwrite").partitionBy(year_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_year(spark: SparkSession, path: str, year: int, year_col: str = "Year") -> DataFrame:
    """Only the folder of one year: the filter on the partition column prunes the rest."""
    return spark.read.parquet(path).where(F.col(year_col) == F.lit(year))
