"""Joining a large table with a derived side of unknown size.

``join_bounded`` stores the derived side as Parquet below the shared folder
and joins with the stored files.  Spark then knows the side's real size: it
broadcasts it within ``spark.sql.autoBroadcastJoinThreshold``, and otherwise
plans a shuffle join, where adaptive execution splits skewed keys.  Either way
the derived side is computed once and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from sirenlake.session import new_output_path


def join_bounded(big: DataFrame, small: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """``big`` joined with ``small``, which is stored first so that its size decides how."""
    spark = small.sparkSession
    path = new_output_path(spark, "join-side")
    small.write.parquet(path)
    return big.join(spark.read.schema(small.schema).parquet(path), on, how)
