"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenlake.session import new_output_path, shuffled
from sirenlake.sources.parquet import write_new


def connected_groups(links: DataFrame) -> DataFrame:
    """``member, least`` for every value in ``links`` (``a, b``): the least value that links lead to.

    Each round ties the greater neighbours of every member to the least value
    around it, then its lesser neighbours and itself to the least of these.  This
    keeps groups connected and never adds links, and soon leaves one link from
    each member to the least of its group, also in long winding groups.  Rounds
    are stored, which cuts the lineage and survives lost executors.
    """
    path = new_output_path(links.sparkSession, "groups")
    given = write_new(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{path}/links")
    left, number = given.where("a > b"), 0
    while True:
        number += 1
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        tied = write_new(
            both.join(shuffled(around), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), f"{path}/{number}-greater")
        below = tied.groupBy("a").agg(F.min("b").alias("least"))
        lesser = tied.join(shuffled(below), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        left = write_new(lesser.unionByName(below.withColumnRenamed("least", "b")).distinct(), f"{path}/{number}-lesser")
        several = left.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low < high")
        onward = left.join(shuffled(left.select(F.col("b").alias("a"))), "a", "left_semi")
        if several.isEmpty() and onward.isEmpty():
            members = given.select(F.explode(F.array("a", "b")).alias("member")).distinct()
            return members.join(shuffled(left.withColumnsRenamed({"a": "member", "b": "least"})), "member", "left").select(
                "member", F.coalesce("least", "member").alias("least"))
