"""Where, when and together with what calls happen: weekly series, map hot spots, associations."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, call_in_year
from sirenlake.functions.predicates import is_fire
from sirenlake.plans.sql import CALL_DAYS
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.parquet import write_overwrite

YEAR = 2018
CATEGORY_COLUMNS = (
    "CallType", "CallFinalDisposition", "City", "Battalion", "StationArea", "OriginalPriority", "Priority", "ALSUnit",
    "CallTypeGroup", "UnitType", "FirePreventionDistrict", "SupervisorDistrict", "Neighborhood",
)
# "(lat, lon)": two decimal numbers.
_LOCATION = r"^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)\z"


def weekly_series(calls: DataFrame, counts_path: str, before: int = 4) -> DataFrame:
    """Calls per Neighborhood and week (its Monday), weeks without calls included.

    ``prev_mean`` is the mean of the ``before`` weeks before, NULL while the
    series is shorter.  The counts are stored at ``counts_path``, so the calls
    are read once.
    """
    day = call_date(calls)
    weekly = calls.where(day.isNotNull()).groupBy("Neighborhood", F.trunc(day, "week").alias("week_start")).agg(
        F.count("*").alias("n"))
    counts = write_overwrite(weekly, counts_path)
    first, last = counts.agg(F.min("week_start"), F.max("week_start")).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))
    empty = counts.select("Neighborhood").distinct().select(
        "Neighborhood", F.explode(weeks).alias("week_start"), F.lit(0).cast("long").alias("n"))
    series = counts.unionByName(empty).groupBy("Neighborhood", "week_start").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("Neighborhood").orderBy("week_start").rowsBetween(-before, -1)
    return series.withColumn("prev_mean", F.when(F.count("n").over(earlier) == before, F.avg("n").over(earlier)))


def hotspot_cells(calls: DataFrame, cells_path: str) -> DataFrame:
    """Getis-Ord Gi* of the fire calls in each map cell of a hundredth of a degree.

    Every cell with a call counts.  A score is high where a cell and the eight
    around it have more fires than the whole map lets expect; it is NULL where
    all cells are alike or neighbours.  Cells are stored at ``cells_path``, so the
    calls are read once.
    """
    def cell(part: int):
        # Twenty decimals stay exact; a value too large for a coordinate is none.
        degrees = F.regexp_extract("Location", _LOCATION, part).try_cast("decimal(30,20)")
        return F.floor(degrees * 100).try_cast("int")

    located = calls.where(F.col("Location").rlike(_LOCATION)).select(
        cell(1).alias("cell_lat"), cell(2).alias("cell_lon"), is_fire().alias("fire"))
    cells = write_overwrite(
        located.where("cell_lat IS NOT NULL AND cell_lon IS NOT NULL").groupBy("cell_lat", "cell_lon")
        .agg(F.count_if("fire").alias("n_fire")), cells_path)
    n, total, squares = cells.agg(
        F.count("*"), F.coalesce(F.sum("n_fire"), F.lit(0)), F.coalesce(F.sum(F.col("n_fire") * F.col("n_fire")), F.lit(0))).first()
    mean, deviation = total / max(n, 1), math.sqrt(n * squares - total**2) / max(n, 1)
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    near = cells.select("*", F.inline(around)).groupBy(
        (F.col("cell_lat") + F.col("i")).alias("cell_lat"), (F.col("cell_lon") + F.col("j")).alias("cell_lon")
    ).agg(F.count("*").alias("w"), F.sum("n_fire").alias("t"), F.max(F.expr("IF(i = 0 AND j = 0, n_fire, NULL)")).alias("n_fire"))
    w = F.col("w").cast("double")
    spread = F.sqrt((n * w - w * w) / max(n - 1, 1)) * deviation
    return near.where("n_fire IS NOT NULL").select(
        "cell_lat", "cell_lon", "n_fire", F.when(spread > 0, (F.col("t") - mean * w) / spread).alias("hot_z"))


def association_matrix(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Cramér's V, without bias correction, of every pair of ``columns``; NULL counts as a value.

    One pass over the data counts the value pairs of all column pairs; all that
    follows works on those counts.  V is NULL where a column has one value only.
    """
    pairs = list(combinations(columns, 2))
    entries = F.array(*[
        F.struct(F.lit(j).alias("pair"), F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y"))
        for j, (a, b) in enumerate(pairs)])
    counts = df.select(F.inline(entries)).groupBy("pair", "x", "y").agg(F.count("*").alias("n"))
    of_x, of_y = (F.sum("n").over(Window.partitionBy("pair", c)) for c in ("x", "y"))
    n = F.col("n").cast("double")
    share = F.sum(n * n / (F.col("nx") * F.col("ny").cast("double"))) - 1
    least = F.least(F.count_distinct(F.struct("x")), F.count_distinct(F.struct("y"))) - 1
    per_pair = counts.withColumn("nx", of_x).withColumn("ny", of_y).groupBy("pair").agg(share.alias("share"), least.alias("least"))
    v = F.when(F.col("least") > 0, F.sqrt(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("share") / F.col("least")))))
    names = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for a, b in pairs])
    listed = df.sparkSession.range(1).select(F.posexplode(names).alias("pair", "names")).select("pair", "names.*")
    return listed.join(per_pair, "pair", "left").select("col_a", "col_b", v.alias("v"))


# ---------------------------------------------------------------- entries


def weekly_fire_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire calls per neighborhood and week, stored beside the mean of the four weeks before."""
    base = new_output_path(spark, "weekly-fires")
    fires = read_table(spark, tables_dir, "fire_calls").where(is_fire())
    return write_overwrite(weekly_series(fires, f"{base}/counts"), f"{base}/series")


def fire_hotspot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells where the fire calls of 2018 cluster."""
    calls = read_table(spark, tables_dir, "fire_calls")
    return hotspot_cells(calls.where(call_in_year(calls, YEAR)), new_output_path(spark, "map-cells"))


def category_association_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each pair of the calls' category columns is associated."""
    return association_matrix(read_table(spark, tables_dir, "fire_calls"))


# ------------------------------------------------- DuckDB reference queries

WEEKLY_FIRE_REPORT_JOB_SQL = CALL_DAYS + """
, used AS (SELECT Neighborhood, CAST(date_trunc('week', call_day) AS DATE) AS week_start
           FROM calls WHERE contains(CallType, 'Fire') AND call_day IS NOT NULL),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
          FROM used),
series AS (
  SELECT p.Neighborhood, w.week_start, count(u.week_start) AS n
  FROM (SELECT DISTINCT Neighborhood FROM used) p CROSS JOIN weeks w
  LEFT JOIN used u ON u.week_start = w.week_start AND u.Neighborhood IS NOT DISTINCT FROM p.Neighborhood
  GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER prev = 4 THEN avg(n) OVER prev END AS prev_mean FROM series
WINDOW prev AS (PARTITION BY Neighborhood ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

FIRE_HOTSPOT_CELLS_SQL = CALL_DAYS + r"""
, located AS (
  SELECT CallType, regexp_extract(Location, '^\((-?\d+(\.\d+)?), (-?\d+(\.\d+)?)\)$', 1) AS lat,
         regexp_extract(Location, '^\((-?\d+(\.\d+)?), (-?\d+(\.\d+)?)\)$', 3) AS lon
  FROM calls WHERE year(call_day) = 2018),
cells AS (
  SELECT CAST(floor(CAST(lat AS DECIMAL(30,20)) * 100) AS INT) AS cell_lat,
         CAST(floor(CAST(lon AS DECIMAL(30,20)) * 100) AS INT) AS cell_lon,
         count(*) FILTER (WHERE contains(CallType, 'Fire')) AS n_fire
  FROM located WHERE lat <> '' GROUP BY ALL),
near AS (
  SELECT a.cell_lat, a.cell_lon, a.n_fire, count(*) AS w, sum(b.n_fire) AS t
  FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
  GROUP BY ALL),
whole AS (SELECT count(*) AS n, avg(n_fire) AS m, stddev_pop(n_fire) AS s FROM cells)
SELECT cell_lat, cell_lon, n_fire,
       CASE WHEN s > 0 AND w < n THEN (t - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS hot_z
FROM near CROSS JOIN whole
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "weekly_fire_report_job": weekly_fire_report_job,
    "fire_hotspot_cells": fire_hotspot_cells,
    "category_association_matrix": category_association_matrix,
}
