"""Calls near each other: where fires return, fires in series, warnings, and a map archive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, in_year
from sirenlake.functions.predicates import is_fire
from sirenlake.operators.components import connected_groups
from sirenlake.operators.places import EARTH_RADIUS_M, cells_around, distance_m, latitude, longitude, map_cell
from sirenlake.plans.sql import CALL_DAYS
from sirenlake.session import new_output_path, read_table, shuffled
from sirenlake.sources.parquet import write_new, write_overwrite

YEAR = 2018
ALARM_TYPE = "Alarms"
# The widest first ring of the search for a nearest fire, and how much wider each next one is.
FIRST_RING_M, RING_GROWTH = 150, 4
# In the first ring's map cells, a place may share its cell with so many on average, itself included.
COMPANY = 4
SERIES_METRES, SERIES_DAYS = 100, 7
# Each of day, latitude and longitude is cut into this many parts of equal size, a power of two.
CURVE_PARTS = 64


def located_fires(calls: DataFrame) -> DataFrame:
    """Distinct ``CallNumber, CallDay, Location, lat, lon`` of fires with a number, a date and a place."""
    return (
        calls.where(is_fire() & F.col("CallNumber").isNotNull())
        .select("CallNumber", call_date(calls).alias("CallDay"), "Location", latitude().alias("lat"), longitude().alias("lon"))
        .where("CallDay IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").distinct()
    )


def first_ring(places: DataFrame) -> float:
    """The widest ring, at most ``FIRST_RING_M``, whose map cells hold few places where places are dense."""
    rings = [FIRST_RING_M / RING_GROWTH**i for i in range(6)]
    cells = F.array(*[F.struct(F.lit(m).alias("metres"), map_cell("near_lat", "near_lon", m).alias("cell")) for m in rings])
    filled = places.select(F.explode(cells).alias("c")).groupBy("c.metres", "c.cell").agg(F.count("*").cast("double").alias("n"))
    company = filled.groupBy("metres").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("company"))
    return max((row["metres"] for row in company.collect() if row["company"] <= COMPANY), default=rings[-1])


def nearest_earlier(fires: DataFrame, year: int, path: str) -> DataFrame:
    """The nearest fire of an earlier day and another call, for every fire of ``year``.

    What counts of a place is only its first fire, and the first of another call
    for the case that the first is the asking call itself.  So fires are compared
    with places, however many fires a place has had.  Fires look around in map
    cells, the smaller the denser places are; those that find nothing within the ring searched look in wider cells,
    in the end over the whole globe.  Rounds are stored below ``path``.
    """
    fires = write_new(fires, f"{path}/fires")
    by_day = Window.partitionBy("lat", "lon").orderBy("near_day", "near_call")
    places = write_new(
        fires.groupBy("lat", "lon", F.col("CallNumber").alias("near_call")).agg(F.min("CallDay").alias("near_day"))
        .withColumn("n", F.row_number().over(by_day)).where("n <= 2").drop("n").where(F.year("near_day") <= year)
        .withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"}), f"{path}/places")
    first_day = places.agg(F.min("near_day")).first()[0]
    own = ["CallNumber", "CallDay", "Location"]
    asked = fires.where(in_year(F.col("CallDay"), year))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("distance_m", "double"), ("near_call", "int"), ("near_day", "date"))]
    found = asked.where(F.col("CallDay") <= F.lit(first_day)).select(*own, *nothing)
    left = asked.where(F.col("CallDay") > F.lit(first_day))
    metres = first_ring(places)
    while True:
        last = metres > 4 * EARTH_RADIUS_M
        near = (
            left.withColumn("cell", F.explode(cells_around("lat", "lon", metres)))
            .join(places.withColumn("cell", map_cell("near_lat", "near_lon", metres)), "cell")
            .where("near_day < CallDay AND near_call <> CallNumber")
            .groupBy(own).agg(F.min(F.struct(distance_m("lat", "lon", "near_lat", "near_lon").alias("distance_m"), "near_call", "near_day")).alias("near"))
        )
        searched = write_new(left.join(near, own, "left").withColumn(
            "sure", F.lit(last) | F.coalesce(F.col("near.distance_m") <= metres, F.lit(False))), f"{path}/within-{metres:g}")
        found = found.unionByName(searched.where("sure").select(*own, "near.*"))
        left = searched.where("NOT sure").select(*own, "lat", "lon")
        if last or left.isEmpty():
            return found
        metres *= RING_GROWTH


def fire_series(fires: DataFrame, metres: float = SERIES_METRES, days: int = SERIES_DAYS) -> DataFrame:
    """Series of fires linked by at most ``metres`` and ``days``, one row per call.

    Within a small plot, days with fires that follow closely form a run, whose
    fires are all linked to its least call.  Places and days are compared with
    those in the cells around, and only links between different runs are kept:
    where fires are dense there are many pairs of fires, but few runs.
    """
    days_there = fires.groupBy("lat", "lon", "CallDay").agg(F.min("CallNumber").alias("least")).withColumn("plot", map_cell("lat", "lon", metres / 2))
    in_turn = Window.partitionBy("plot").orderBy("CallDay", "lat", "lon")
    before = {f"{c}_before": F.lag(c).over(in_turn) for c in ("CallDay", "lat", "lon")}
    follows = (F.date_diff("CallDay", "CallDay_before") <= days) & (distance_m("lat_before", "lon_before", "lat", "lon") <= metres)
    runs = days_there.withColumns(before).withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_turn))
    path = new_output_path(fires.sparkSession, "fire-runs")
    spots = write_new(runs.select(
        "lat", "lon", "CallDay", F.min("least").over(Window.partitionBy("plot", "run")).alias("call")), path)
    same = fires.join(shuffled(spots), ["lat", "lon", "CallDay"]).select(F.col("CallNumber").alias("a"), F.col("call").alias("b"))
    span = F.floor(F.unix_date("CallDay") / (days + 1))
    here = spots.select(map_cell("lat", "lon", metres).alias("cell"), span.alias("span"), "lat", "lon", "CallDay", "call")
    # A later fire lies in the same span of days or the next.
    around = spots.select(
        F.explode(cells_around("lat", "lon", metres)).alias("cell"), span.alias("own_span"),
        F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.col("CallDay").alias("day_a"), F.col("call").alias("a"),
    ).withColumn("span", F.explode(F.array(F.col("own_span"), F.col("own_span") + 1)))
    later = F.date_diff("CallDay", "day_a").between(0, days)
    near = around.join(shuffled(here), ["cell", "span"]).where(
        later & (F.col("a") != F.col("call")) & (distance_m("lat_a", "lon_a", "lat", "lon") <= metres)).select("a", F.col("call").alias("b")).distinct()
    groups = connected_groups(same.unionByName(near))
    calls = fires.groupBy("CallNumber").agg(F.min("CallDay").alias("first"), F.max("CallDay").alias("last"))
    series = calls.join(shuffled(groups.withColumnsRenamed({"member": "CallNumber", "least": "series_id"})), "CallNumber")
    whole = series.groupBy("series_id").agg(F.count("*").alias("n_calls"), F.min("first").alias("first_day"), F.max("last").alias("last_day"))
    return series.select("CallNumber", "series_id").join(shuffled(whole), "series_id").select(
        "CallNumber", "series_id", "n_calls", "first_day", "last_day")


def latest_earlier_alarm(calls: DataFrame) -> DataFrame:
    """For every fire, the latest day before it with an alarm call at its address.

    The running search goes over the days of an address, not over its calls.
    """
    dated = calls.select("CallNumber", call_date(calls).alias("CallDay"), "Address", "CallType").where("CallDay IS NOT NULL")
    fires = dated.where(is_fire()).select("CallNumber", "CallDay", "Address").distinct()
    alarm = F.col("CallType") == ALARM_TYPE
    days = dated.where((alarm | is_fire()) & F.col("Address").isNotNull()).groupBy("Address", "CallDay").agg(
        F.max(F.when(alarm, F.col("CallDay"))).alias("alarm_day"))
    before = Window.partitionBy("Address").orderBy("CallDay").rowsBetween(Window.unboundedPreceding, -1)
    warned = days.select("Address", "CallDay", F.max("alarm_day").over(before).alias("alarm_day")).where("alarm_day IS NOT NULL")
    return fires.join(warned, ["Address", "CallDay"], "left").select(
        "CallNumber", "CallDay", "Address", "alarm_day", F.date_diff("CallDay", "alarm_day").alias("days_between"))


def archive_by_map(calls: DataFrame, path: str) -> DataFrame:
    """Store all calls with ``CallDay, lat, lon``, rows near in both date and place together.

    Each of the three is cut into parts that hold as many rows each, and rows are
    sorted along the curve that takes one bit of every part's number in turn.
    Files and row groups then cover small boxes, which a range filter on the
    three columns skips by their statistics.  Rows without a date or place come
    first.
    """
    axes = ["CallDay", "lat", "lon"]
    lat, lon = latitude(), longitude()
    placed = calls.withColumns({"CallDay": call_date(calls), "lat": F.when(lon.isNotNull(), lat), "lon": F.when(lat.isNotNull(), lon)})
    number = {"CallDay": F.unix_date("CallDay").cast("double"), "lat": F.col("lat"), "lon": F.col("lon")}
    shares = [i / CURVE_PARTS for i in range(1, CURVE_PARTS)]
    cuts = placed.agg(*[F.percentile_approx(number[a], shares, 1000).alias(a) for a in axes]).first()
    # Every part's number with two zeros before each of its bits, to put those of three axes side by side.
    spread = F.lit([int("00".join(f"{part:b}"), 2) for part in range(CURVE_PARTS)])
    place = F.lit(0)
    for i, axis in enumerate(axes):
        value = number[axis]
        part = F.size(F.filter(F.lit(cuts[axis] or [0.0]), lambda cut, value=value: cut < value))
        place = place + F.shiftleft(F.get(spread, F.greatest(part, F.lit(0))), i)
    known = F.col("CallDay").isNotNull() & F.col("lat").isNotNull()
    order = ["on_curve", *axes, "CallNumber"]
    placed.withColumn("on_curve", F.when(known, place)).repartitionByRange(*order).sortWithinPartitions(*order).drop(
        "on_curve").write.mode("overwrite").parquet(path)
    return calls.sparkSession.read.parquet(path)


def in_box(archive: DataFrame, days: tuple, lat: tuple, lon: tuple) -> DataFrame:
    """The calls of ``archive`` within ranges of day, latitude and longitude, bounds included."""
    return archive.where(F.col("CallDay").between(*days) & F.col("lat").between(*lat) & F.col("lon").between(*lon))


# ---------------------------------------------------------------- entries


def nearest_earlier_fire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fire of 2018 the nearest fire of any earlier day."""
    fires = located_fires(read_table(spark, tables_dir, "fire_calls"))
    return nearest_earlier(fires, YEAR, new_output_path(spark, "nearest-fires"))


def fire_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fires at most 100 metres and 7 days apart, linked into stored series."""
    path = new_output_path(spark, "fire-series")
    fires = write_overwrite(located_fires(read_table(spark, tables_dir, "fire_calls")), f"{path}/fires")
    return write_overwrite(fire_series(fires), f"{path}/series")


def fire_prior_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fire the latest alarm on an earlier day at the same address."""
    return latest_earlier_alarm(read_table(spark, tables_dir, "fire_calls"))


def calls_map_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer 2018 in one part of the city, read from an archive laid out by date and place."""
    archive = archive_by_map(read_table(spark, tables_dir, "fire_calls"), new_output_path(spark, "map-archive"))
    days = datetime.date(2018, 6, 1), datetime.date(2018, 8, 31)
    return in_box(archive, days, (37.72, 37.76), (-122.5, -122.45)).select(
        "CallNumber", "RowID", "CallType", "CallDay", "lat", "lon", "Delay")


# ------------------------------------------------- DuckDB reference queries

_PLACED = CALL_DAYS + r"""
, placed AS (
  SELECT *, TRY_CAST(regexp_extract(Location, '^\((-?\d+(\.\d+)?), (-?\d+(\.\d+)?)\)$', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(Location, '^\((-?\d+(\.\d+)?), (-?\d+(\.\d+)?)\)$', 3) AS DOUBLE) AS lon FROM calls)
"""

# Distances alone: of several nearest fires any may be named.
NEAREST_EARLIER_DISTANCE_SQL = _PLACED + """
, fires AS (SELECT DISTINCT CallNumber, call_day, Location, lat, lon FROM placed
            WHERE contains(CallType, 'Fire') AND CallNumber IS NOT NULL AND call_day IS NOT NULL AND lat IS NOT NULL)
SELECT a.CallNumber, a.call_day, a.Location, min(2 * 6371000 * asin(sqrt(
         pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
FROM fires a LEFT JOIN fires b ON b.call_day < a.call_day AND b.CallNumber <> a.CallNumber
WHERE year(a.call_day) = 2018 GROUP BY ALL
"""

FIRE_PRIOR_ALARM_SQL = CALL_DAYS + """
, fires AS (SELECT DISTINCT CallNumber, call_day, Address FROM calls WHERE contains(CallType, 'Fire') AND call_day IS NOT NULL)
SELECT f.CallNumber, f.call_day, f.Address, max(a.call_day) AS alarm_day, CAST(f.call_day - max(a.call_day) AS INT) AS days_between
FROM fires f LEFT JOIN calls a ON a.CallType = 'Alarms' AND a.Address = f.Address AND a.call_day < f.call_day
GROUP BY f.CallNumber, f.call_day, f.Address
"""

CALLS_MAP_ARCHIVE_JOB_SQL = _PLACED + """
SELECT CallNumber, RowID, CallType, call_day, lat, lon, Delay FROM placed
WHERE call_day BETWEEN '2018-06-01' AND '2018-08-31' AND lat BETWEEN 37.72 AND 37.76 AND lon BETWEEN -122.5 AND -122.45
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "nearest_earlier_fire": nearest_earlier_fire,
    "fire_series_job": fire_series_job,
    "fire_prior_alarm": fire_prior_alarm,
    "calls_map_archive_job": calls_map_archive_job,
}
