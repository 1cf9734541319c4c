"""Calls over time: subtotals by year, work spells of units, level shifts, addresses, and corrections."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, parse_12h_timestamp
from sirenlake.functions.predicates import is_fire
from sirenlake.plans.sql import CALL_DAYS
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.parquet import write_new, write_overwrite

REST_HOURS = 8
# What a new level of calls costs in the search for lasting shifts, on the scale of twice the log likelihood.
SHIFT_COST = 12.0
# Registers of a day's address sketch, as a power of two: a standard error of about 1.2 %.
SKETCH_BITS = 13


def subtotals(calls: DataFrame) -> DataFrame:
    """Calls and mean delay by year, battalion and call type, each also totalled over.

    ``all_years``, ``all_battalions`` and ``all_types`` tell a total from a group
    of missing values.  Rows are added up per call first.  A call with a single year,
    battalion and type adds one to each total, so such calls are counted by group, and
    only the others are kept apart when the eight combinations are formed.
    """
    delay = F.when(~F.isnan("Delay"), F.col("Delay").cast("double"))
    by = ["Year", "Battalion", "CallType"]
    per_call = calls.withColumn("Year", F.year(call_date(calls))).groupBy(*by, "CallNumber").agg(
        F.count("*").alias("n"), F.sum(delay).alias("total"), F.count(delay).alias("timed"))
    shared = F.count("*").over(Window.partitionBy("CallNumber")) > 1
    groups = per_call.withColumn("shared", shared).groupBy(*by, F.when(F.col("shared"), F.col("CallNumber")).alias("shared_call")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("timed").alias("timed"),
        F.count(F.when(~F.col("shared"), F.col("CallNumber"))).alias("own_calls"))
    flags = [(F.grouping(c) == 1).alias(name) for c, name in zip(by, ("all_years", "all_battalions", "all_types"), strict=True)]
    return groups.cube(*by).agg(
        *flags, F.sum("n").alias("n_rows"), (F.sum("own_calls") + F.count_distinct("shared_call")).alias("n_calls"),
        F.try_divide(F.sum("total"), F.sum("timed")).alias("mean_delay")).where("n_rows > 0")


def work_spells(calls: DataFrame, path: str, rest_hours: int = REST_HOURS) -> DataFrame:
    """Stretches in which a unit never went more than ``rest_hours`` between finished calls.

    Spells are found month by month first, so that a unit with very many calls is
    shared by many tasks; what is then joined over the ends of months is one row
    per spell.  Finished calls are stored at ``path``.
    """
    done = calls.where("UnitID IS NOT NULL").select("UnitID", parse_12h_timestamp("AvailableDtTm").alias("at"), "CallNumber")
    done = done.where("at IS NOT NULL").distinct().withColumn("month", F.date_trunc("month", "at").cast("date"))

    def spells(rows: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        """Add ``spell``, the start of each row's spell within ``by``."""
        ordered = Window.partitionBy(by).orderBy(start)
        joins = F.col(start) <= F.lag(end).over(ordered) + F.make_dt_interval(hours=F.lit(rest_hours))
        begins = F.when(F.coalesce(joins, F.lit(False)), None).otherwise(F.col(start))
        return rows.withColumn("begins", begins).withColumn("spell", F.last("begins", ignorenulls=True).over(ordered)).drop("begins")

    times = done.select("UnitID", "month", "at").distinct()
    timed = write_new(done.join(spells(times, ["UnitID", "month"], "at", "at"), ["UnitID", "month", "at"]), path)
    parts = timed.groupBy("UnitID", F.col("spell").alias("part")).agg(F.max("at").alias("until"))
    joined = spells(parts, ["UnitID"], "part", "until").withColumnRenamed("spell", "spell_start")
    return timed.withColumnRenamed("spell", "part").join(joined, ["UnitID", "part"]).groupBy("UnitID", "spell_start").agg(
        F.max("at").alias("spell_end"), F.count_distinct("CallNumber").alias("n_calls"))


def level_runs(values: np.ndarray, cost: float = SHIFT_COST) -> list[tuple[int, int]]:
    """Split counts into runs of one level each: ``(first, length)`` of the runs with the least total cost.

    A run of ``L`` counts with the sum ``S`` costs ``2 S ln(L / S) + cost``.  Of
    equally good splits, the one whose first differing run starts earlier is taken.
    """
    n = len(values)
    sums = np.append(0, np.cumsum(values)).astype(np.float64)
    best, ends = np.zeros(n + 1), np.zeros(n, dtype=np.int64)
    for start in range(n - 1, -1, -1):
        total, length = sums[start + 1 :] - sums[start], np.arange(1, n - start + 1)
        ways = 2 * total * np.log(length / np.maximum(total, 1)) + cost + best[start + 1 :]
        # Sums that differ by rounding alone count as equal.
        chosen = int(np.flatnonzero(ways <= ways.min() + 1e-9 * max(1.0, abs(ways.min())))[0])
        best[start], ends[start] = ways[chosen], start + 1 + chosen
    runs, start = [], 0
    while start < n:
        runs.append((start, int(ends[start]) - start))
        start = int(ends[start])
    return runs


def level_shifts(calls: DataFrame, path: str) -> DataFrame:
    """Runs of weeks in which a Neighborhood's number of fire calls keeps its level.

    Weekly counts are stored at ``path``; a task then holds the weeks of one
    neighborhood at a time, whose number does not grow with the calls.
    """
    used = calls.where(is_fire() & F.col("CallNumber").isNotNull()).select(
        "Neighborhood", F.trunc(call_date(calls), "week").alias("week"), "CallNumber").where("week IS NOT NULL")
    weekly = write_new(used.groupBy("Neighborhood", "week").agg(F.count_distinct("CallNumber").alias("n")), path)
    first, last = weekly.agg(F.min("week"), F.max("week")).first()
    n_weeks = (last - first).days // 7 + 1 if first else 0

    def split(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(n_weeks, dtype=np.int64)
        values[frame["place"]] = frame["n"]
        runs = [(frame["Neighborhood"].iloc[0], start, length, int(values[start : start + length].sum())) for start, length in level_runs(values)]
        return pd.DataFrame(runs, columns=["Neighborhood", "start", "n_weeks", "n_calls"])

    runs = weekly.select("Neighborhood", (F.date_diff("week", F.lit(first).cast("date")) / 7).cast("int").alias("place"), "n").groupBy(
        "Neighborhood").applyInPandas(split, "Neighborhood string, start int, n_weeks int, n_calls long")
    return runs.select("Neighborhood", F.date_add(F.lit(first).cast("date"), F.col("start") * 7).alias("first_week"), "n_weeks", "n_calls",
                       (F.col("n_calls") / F.col("n_weeks")).alias("weekly_mean"))


def daily_address_sketches(calls: DataFrame) -> DataFrame:
    """One sketch of the addresses with fires per day (``CallDay, addresses``)."""
    used = calls.where(is_fire() & F.col("Address").isNotNull()).select(call_date(calls).alias("CallDay"), "Address")
    return used.where("CallDay IS NOT NULL").groupBy("CallDay").agg(F.hll_sketch_agg("Address", SKETCH_BITS).alias("addresses"))


def addresses_by_month(sketches: DataFrame, months: int = 12) -> DataFrame:
    """About how many addresses had fires in the ``months`` that end with each calendar month."""
    month = F.trunc("CallDay", "month")
    monthly = sketches.groupBy(month.alias("month")).agg(F.hll_union_agg("addresses").alias("addresses"))
    first, last = sketches.agg(F.min(month), F.max(month)).first()
    covered = monthly.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).groupBy(
        F.add_months("month", F.col("back")).alias("month")).agg(F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("n"))
    every = sketches.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return every.join(covered, "month", "left").select(F.last_day("month").alias("month_end"), F.coalesce("n", F.lit(0)).cast("long").alias("n_addresses"))


def record_history(arrivals: DataFrame) -> DataFrame:
    """Every version of each record: its number, what replaced it, and the columns it changed.

    Versions share a RowID and follow each other by ArrivalNo; a row without a
    RowID is a record of its own.  The records as known at arrival ``x`` are the
    versions up to ``x`` with ``replaced_by`` missing or greater than ``x``.
    """
    columns = [c for c in arrivals.columns if c != "ArrivalNo"]
    versions = Window.partitionBy("RowID", F.when(F.col("RowID").isNull(), F.col("ArrivalNo"))).orderBy("ArrivalNo")
    before = F.lag(F.struct(*columns)).over(versions)
    changes = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in columns]))
    return (
        arrivals.dropDuplicates(["ArrivalNo"])
        .withColumns({"version": F.row_number().over(versions), "replaced_by": F.lead("ArrivalNo").over(versions), "before": before})
        .withColumn("changed", F.when(F.col("version") > 1, changes)).drop("before")
    )


# ---------------------------------------------------------------- entries


def calls_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and mean delay by year, battalion and call type with every subtotal."""
    return subtotals(read_table(spark, tables_dir, "fire_calls"))


def unit_work_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which a unit had no eight hours between finished calls."""
    return work_spells(read_table(spark, tables_dir, "fire_calls"), new_output_path(spark, "finished-calls"))


def neighborhood_fire_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a neighborhood's level of fire calls shifts lastingly."""
    return level_shifts(read_table(spark, tables_dir, "fire_calls"), new_output_path(spark, "weekly-fires"))


def fire_address_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with fires in the twelve months up to each month, from stored daily sketches."""
    sketches = daily_address_sketches(read_table(spark, tables_dir, "fire_calls"))
    return addresses_by_month(write_overwrite(sketches, new_output_path(spark, "address-sketches")))


def call_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version of each dispatch record, with what it changed."""
    history = record_history(read_table(spark, tables_dir, "call_arrivals"))
    return write_overwrite(history, new_output_path(spark, "call-history")).select("ArrivalNo", "RowID", "version", "replaced_by", "changed")


# ------------------------------------------------- DuckDB reference queries

CALLS_SUBTOTALS_SQL = CALL_DAYS + """
SELECT year(call_day) AS Year, Battalion, CallType, grouping(year(call_day)) = 1, grouping(Battalion) = 1, grouping(CallType) = 1,
       count(*), count(DISTINCT CallNumber), avg(CAST(Delay AS DOUBLE)) FILTER (WHERE NOT isnan(Delay))
FROM calls GROUP BY CUBE (year(call_day), Battalion, CallType)
"""

UNIT_WORK_SPELLS_SQL = """
WITH done AS (
  SELECT UnitID, CallNumber, try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') AS done_at FROM fire_calls
  WHERE UnitID IS NOT NULL AND regexp_full_match(AvailableDtTm, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')),
gaps AS (
  SELECT *, coalesce(done_at > lag(done_at) OVER (PARTITION BY UnitID ORDER BY done_at) + INTERVAL 8 HOUR, true) AS begins
  FROM done WHERE done_at IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY UnitID ORDER BY done_at ROWS UNBOUNDED PRECEDING) AS spell FROM gaps)
SELECT UnitID, min(done_at), max(done_at), count(DISTINCT CallNumber) FROM numbered GROUP BY UnitID, spell
"""

# True counts, for the estimates to be compared with.
FIRE_ADDRESSES_BY_MONTH_SQL = CALL_DAYS + """
, used AS (SELECT Address, call_day FROM calls WHERE contains(CallType, 'Fire') AND call_day IS NOT NULL AND Address IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(call_day)), max(call_day), INTERVAL 1 MONTH)) AS DATE) AS m FROM used)
SELECT last_day(m) AS month_end, count(DISTINCT Address) AS n
FROM months LEFT JOIN used ON call_day > last_day(m - INTERVAL 12 MONTH) AND call_day <= last_day(m) GROUP BY m
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "calls_subtotals": calls_subtotals,
    "unit_work_spells": unit_work_spells,
    "neighborhood_fire_shifts": neighborhood_fire_shifts,
    "fire_address_ranges_job": fire_address_ranges_job,
    "call_history_job": call_history_job,
}
