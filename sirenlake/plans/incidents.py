"""Dispatch records as received, reduced to current versions and rolled up by incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date
from sirenlake.functions.predicates import is_fire
from sirenlake.operators.versions import latest_versions
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.parquet import write_overwrite


def incidents(records: DataFrame) -> DataFrame:
    """One row per incident of current dispatch records: its calls, units, first day and response.

    Records without an incident number are left out.  The neighborhood is the
    most frequent one, ties going to the smallest name.
    """
    delay = F.when(~F.isnan("Delay"), F.col("Delay"))
    return records.where(F.col("IncidentNumber").isNotNull()).groupBy("IncidentNumber").agg(
        F.count_distinct("CallNumber").alias("n_calls"),
        F.count_distinct("UnitID").alias("n_units"),
        F.min(call_date(records)).alias("CallDay"),
        F.bool_or(F.coalesce(is_fire(), F.lit(False))).alias("is_fire"),
        F.max("NumAlarms").alias("max_alarms"),
        F.min(delay).alias("first_delay"),
        F.expr("mode() WITHIN GROUP (ORDER BY Neighborhood)").alias("Neighborhood"),
    )


def corrected_calls_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dispatch record in its latest corrected version."""
    return latest_versions(read_table(spark, tables_dir, "call_arrivals"))


def incident_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored record per incident, from current dispatch records."""
    arrivals = read_table(spark, tables_dir, "call_arrivals").select(
        "ArrivalNo", "RowID", "IncidentNumber", "CallNumber", "UnitID", "CallDate", "CallType", "NumAlarms", "Delay",
        "Neighborhood")
    return write_overwrite(incidents(latest_versions(arrivals)), new_output_path(spark, "incidents"))


# ------------------------------------------------- DuckDB reference queries

CORRECTED_CALLS_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY RowID, CASE WHEN RowID IS NULL THEN ArrivalNo END ORDER BY ArrivalNo DESC) AS place
  FROM call_arrivals)
WHERE place = 1
"""

INCIDENT_REPORT_JOB_SQL = """
WITH records AS (
  SELECT *, CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS call_day
  FROM (SELECT *, row_number() OVER (
          PARTITION BY RowID, CASE WHEN RowID IS NULL THEN ArrivalNo END ORDER BY ArrivalNo DESC) AS place
        FROM call_arrivals)
  WHERE place = 1 AND IncidentNumber IS NOT NULL),
places AS (
  SELECT IncidentNumber, Neighborhood, row_number() OVER (
    PARTITION BY IncidentNumber ORDER BY count(*) DESC, Neighborhood) AS place
  FROM records WHERE Neighborhood IS NOT NULL GROUP BY IncidentNumber, Neighborhood)
SELECT r.*, p.Neighborhood FROM (
  SELECT IncidentNumber, count(DISTINCT CallNumber) AS n_calls, count(DISTINCT UnitID) AS n_units,
         min(call_day) AS CallDay, coalesce(bool_or(contains(CallType, 'Fire')), false) AS is_fire,
         max(NumAlarms) AS max_alarms, min(Delay) FILTER (WHERE NOT isnan(Delay)) AS first_delay
  FROM records GROUP BY IncidentNumber) r
LEFT JOIN places p ON p.IncidentNumber = r.IncidentNumber AND p.place = 1
"""

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "corrected_calls_latest_version": corrected_calls_latest_version,
    "incident_report_job": incident_report_job,
}
