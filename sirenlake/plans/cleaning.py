"""Clean the calls once and store them as a typed table for later analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenlake.functions.dates import parse_date, parse_loose_mdy_date
from sirenlake.operators.joins import join_bounded
from sirenlake.operators.rows import drop_duplicate_rows
from sirenlake.schema import CALL_COLUMNS
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.parquet import write_overwrite

CITY = "San Francisco"
# Other ways to write the city, in lower case.
CITY_ALIASES = ("sf", "s.f.", "san francisco")


def clean_text(column: str) -> Column:
    """White space removed at both ends and single inside; empty text is NULL."""
    return F.nullif(F.trim(F.regexp_replace(column, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def clean_date(column: str) -> Column:
    """A date from month/day/year, with or without leading zeros, or from yyyy-MM-dd; NULL otherwise."""
    other_forms = parse_loose_mdy_date(F.regexp_replace(column, r"^(\d{4})-(\d{2})-(\d{2})\z", "$2/$3/$1"))
    return F.coalesce(parse_date(column), other_forms)


def one_spelling(calls: DataFrame, column: str) -> DataFrame:
    """Give values that differ only in case the spelling that most rows have, ties to the smallest."""
    spellings = calls.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_sl_spelling")).agg(F.count("*").alias("n"))
    ranked = spellings.groupBy(F.lower("_sl_spelling")).agg(
        F.min(F.struct(-F.col("n"), "_sl_spelling"))["_sl_spelling"].alias("_sl_chosen"),
        F.collect_list("_sl_spelling").alias("_sl_all"))
    renames = ranked.select("_sl_chosen", F.explode("_sl_all").alias("_sl_spelling")).where("_sl_spelling <> _sl_chosen")
    joined = join_bounded(calls, renames, F.col(column) == F.col("_sl_spelling"), "left")
    return joined.withColumn(column, F.coalesce("_sl_chosen", column)).select(calls.columns)


def clean_calls(calls: DataFrame) -> DataFrame:
    """Every distinct call after cleaning text, dates, city aliases and call-type spellings."""
    texts = [f.name for f in calls.schema.fields if isinstance(f.dataType, T.StringType)]
    cleaned = calls.withColumns({c: clean_text(c) for c in texts})
    cleaned = cleaned.withColumns({
        "CallDate": clean_date("CallDate"), "WatchDate": clean_date("WatchDate"),
        "City": F.when(F.lower("City").isin(*CITY_ALIASES), CITY).otherwise(F.col("City")),
    })
    return drop_duplicate_rows(one_spelling(cleaned, "CallType"))


def calls_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table cleaned and stored with typed dates."""
    calls = read_table(spark, tables_dir, "fire_calls").select(*CALL_COLUMNS)
    return write_overwrite(clean_calls(calls), new_output_path(spark, "calls-clean"))


# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {"calls_clean_job": calls_clean_job}
