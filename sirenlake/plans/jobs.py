"""End-to-end jobs: read the calls feed, archive it, answer the questions.

Each job reads the CSV feed once, writes the Parquet archive, and answers
the questions from the archive: all counting questions share one scan and
one grouped count (``counted_answers``); the slowest response and the
correlation matrix each read only the columns they need.  Answers are one
table:

    question string, answer string, n bigint, value double

with one row per (question, answer); ``n`` holds counts and ``value``
measures (a delay, a correlation).  Ties go to the smallest answer, NULL
first.  The three jobs differ in how they read and which definitions they
use: every call counted with inferred types; fire calls matched by the year
in the date text; or calendar columns derived once up front.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.dates import call_date, call_in_year, with_calendar
from sirenlake.functions.predicates import FIRE_PATTERN, city_in, is_fire, text_contains
from sirenlake.operators.correlation import corr_matrix
from sirenlake.operators.ranking import top_rows
from sirenlake.plans.archives import enrich_dates
from sirenlake.plans.questions import SF_ALIASES, correlation
from sirenlake.sources.calls import read_calls_csv, read_calls_csv_inferred
from sirenlake.sources.parquet import write_new, write_overwrite

YEAR = 2018


def _answers(question: str, df: DataFrame, answer: Column | str,
             n: Column | str | None = None, value: Column | str | None = None) -> DataFrame:
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    return df.select(
        F.lit(question).alias("question"),
        col(answer).cast("string").alias("answer"),
        (col(n) if n is not None else F.lit(None)).cast("bigint").alias("n"),
        (col(value) if value is not None else F.lit(None)).cast("double").alias("value"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _corr_answers(calls: DataFrame) -> DataFrame:
    m = corr_matrix(calls)
    return _answers("corr", m, F.concat_ws(",", "col_a", "col_b"), value="corr")


def _slowest_answer(calls: DataFrame, keep: Column) -> DataFrame:
    slow = top_rows(
        calls.where(keep).select("Neighborhood", "Delay"),
        [F.desc_nulls_last("Delay"), F.asc_nulls_first("Neighborhood")],
    )
    return _answers("slowest", slow, "Neighborhood", value="Delay")


# How a question reports its counted answers: every distinct answer without
# a count, every answer with its count, or only the most frequent answer.
DISTINCT, ALL, TOP = "distinct", "all", "top"


def counted_answers(calls: DataFrame, questions: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Answer many counting questions over one scan.

    ``questions`` holds ``(name, mode, condition, key)``.  Every row emits one
    entry per question whose condition it meets, so a single grouped count
    covers all questions (partial counts are combined before the shuffle).
    A ``TOP`` question keeps its most frequent key, ties to the smaller key
    with NULL first: the best entry per question is found by an aggregate,
    one row per question, and matched back by a broadcast of that bound.
    """
    entries = []
    for name, _, cond, key in questions:
        numeric = key.cast("bigint") if _is_numeric(calls, key) else F.lit(None).cast("bigint")
        entries.append(F.when(cond, F.struct(
            F.lit(name).alias("question"), key.cast("string").alias("answer"), numeric.alias("k"))))
    hits = calls.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    counts = hits.groupBy("question", "answer", "k").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("question").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "k", "answer")).alias("best"))
    tops = [name for name, mode, _, _ in questions if mode == TOP]
    counts_only = [name for name, mode, _, _ in questions if mode == ALL]
    joined = counts.join(F.broadcast(best), "question")
    is_best = F.col("k").eqNullSafe(F.col("best.k")) & F.col("answer").eqNullSafe(F.col("best.answer"))
    kept = joined.where(~F.col("question").isin(tops) | is_best)
    keep_n = F.col("question").isin(tops + counts_only)
    return kept.select(
        "question", "answer",
        F.when(keep_n, F.col("n")).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("value"),
    )


def _is_numeric(calls: DataFrame, key: Column) -> bool:
    dtype = calls.select(key.alias("_k")).schema["_k"].dataType
    return dtype.typeName() in ("integer", "long", "short", "byte")


def inferred_questions(calls: DataFrame, year: int = YEAR) -> DataFrame:
    """Questions with every call counted, on date-enriched calls."""
    d = call_date(calls)
    in_year = call_in_year(calls, year)
    counted = counted_answers(calls, [
        ("types", DISTINCT, in_year, F.col("CallType")),
        ("month", TOP, in_year, F.month(d)),
        ("neighborhood", TOP, in_year & city_in("SAN FRANCISCO"), F.col("Neighborhood")),
        ("week", TOP, in_year, F.weekofyear(d)),
    ])
    corr = _answers("corr", correlation(calls, "NumAlarms", "Delay"), F.lit("NumAlarms,Delay"), value="corr")
    return _union([counted, corr])


def declared_questions(calls: DataFrame, year: int = YEAR) -> DataFrame:
    """Fire questions with the year matched in the date text for types and month."""
    d = call_date(calls)
    in_year = call_in_year(calls, year)
    in_text = text_contains("CallDate", str(year))
    fire = is_fire(FIRE_PATTERN)
    counted = counted_answers(calls, [
        ("cities", DISTINCT, F.lit(True), F.col("City")),
        ("types", DISTINCT, in_text, F.col("CallType")),
        ("month", TOP, in_text & fire, F.month(d)),
        ("neighborhood", TOP, in_year & fire & city_in(SF_ALIASES), F.col("Neighborhood")),
        ("week", TOP, in_year & fire, F.weekofyear(d)),
    ])
    slowest = _slowest_answer(calls, in_year & city_in("San Francisco"))
    return _union([counted, slowest, _corr_answers(calls)])


def enriched_questions(calls: DataFrame, year: int = YEAR) -> DataFrame:
    """Fire questions over calendar columns derived once, plus frequencies and correlations."""
    cal = with_calendar(calls, "CallDate", parsed="CallDay")
    in_year = F.col("Year") == year
    fire = is_fire(FIRE_PATTERN)
    counted = counted_answers(cal, [
        ("types", DISTINCT, in_year, F.col("CallType")),
        ("month", TOP, in_year & fire, F.col("Month")),
        ("neighborhood", TOP, in_year & fire & city_in("San Francisco"), F.col("Neighborhood")),
        ("week", TOP, in_year & fire, F.col("Week")),
        ("frequency", ALL, F.col("CallType").isNotNull(), F.col("CallType")),
    ])
    slowest = _slowest_answer(cal, in_year & city_in("San Francisco"))
    return _union([counted, slowest, _corr_answers(calls)])


def run_inferred_job(spark: SparkSession, csv_path: str, archive_path: str, year: int = YEAR) -> DataFrame:
    """Read the feed inferring types, archive date-enriched calls at a new path, answer from it."""
    calls = read_calls_csv_inferred(spark, csv_path)
    archived = write_new(enrich_dates(calls), archive_path)
    return inferred_questions(archived, year)


def run_declared_job(spark: SparkSession, csv_path: str, archive_path: str, year: int = YEAR) -> DataFrame:
    """Read the feed with the declared schema, overwrite the raw archive, answer from it."""
    archived = write_overwrite(read_calls_csv(spark, csv_path), archive_path)
    return declared_questions(archived, year)


def run_enriched_job(spark: SparkSession, csv_path: str, archive_path: str, year: int = YEAR) -> DataFrame:
    """Read the feed with the declared schema, overwrite the raw archive, derive calendar columns once."""
    archived = write_overwrite(read_calls_csv(spark, csv_path), archive_path)
    return enriched_questions(archived, year)
