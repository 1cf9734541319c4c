"""Physical plans have the shape the scale notes promise."""

import os

import pytest

from sirenlake.functions.dates import with_calendar
from sirenlake.operators.ranking import top_n_pairs
from sirenlake.plans import breakdowns, primitives, questions, revenue
from sirenlake.plans.questions import busiest_month
from sirenlake.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The adaptive plan after running, without its initial-plan section."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    # Cached tables from other tests would replace the scans under test.
    spark.catalog.clearCache()
    return os.path.join(data_root, "sf0.01")


LAZY_QUERIES = [
    questions.busiest_month_fire, questions.top_neighborhood_fire_aliases, questions.slowest_response_2018,
    questions.busiest_week_fire, questions.call_type_frequency_all, questions.numeric_corr_matrix,
    questions.numeric_corr_matrix_drop_nulls, primitives.calls_sorted_by_delay, primitives.parse_date_fields,
    primitives.top_rows_by_delay, breakdowns.monthly_fire_counts_by_year, breakdowns.calls_quality_report,
    breakdowns.delay_least_squares_fit, revenue.dense_rank_top_n,
]


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=[f.__name__ for f in LAZY_QUERIES])
def test_no_python_evaluation(spark, tables, fn):
    text = final_plan(fn(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_correlation_matrix_is_one_scan(spark, tables):
    text = final_plan(questions.numeric_corr_matrix(spark, tables))
    assert text.count("Scan parquet") == 1


def test_top_k_is_take_ordered(spark, tables):
    text = plan(questions.flagship_fire_neighborhoods(spark, tables))
    assert "TakeOrderedAndProject" in text


def test_top_n_ranks_limit_before_shuffle(spark, tables):
    products = read_table(spark, tables, "product_revenue")
    text = final_plan(top_n_pairs(products, "category", "revenue", 2))
    lines = text.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    final = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line]
    exchange = [i for i, line in enumerate(lines) if "hashpartitioning(category" in line]
    # Printed top-down: the final limit sits above the shuffle, the partial one below it.
    assert partial and final and exchange and final[0] < exchange[0] < partial[0]


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(questions.busiest_month_fire(spark, tables))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "CallDate" in schema and "CallType" in schema and "Delay" not in schema


def test_year_filter_reaches_scan_on_stored_dates(spark, tables, scratch):
    path = os.path.join(scratch, "dated-calls")
    with_calendar(read_table(spark, tables, "fire_calls"), parsed=None, week=False).write.mode(
        "overwrite").parquet(path)
    text = plan(busiest_month(spark.read.parquet(path), 2018))
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(CallDate" in pushed and "LessThan(CallDate" in pushed


def test_year_guard_reaches_scan_on_text_dates(spark, tables):
    text = plan(questions.busiest_week_all(spark, tables))
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    assert "StringEndsWith(CallDate,/2018)" in pushed


def test_job_counting_questions_share_one_scan(spark, tables):
    from sirenlake.plans import jobs

    calls = read_table(spark, tables, "fire_calls")
    # One scan for every counting question, one for the slowest response,
    # one for the correlation matrix.
    assert final_plan(jobs.declared_questions(calls)).count("FileScan") == 3
    assert final_plan(jobs.inferred_questions(calls)).count("FileScan") == 2


def test_correlation_matrix_keeps_codegen_under_default_limit(spark, tables):
    from sirenlake.operators.correlation import corr_matrix

    calls = read_table(spark, tables, "fire_calls")
    before = spark.conf.get("spark.sql.codegen.maxFields")
    try:
        spark.conf.set("spark.sql.codegen.maxFields", "100")
        text = final_plan(corr_matrix(calls, nulls="drop"))
    finally:
        spark.conf.set("spark.sql.codegen.maxFields", before)
    aggregates = [line for line in text.splitlines() if "HashAggregate" in line]
    assert aggregates and all("*(" in line for line in aggregates)
    assert text.count("FileScan") == 1
