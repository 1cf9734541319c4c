"""Each analysis agrees with the DuckDB query stated beside it, on the stored
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from sirenlake.plans import archives, breakdowns, histories, incidents, neighbours, patterns, primitives, questions, revenue
from sirenlake.streaming import calls as streaming_calls, corrections, late_corrections
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (questions.call_types_in_year, questions.CALL_TYPES_IN_YEAR_SQL),
    (questions.call_types_in_year_text, questions.CALL_TYPES_IN_YEAR_TEXT_SQL),
    (questions.busiest_month_all, questions.BUSIEST_MONTH_ALL_SQL),
    (questions.busiest_month_fire, questions.BUSIEST_MONTH_FIRE_SQL),
    (questions.busiest_month_fire_text, questions.BUSIEST_MONTH_FIRE_TEXT_SQL),
    (questions.top_neighborhood_all, questions.TOP_NEIGHBORHOOD_ALL_SQL),
    (questions.top_neighborhood_fire_aliases, questions.TOP_NEIGHBORHOOD_FIRE_ALIASES_SQL),
    (questions.top_neighborhood_fire, questions.TOP_NEIGHBORHOOD_FIRE_SQL),
    (questions.top_neighborhood_tiebreak, questions.TOP_NEIGHBORHOOD_ALL_SQL),
    (questions.slowest_response_2018, questions.SLOWEST_RESPONSE_SQL),
    (questions.busiest_week_all, questions.BUSIEST_WEEK_ALL_SQL),
    (questions.busiest_week_fire, questions.BUSIEST_WEEK_FIRE_SQL),
    (questions.distinct_cities, questions.DISTINCT_CITIES_SQL),
    (questions.call_type_frequency_all, questions.CALL_TYPE_FREQUENCY_SQL),
    (questions.alarms_delay_corr, questions.ALARMS_DELAY_CORR_SQL),
    (questions.numeric_corr_matrix, questions.NUMERIC_CORR_MATRIX_SQL),
    (questions.numeric_corr_matrix_drop_nulls, questions.NUMERIC_CORR_MATRIX_DROP_NULLS_SQL),
    (questions.flagship_fire_neighborhoods, questions.FLAGSHIP_FIRE_NEIGHBORHOODS_SQL),
    (primitives.select_columns, primitives.SELECT_COLUMNS_SQL),
    (primitives.select_numeric_columns, primitives.SELECT_NUMERIC_COLUMNS_SQL),
    (primitives.filter_sql_year, primitives.FILTER_SQL_YEAR_SQL),
    (primitives.filter_city_equals, primitives.FILTER_CITY_EQUALS_SQL),
    (primitives.filter_city_in, primitives.FILTER_CITY_IN_SQL),
    (primitives.filter_fire_like, primitives.FILTER_FIRE_LIKE_SQL),
    (primitives.filter_year_and_fire, primitives.FILTER_YEAR_AND_FIRE_SQL),
    (primitives.filter_call_type_not_null, primitives.FILTER_CALL_TYPE_NOT_NULL_SQL),
    (primitives.drop_duplicate_rows, primitives.DROP_DUPLICATE_ROWS_SQL),
    (primitives.neighborhoods_by_count_then_name, primitives.NEIGHBORHOODS_BY_COUNT_THEN_NAME_SQL),
    (primitives.top_rows_by_delay, primitives.TOP_ROWS_BY_DELAY_SQL),
    (primitives.derive_calendar_columns, primitives.DERIVE_CALENDAR_COLUMNS_SQL),
    (primitives.parse_date_fields, primitives.PARSE_DATE_FIELDS_SQL),
    (primitives.timestamp_to_date, primitives.TIMESTAMP_TO_DATE_SQL),
    (breakdowns.neighborhood_call_counts, breakdowns.NEIGHBORHOOD_CALL_COUNTS_SQL),
    (breakdowns.city_spelling_counts, breakdowns.CITY_SPELLING_COUNTS_SQL),
    (breakdowns.weekly_call_counts, breakdowns.WEEKLY_CALL_COUNTS_SQL),
    (breakdowns.call_type_year_counts, breakdowns.CALL_TYPE_YEAR_COUNTS_SQL),
    (breakdowns.monthly_fire_counts_by_year, breakdowns.MONTHLY_FIRE_COUNTS_BY_YEAR_SQL),
    (breakdowns.busiest_week_fire_by_year, breakdowns.BUSIEST_WEEK_FIRE_BY_YEAR_SQL),
    (breakdowns.neighborhood_fire_rank_by_year, breakdowns.NEIGHBORHOOD_FIRE_RANK_BY_YEAR_SQL),
    (breakdowns.top_call_types_per_neighborhood, breakdowns.TOP_CALL_TYPES_PER_NEIGHBORHOOD_SQL),
    (breakdowns.max_delay_by_neighborhood, breakdowns.MAX_DELAY_BY_NEIGHBORHOOD_SQL),
    (breakdowns.mean_delay_by_neighborhood, breakdowns.MEAN_DELAY_BY_NEIGHBORHOOD_SQL),
    (breakdowns.alarms_delay_corr_by_year, breakdowns.ALARMS_DELAY_CORR_BY_YEAR_SQL),
    (breakdowns.calls_quality_report, breakdowns.CALLS_QUALITY_REPORT_SQL),
    (breakdowns.duplicate_rowid_report, breakdowns.DUPLICATE_ROWID_REPORT_SQL),
    (breakdowns.units_per_call, breakdowns.UNITS_PER_CALL_SQL),
    (breakdowns.delay_percentiles_by_battalion, breakdowns.DELAY_PERCENTILES_BY_BATTALION_SQL),
    (breakdowns.monthly_calls_by_priority, breakdowns.MONTHLY_CALLS_BY_PRIORITY_SQL),
    (revenue.dense_rank_top_n, revenue.DENSE_RANK_TOP_N_SQL),
    (revenue.revenue_rank_job, revenue.REVENUE_RANK_JOB_SQL),
    (revenue.revenue_rank_summary, revenue.REVENUE_RANK_SUMMARY_SQL),
    (archives.parquet_scan, archives.PARQUET_SCAN_SQL),
    (archives.parquet_write_new, archives.PARQUET_WRITE_NEW_SQL),
    (archives.parquet_write_overwrite, archives.PARQUET_WRITE_OVERWRITE_SQL),
    (archives.parquet_roundtrip_enriched, archives.PARQUET_ROUNDTRIP_ENRICHED_SQL),
    (archives.parquet_roundtrip_raw, archives.PARQUET_ROUNDTRIP_RAW_SQL),
    (archives.calls_archive_by_year, archives.CALLS_ARCHIVE_BY_YEAR_SQL),
    (archives.feed_quality_by_file, archives.FEED_QUALITY_BY_FILE_SQL),
    (streaming_calls.stream_calls_archive, streaming_calls.STREAM_CALLS_ARCHIVE_SQL),
    (streaming_calls.stream_fire_month_counts, streaming_calls.STREAM_FIRE_MONTH_COUNTS_SQL),
    (streaming_calls.stream_call_type_frequency, streaming_calls.STREAM_CALL_TYPE_FREQUENCY_SQL),
    (streaming_calls.stream_distinct_rows, streaming_calls.STREAM_DISTINCT_ROWS_SQL),
    (archives.fire_calls_by_year_archive_scan, archives.FIRE_CALLS_BY_YEAR_ARCHIVE_SCAN_SQL),
    (patterns.weekly_fire_report_job, patterns.WEEKLY_FIRE_REPORT_JOB_SQL),
    (patterns.fire_hotspot_cells, patterns.FIRE_HOTSPOT_CELLS_SQL),
    (neighbours.fire_prior_alarm, neighbours.FIRE_PRIOR_ALARM_SQL),
    (neighbours.calls_map_archive_job, neighbours.CALLS_MAP_ARCHIVE_JOB_SQL),
    (histories.calls_subtotals, histories.CALLS_SUBTOTALS_SQL),
    (histories.unit_work_spells, histories.UNIT_WORK_SPELLS_SQL),
    (incidents.corrected_calls_latest_version, incidents.CORRECTED_CALLS_LATEST_VERSION_SQL),
    (incidents.incident_report_job, incidents.INCIDENT_REPORT_JOB_SQL),
    (corrections.current_calls_archive_job, corrections.CURRENT_CALLS_ARCHIVE_JOB_SQL),
    (late_corrections.stream_late_corrections, late_corrections.STREAM_LATE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, scale, fn, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(spark_rows(fn(spark, tables)), duck_rows(sql, tables))
