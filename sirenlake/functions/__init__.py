"""Column expressions shared by the analyses: dates, predicates, statistics."""

from sirenlake.functions.dates import (
    CALL_DATE_FORMAT,
    call_date,
    call_in_year,
    in_year,
    parse_date,
    parse_loose_mdy_date,
    parse_12h_timestamp,
    parse_timestamp,
    with_calendar,
)
from sirenlake.functions.predicates import FIRE_PATTERN, city_in, is_fire, text_contains
from sirenlake.functions.stats import pearson

__all__ = [
    "CALL_DATE_FORMAT",
    "FIRE_PATTERN",
    "call_date",
    "call_in_year",
    "city_in",
    "in_year",
    "is_fire",
    "parse_12h_timestamp",
    "parse_date",
    "parse_loose_mdy_date",
    "parse_timestamp",
    "pearson",
    "text_contains",
    "with_calendar",
]
