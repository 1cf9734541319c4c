"""Date handling for the dispatch feed.

The feed writes dates as ``MM/dd/yyyy`` text.  Parsing is strict: unpadded
(``3/5/2018``), ISO (``2018-03-05``), padded-with-space and impossible dates
(``02/31/2018``) give NULL rather than an error, whatever the session's ANSI
setting.  All parsing here is independent of the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALL_DATE_FORMAT = "MM/dd/yyyy"

# A 12-hour timestamp such as ``01/01/2014 08:22:28 AM``.
TIMESTAMP_12H_FORMAT = "MM/dd/yyyy hh:mm:ss a"
_TIMESTAMP_12H = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
# Month/day with one or two digits, four-digit year, as blog posts are dated.
_LOOSE_MDY = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = CALL_DATE_FORMAT) -> Column:
    """Parse text to a date with a Spark datetime pattern; NULL when it does not parse."""
    return F.try_to_date(_col(c), fmt)


def parse_timestamp(c, fmt: str = CALL_DATE_FORMAT) -> Column:
    """Parse text to a timestamp (session time zone) with a Spark pattern; NULL when it does not parse.

    With a date-only pattern the time is midnight; ``F.to_date`` of the
    result gives the date back.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_12h_timestamp(c) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` to ``timestamp_ntz``.

    12 AM is midnight and 12 PM is noon.  The text is first checked for the
    exact shape (hour 01-12, minute and second 00-59) and a real calendar
    date, and only then parsed, so the parse never raises under ANSI mode and
    any other form gives NULL.  ``timestamp_ntz`` keeps the wall-clock value:
    no time zone or daylight-saving gap can shift it.
    """
    c = _col(c)
    shaped = c.rlike(_TIMESTAMP_12H) & parse_date(F.substring(c, 1, 10)).isNotNull()
    return F.when(shaped, F.to_timestamp_ntz(c, F.lit(TIMESTAMP_12H_FORMAT)))


def parse_loose_mdy_date(c) -> Column:
    """Parse ``M/d/yyyy`` where month and day have one or two digits; NULL otherwise."""
    c = _col(c)

    def part(i):
        return F.regexp_extract(c, _LOOSE_MDY, i).cast("int")

    built = F.try_make_timestamp_ntz(part(3), part(1), part(2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(_LOOSE_MDY), built.cast("date"))


def call_date(df: DataFrame, column: str = "CallDate") -> Column:
    """The call date of ``df`` as a date column.

    Raw tables hold ``MM/dd/yyyy`` text and are parsed strictly; archived
    tables already store a date (or timestamp) and are used as they are, which
    lets a year filter reach the Parquet scan as a range.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(column))
    return parse_date(column)


def in_year(date_col: Column, year: int) -> Column:
    """``date_col`` falls in calendar ``year``, as a half-open date range.

    A range compares the stored value directly, so on a date column Spark can
    push it into the Parquet scan; ``year(d) = y`` could not be pushed.
    """
    start = datetime.date(year, 1, 1)
    end = datetime.date(year + 1, 1, 1)
    return (date_col >= F.lit(start)) & (date_col < F.lit(end))


def call_in_year(df: DataFrame, year: int, column: str = "CallDate") -> Column:
    """The call date of ``df`` falls in calendar ``year``.

    On raw text the condition starts with an exact, cheap test: a strict
    ``MM/dd/yyyy`` date of year Y ends in ``/Y``.  Rows of other years fail
    it before any date is parsed, and Spark hands it to the scan as a pushed
    string filter.  On a stored date it is a plain date range.
    """
    d = call_date(df, column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return F.col(column).endswith(f"/{year:04d}") & in_year(d, year)
    return in_year(d, year)


def with_calendar(
    df: DataFrame,
    column: str = "CallDate",
    parsed: str | None = None,
    week: bool = True,
) -> DataFrame:
    """Add Year, Month and (ISO) Week of the call date.

    ``parsed`` names a new column for the parsed date; with ``parsed=None`` the
    text column is replaced by the date in place, as the archived table keeps it.
    Week is the ISO-8601 week (Monday start; week 1 holds the first Thursday),
    so 31 December can be week 1 of its calendar year.
    """
    d = call_date(df, column)
    target = parsed or column
    out = df.withColumn(target, d)
    cols = {"Year": F.year(F.col(target)), "Month": F.month(F.col(target))}
    if week:
        cols["Week"] = F.weekofyear(F.col(target))
    return out.withColumns(cols)
