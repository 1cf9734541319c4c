"""SQL fragments shared by the DuckDB reference queries.

``CALL_DAYS`` parses CallDate the way the library does: exactly two-digit
month, two-digit day and four-digit year, NULL for anything else.
"""

CALL_DAYS = """
WITH calls AS (
  SELECT *,
    CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS call_day
  FROM fire_calls
)
"""
