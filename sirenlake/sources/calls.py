"""The calls feed: headed CSV files in the declared 28-column layout.

Two ways in:

* ``read_calls_csv`` / ``read_calls_csv_inferred`` are Spark's CSV reader, as a
  data team would point it at a folder of feed files.
* ``split_call_records`` validates raw lines (``file_name, line_no, line``):
  records of exactly 28 fields become typed rows bound by position, all
  others go to a quarantine table with their file and line number.  Field
  values are converted by the same CSV parser as the reader, so both ways
  agree on every good record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.schema import CALL_COLUMNS, CALLS_SCHEMA
from sirenlake.sources.text import is_blank

# Fields holding a comma or a quote are double-quoted, with quotes doubled.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}

# A double-quoted field, with "" standing for one quote inside it.  Only a quote
# at the start of a field opens one.  Possessive quantifiers keep the Java regex
# from recursing on long quoted notes.
_QUOTED_FIELD = r'(^|\Q{sep}\E)"[^"]*+(?:""[^"]*+)*+"'


def read_calls_csv(spark: SparkSession, path: str, schema=CALLS_SCHEMA, sep: str = ",") -> DataFrame:
    """Headed CSV files read with a declared schema, fields bound by position.

    The header line of each file is skipped, blank lines give no row, missing
    trailing fields are NULL, extra fields are ignored, and empty or invalid
    fields are NULL.  No inference pass is made.
    """
    opts = dict(CSV_OPTIONS, sep=sep)
    return (
        spark.read.options(**opts)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .schema(schema)
        .csv(path)
    )


def read_calls_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0
) -> DataFrame:
    """Headed CSV files with column types inferred from the data.

    Inference costs an extra pass over the sampled fraction of the input;
    ``sampling_ratio`` below 1 bounds it on very large feeds.
    """
    opts = dict(CSV_OPTIONS, sep=sep)
    return (
        spark.read.options(**opts)
        .option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def field_count(line: str = "line", sep: str = ","):
    """Number of fields in a CSV record: separators outside quoted fields, plus one.

    A record with a quoted field that is never closed has no countable fields: 0.
    """
    unquoted = F.regexp_replace(F.col(line), _QUOTED_FIELD.replace("{sep}", sep), "$1")
    bare = F.replace(unquoted, F.lit(sep), F.lit(""))
    never_closed = unquoted.startswith('"') | F.contains(unquoted, F.lit(f'{sep}"'))
    return F.when(never_closed, 0).otherwise(((F.length(unquoted) - F.length(bare)) / len(sep)).cast("int") + 1)


def split_call_records(
    lines: DataFrame,
    schema=CALLS_SCHEMA,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    header_lines: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Validate raw feed lines; return ``(rows, quarantine)``.

    Each file's first ``header_lines`` lines and blank lines are skipped.  A
    record with exactly as many fields as ``schema`` becomes one typed row
    (empty or invalid fields NULL, text kept exactly).  Other records, and those
    with a quote that is never closed, go to quarantine as ``file_name, line_no, line, n_fields``.
    """
    width = len(schema.fields)
    records = lines.where((F.col(line_no_col) > header_lines) & ~is_blank(line_col)).select(
        file_col, line_no_col, line_col, field_count(line_col).alias("n_fields")
    )
    good = records.where(F.col("n_fields") == width).select(
        F.from_csv(F.col(line_col), _ddl(schema), CSV_OPTIONS).alias("r")
    )
    rows = good.select(*[F.col("r")[c].alias(c) for c in schema.fieldNames()])
    quarantine = records.where(F.col("n_fields") != width).select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).alias("line_no"),
        F.col(line_col).alias("line"),
        "n_fields",
    )
    return rows, quarantine


__all__ = [
    "CALL_COLUMNS",
    "CSV_OPTIONS",
    "field_count",
    "read_calls_csv",
    "read_calls_csv_inferred",
    "split_call_records",
]
