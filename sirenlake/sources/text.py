"""Text files as numbered lines.

Files of any size are read line by line in blocks, so several tasks share a
large one.  Quarantine reports need every line's number in its file: lines are
numbered within their block, and the sizes of the blocks before it, one row per
block, say where each block starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.session import ensure_checkpoint_dir

# Only a line feed ends a line; a carriage return before it is cut off later.
LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def number_lines(lines: DataFrame, name_col: str = "file_name") -> DataFrame:
    """``(file_name, line_no, line)`` of lines read with ``LINE_OPTIONS`` (``value`` plus ``_metadata``).

    A file in a folder ``file_name=x``, as a table of lines split by that column is
    stored, is named ``x``; any other has its own name.  The lines are
    checkpointed first: blocks are then counted and numbered from
    the same rows, even if executors are lost in between.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    block = ["_sl_file", "_sl_block"]
    read = lines.select(
        F.col("_metadata.file_path").alias("_sl_file"),
        F.col("_metadata.file_block_start").alias("_sl_block"),
        # Consecutive within a block, since one task reads a block from start to end.
        F.monotonically_increasing_id().alias("_sl_id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).checkpoint()
    sizes = read.groupBy(*block).agg(F.min("_sl_id").alias("_sl_first"), F.count(F.lit(1)).alias("_sl_n"))
    before = Window.partitionBy("_sl_file").orderBy("_sl_block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_sl_n").over(before), F.lit(0)) - F.col("_sl_first") + 1
    return read.join(sizes.select(*block, shift.alias("_sl_shift")), block).select(
        F.coalesce(
            F.nullif(F.regexp_extract("_sl_file", f"/{name_col}=([^/]+)/[^/]+$", 1), F.lit("")),
            F.element_at(F.split("_sl_file", "/"), -1)).alias(name_col),
        (F.col("_sl_id") + F.col("_sl_shift")).alias("line_no"),
        "line",
    )


def read_text_lines(spark: SparkSession, path: str, name_col: str = "file_name") -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path``."""
    return number_lines(spark.read.options(**LINE_OPTIONS).text(path).select("value", "_metadata"), name_col)


def is_blank(column: str = "line"):
    """The line is empty or holds only whitespace."""
    return F.col(column).rlike(r"^\s*$")
