"""Blog posts stored one JSON object per line.

Each line is parsed into Spark's VARIANT type and every field is checked
against its declared JSON type: a key that is missing, or holds a value of
another JSON type (``"Hits": "1,234"``), gives NULL for that field only.
Keys match case-sensitively and ``\\u`` escapes are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.schema import POSTS_SCHEMA
from sirenlake.sources.text import is_blank

# JSON kind expected for each field of the post schema, as schema_of_variant
# names it: integers are BIGINT, text is STRING.
_KINDS = {
    "Id": ("BIGINT", "bigint"),
    "First": ("STRING", "string"),
    "Last": ("STRING", "string"),
    "Url": ("STRING", "string"),
    "Published": ("STRING", "string"),
    "Hits": ("BIGINT", "bigint"),
}


def _field(v: Column, key: str, kind: str, target: str) -> Column:
    sub = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(sub) == kind, F.try_variant_get(sub, "$", target))


def _string_list(v: Column, key: str) -> Column:
    sub = F.try_variant_get(v, f"$.{key}", "variant")
    kind = F.schema_of_variant(sub)
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(sub, "$", "array<string>"))


def _string_entries(v: Column, key: str) -> Column:
    """The string entries of a list, whatever else the list holds."""
    sub = F.try_variant_get(v, f"$.{key}", "variant")
    items = F.try_variant_get(sub, "$", "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(strings, lambda x: F.try_variant_get(x, "$", "string"))


def parse_post(line: Column) -> Column:
    """Struct of the post fields for one JSON line.

    ``_is_object`` tells whether the line is one complete JSON object, and
    ``_campaign_entries`` holds the string entries of the Campaigns list even
    when the list also holds values of other types.
    """
    v = F.try_parse_json(line)
    # The parser stops after the first value; text behind it breaks the line as a list or as a field.
    alone = [F.try_parse_json(F.concat(F.lit(a), line, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & alone[0] & alone[1], F.lit(False))
    fields = [_field(v, k, kind, tgt).alias(k) for k, (kind, tgt) in _KINDS.items()]
    fields.append(_string_list(v, "Campaigns").alias("Campaigns"))
    fields.append(_string_entries(v, "Campaigns").alias("_campaign_entries"))
    return F.struct(*fields, is_object.alias("_is_object"))


def parse_post_lines(
    lines: DataFrame, file_col: str = "source_file", line_no_col: str = "line_no", line_col: str = "line"
) -> DataFrame:
    """Non-empty lines with their parsed struct ``p``."""
    return lines.where(~is_blank(line_col)).select(
        file_col, line_no_col, line_col, parse_post(F.col(line_col)).alias("p")
    )


def _posts(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        *[
            F.when(F.col("p._is_object"), F.col(f"p.{f.name}")).cast(f.dataType).alias(f.name)
            for f in POSTS_SCHEMA.fields
        ]
    )


def split_post_lines(
    lines: DataFrame, file_col: str = "source_file", line_no_col: str = "line_no", line_col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Return ``(posts, quarantine)``: objects become rows, other non-empty lines are set aside."""
    parsed = parse_post_lines(lines, file_col, line_no_col, line_col)
    posts = _posts(parsed.where(F.col("p._is_object")))
    quarantine = parsed.where(~F.col("p._is_object")).select(
        F.col(file_col).alias("source_file"), F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line")
    )
    return posts, quarantine


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files read with the post schema.

    Every non-empty line gives one row; a line that is not a complete JSON
    object gives a row of NULLs, as Spark's permissive JSON reader does.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    parsed = lines.where(~is_blank("value")).select(parse_post(F.col("value")).alias("p"))
    return _posts(parsed)
