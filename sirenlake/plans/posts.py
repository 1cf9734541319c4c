"""Blog posts: ingest from JSON lines, campaign channels and posts per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.functions.dates import parse_loose_mdy_date
from sirenlake.session import new_output_path, read_table
from sirenlake.sources.parquet import write_new
from sirenlake.sources.posts import parse_post_lines, split_post_lines


def campaign_counts(parsed: DataFrame) -> DataFrame:
    """Entries per campaign channel (exact text) with the sum of their posts' integer Hits.

    ``parsed`` comes from ``parse_post_lines``.  Each string entry of a JSON
    object's Campaigns list counts once per occurrence.
    """
    entries = parsed.where(F.col("p._is_object")).select(
        F.explode("p._campaign_entries").alias("campaign"), F.col("p.Hits").alias("Hits")
    )
    entries = entries.where(F.col("campaign").isNotNull())
    return entries.groupBy("campaign").agg(F.count(F.lit(1)).alias("n"), F.sum("Hits").alias("total_hits"))


def posts_per_year(posts: DataFrame) -> DataFrame:
    """Posts per year of Published parsed as ``M/d/yyyy`` (one or two digits); NULL year a group."""
    dated = posts.where(F.col("Published").isNotNull()).select(
        F.year(parse_loose_mdy_date("Published")).alias("year")
    )
    return dated.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def ingest_posts(lines: DataFrame, posts_path: str, quarantine_path: str) -> DataFrame:
    """Store JSON-object lines as posts and every other non-empty line in quarantine.

    Both are written as new Parquet folders; the stored posts are returned.
    """
    posts, quarantine = split_post_lines(lines)
    write_new(quarantine, quarantine_path)
    return write_new(posts, posts_path)


# ---------------------------------------------------------------- entries



def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "post_json_lines")


def blog_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts parsed from the JSON-lines table and stored as Parquet; bad lines quarantined."""
    base = new_output_path(spark, "posts")
    return ingest_posts(_lines(spark, tables_dir), f"{base}/posts", f"{base}/quarantine")


def blog_campaign_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and total hits per campaign channel."""
    return campaign_counts(parse_post_lines(_lines(spark, tables_dir)))


def blog_posts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per publication year."""
    posts, _ = split_post_lines(_lines(spark, tables_dir))
    return posts_per_year(posts)

# The analyses of this module that take (spark, tables_dir), by name.
ENTRIES = {
    "blog_json_ingest": blog_json_ingest,
    "blog_campaign_counts": blog_campaign_counts,
    "blog_posts_per_year": blog_posts_per_year,
}
