"""Exact deduplication against a persistent digest index.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  A new
batch is grouped by digest, sort-merge anti-joined with the index, and the
digests that are new are appended.  The index is never shuffled: its rows for a
batch are picked bucket by bucket, and only these are joined with the documents.
Everything runs on DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.common import releasing_shuffles, store
from sirenlake.session import new_output_path, read_table

_COLUMNS = "digest binary, keep_id bigint, group_size bigint, keep_rows bigint, batch string"


class DigestIndex:
    """A bucketed, sorted table of the texts seen so far, stored at ``path``.

    Opening an existing ``path`` again continues that index; ``buckets`` must
    then be the number it was made with.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.path = path or new_output_path(spark, "digest-index")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} ({_COLUMNS}) USING parquet LOCATION '{self.path}' "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
        )

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[str, DataFrame]:
        """Index the texts of ``docs`` that are new.

        Returns the name of this batch and the index rows of all its texts,
        new or not; ``batch`` says which batch brought a text.
        """
        batch = uuid.uuid4().hex
        per_id = _digests(docs, id_col, text_col).groupBy("digest", "id").agg(F.count("*").alias("n"))
        groups = store(per_id.groupBy("digest").agg(
            F.max(F.struct("id", "n")).alias("last"), F.sum("n").alias("group_size")
        ), "batch-digests")
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti").select(
            "digest", F.col("last.id").alias("keep_id"), "group_size",
            F.col("last.n").alias("keep_rows"), F.lit(batch).alias("batch"),
        )
        with releasing_shuffles(self.spark):
            (fresh.repartition(self.buckets, "digest").write.mode("append").format("parquet")
             .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path)
             .saveAsTable(self.table))
        # Stored apart from the buckets, so that joins with documents may split skewed digests.
        return batch, store(self.rows().hint("merge").join(groups.select("digest"), "digest", "left_semi"), "batch-index-rows")

    def rows(self) -> DataFrame:
        """All indexed digests, by bucket."""
        return self.spark.table(self.table)


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")
    )


def exact_duplicates(docs: DataFrame, index: DigestIndex | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row of ``docs`` which row of its text stays.

    Texts are equal when their bytes are; a null text counts as empty.  Within
    a batch the row with the largest id stays (null ids rank lowest), and of
    rows that repeat this id exactly one.  Texts the index already held stay
    with their earlier row.  Returns ``id_col, keep_id, group_size, kept,
    text_sha256``; ``group_size`` counts the rows in the batch that brought the
    text.  An empty table gives an empty result.
    """
    index = index or DigestIndex(docs.sparkSession)
    batch, known = index.add(docs, id_col, text_col)
    joined = _digests(docs, id_col, text_col).join(known, "digest")
    last = (F.col("batch") == batch) & F.col("id").eqNullSafe(F.col("keep_id"))
    # Rows that repeat the largest id are alike: the index counts them, and one is marked as kept.
    repeated = known.where((F.col("batch") == batch) & (F.col("keep_rows") > 1))
    repeated = repeated.withColumns({
        "id": F.col("keep_id"), "copy": F.explode(F.sequence(F.lit(1), F.col("keep_rows"))),
    }).withColumn("kept", F.col("copy") == 1)
    marked = joined.withColumn("kept", last).where(~(last & (F.col("keep_rows") > 1)))
    columns = ["id", "keep_id", "group_size", "kept", "digest"]
    return marked.select(columns).unionByName(repeated.select(columns)).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    index = index or DigestIndex(docs.sparkSession)
    batch, known = index.add(docs, id_col, text_col)
    keys = known.where(F.col("batch") == batch).select(
        F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep"), F.col("keep_rows").alias("__rows")
    )
    digest = F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256))
    same = (digest == keys["__digest"]) & docs[id_col].cast("long").eqNullSafe(keys["__keep"])
    kept = docs.join(keys, same)
    alone = kept.where("__rows = 1")
    repeated = kept.where("__rows > 1").dropDuplicates(["__digest"])
    return alone.unionByName(repeated).select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: the row that stays, the group's size and the text's digest."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
