"""Prepare a document table for training: filter, deduplicate, and pack into sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm import exact_dedup, jaccard_join, language_id, packing, repeated_strings
from sirenlake.llm.common import store
from sirenlake.session import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    return language_id.drop_unidentified(docs)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.drop_similar_documents(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier document holds, and documents that nothing is left of."""
    cut = repeated_strings.drop_repeated_strings(docs)
    return cut.where("text <> ''").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_sequences(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact deduplication", keep_one_of_each_text),
    ("near-duplicate removal", keep_one_of_similar_documents),
    ("repeated-string removal", cut_repeated_strings),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
