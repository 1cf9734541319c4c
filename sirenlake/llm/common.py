"""Steps the corpus operators share: stored intermediates and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.session import new_output_path

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession):
    """Drop the shuffle files of each execution inside the block as soon as it ends."""
    before = spark.conf.get(_RELEASE, "false")
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the running step, and
    the shuffle files behind the stored rows are released.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    with releasing_shuffles(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.Table]:
    """Join Arrow batches into tables of up to ``max_bytes`` of ``column``, cutting larger batches.

    A single row above the limit forms a table of its own.
    """
    held, size = [], 0
    for batch in batches:
        start, used = 0, 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        for row, length in enumerate(lengths):
            if size + used + length > max_bytes and (held or row > start):
                if row > start:
                    held.append(batch.slice(start, row - start))
                yield pa.Table.from_batches(held)
                held, size, start, used = [], 0, row, 0
            used += int(length)
        if batch.num_rows > start:
            held.append(batch.slice(start))
            size += used
    if held:
        yield pa.Table.from_batches(held)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and where each row starts (one more than rows)."""
    array = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    array = array.cast(pa.binary()).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer ``column`` so that no value spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy(zero_copy_only=False)
        if not len(values):
            continue
        last = int(np.searchsorted(values, values[-1]))
        if held and (last > 0 or held[-1].column(column)[-1].as_py() != values[0]):
            if last == 0:
                yield pa.Table.from_batches(held)
                held = [batch]
                continue
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last > 0:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def identity_of() -> tuple[Column, Column]:
    """A document's place in the order of ``doc_id`` (null ids last), and the hash of its ``text``."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc`` and ``text_hash``, which tell its rows apart, and its text never null.

    ``doc`` is the order of documents: ``doc_id``, null ids last.  Rows that
    repeat an id and its text are one document.
    """
    doc, text_hash = identity_of()
    return docs.withColumns({"text": F.coalesce(F.col("text"), F.lit("")), "doc": doc, "text_hash": text_hash})


def with_own_columns(docs: DataFrame, operate: Callable[[DataFrame], DataFrame], added: Sequence[str] = ()) -> DataFrame:
    """``operate`` on ``doc_id`` and ``text`` of ``docs``, whatever its other columns are called.

    Returns the columns of ``docs`` unchanged but for ``text``, which is as
    ``operate`` left it, and behind them those that it ``added``; these replace
    columns of the same name.
    """
    others = [c for c in docs.columns if c != "text"]
    done = operate(docs.select("doc_id", "text", F.struct(*others).alias("__own")))
    kept = [F.col(c) if c == "text" else F.col("__own")[c].alias(c) for c in docs.columns if c not in added]
    return done.select(*kept, *added)
