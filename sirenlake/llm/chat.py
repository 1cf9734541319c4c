"""Chat formatting: collapse logged snapshots of a conversation, then render what is left.

Chat services log a conversation again after every turn, so most logged rows
are prefixes of a longer log.  A rolling hash of the turns so far names each
prefix; anti-joins drop every conversation whose whole hash is a proper prefix
of another one.  Everything runs on DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm.common import store
from sirenlake.session import read_table


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 and add ``h1, h2``: a hash of all turns up to each.

    Turns are ordered by turn number (null first), then role and text, so
    repeated turn numbers have one order.  A row that repeats another one's
    conversation, turn number, role and text is the same turn stored again and
    is dropped.  The rolling hash is the XOR of
    position-tagged turn hashes (2 x 64 bits), which a running window keeps.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.row_number().over(ordered)
    row = F.struct("turn", "role", "text")
    tagged = [F.col("position"), F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return (
        turns.select("conv_id", "turn", "role", "text")
        .withColumn("again", F.lag(row).over(ordered).eqNullSafe(row)).where("NOT again").drop("again")
        .withColumn("position", position.cast("long"))
        .withColumns({"t1": F.xxhash64(F.lit(1), *tagged), "t2": F.xxhash64(F.lit(2), *tagged)})
        .withColumns({"h1": F.bit_xor("t1").over(so_far), "h2": F.bit_xor("t2").over(so_far)})
        .drop("t1", "t2")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that are no prefix of another one.

    Of identical conversations the one with the smallest ``conv_id`` stays.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    Returns ``conv_id, position, role, text``.
    """
    prefixes = store(turn_prefixes(turns.where("conv_id IS NOT NULL")), "turn-prefixes")
    wholes = prefixes.groupBy("conv_id").agg(
        F.max("position").alias("n_turns"), F.max_by(F.struct("h1", "h2"), "position").alias("h")
    ).select("conv_id", "n_turns", "h.h1", "h.h2")
    proper = (
        prefixes.join(wholes.select("conv_id", "n_turns"), "conv_id")
        .where("position < n_turns").groupBy("position", "h1", "h2").agg(F.count("*").alias("longer"))
        .select(F.col("position").alias("n_turns"), "h1", "h2")
    )
    key = ["n_turns", "h1", "h2"]
    kept = wholes.groupBy(key).agg(F.min("conv_id").alias("conv_id")).join(proper, key, "left_anti")
    return prefixes.join(kept.select("conv_id"), "conv_id", "left_semi").select(
        "conv_id", "position", "role", "text"
    )


def render_chats(turns: DataFrame, turn_start: str = "<|im_start|>", turn_end: str = "<|im_end|>") -> DataFrame:
    """Render each maximal conversation as one training text.

    A turn becomes ``<start>role\\ntext<end>\\n``; a null role renders as
    ``user`` and a null text as empty.  Marker strings inside a text lose their
    closing bar so that they cannot end a turn.  Returns ``conv_id, n_turns,
    chat``; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    for marker in (turn_start, turn_end):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("|>", ">")))
    turn = F.concat(F.lit(turn_start), F.coalesce("role", F.lit("user")), F.lit("\n"), text, F.lit(f"{turn_end}\n"))
    return (
        maximal_conversations(turns).groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("position", turn.alias("turn")))).alias("turns"))
        .select("conv_id", "n_turns", F.array_join("turns.turn", "").alias("chat"))
    )


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal logged conversation as one chat-formatted text."""
    return render_chats(read_table(spark, tables_dir, "conversations"))
