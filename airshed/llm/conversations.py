"""Logged conversations: keep the longest snapshot of each and render it for chat training.

A chat log often holds a conversation again and again as it grows. Each turn gets a hash of all
turns up to it. A conversation whose last hash is an earlier hash of another one is a snapshot of
that other one and goes; of equal conversations the smallest id stays.

Rows without a conversation id are left out. A null turn number comes before all others, a null
role is ``user`` and a null text is empty. Repeated rows count once. Different rows with one turn
number all stay, in the order of role and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import checkpoint_root

#: Turn numbers of one block. Hashes run within a block and over blocks, so that no task needs all
#: turns of one very long conversation.
BLOCK = 256


def _turns(conversations: DataFrame) -> DataFrame:
    turn = F.coalesce("turn", F.lit(-1)).cast("long")
    return conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", turn.alias("turn"), F.floor(turn / BLOCK).alias("part"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def maximal(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no longer one begins with."""
    checkpoint_root(conversations.sparkSession)
    turns = (_turns(conversations).select("conv_id", "turn", "part", F.xxhash64("turn", "role", "text").alias("h"))
             .distinct().checkpoint())
    blocks = turns.groupBy("conv_id", "part").agg(F.bit_xor("h").alias("h"), F.count("h").alias("n"), F.max("turn").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "part", "last", F.coalesce(F.bit_xor("h").over(earlier), F.lit(0)).alias("h0"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
                           F.lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNotNull().alias("more"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    begins = (turns.select("conv_id", "part", "turn", F.bit_xor("h").over(so_far).alias("h"), F.count("h").over(so_far).alias("n"))
              .join(blocks, ["conv_id", "part"]).where(F.col("more") | (F.col("turn") < F.col("last")))
              .select(F.col("h").bitwiseXOR(F.col("h0")).alias("h"), (F.col("n") + F.col("n0")).alias("n")).distinct())
    whole = turns.groupBy("conv_id").agg(F.bit_xor("h").alias("h"), F.count("h").alias("n"))
    return (whole.groupBy("h", "n").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_copies"))
            .join(begins, ["h", "n"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies"))


def render(conversations: DataFrame, kept: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each kept conversation as one text, its turns between role marks.

    The blocks of a long conversation are rendered apart, then put together.
    """
    turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    marked = F.transform(turns, lambda t: F.concat(F.lit("<|im_start|>"), t.role, F.lit("\n"), t.text, F.lit("<|im_end|>\n")))
    blocks = (_turns(conversations).join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id", "part").agg(marked.alias("t"))
              .select("conv_id", F.size("t").alias("n"), F.struct("part", F.array_join("t", "").alias("text")).alias("block")))
    return blocks.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.array_join(F.sort_array(F.collect_list("block")).text, "").alias("text"))
