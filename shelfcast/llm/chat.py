"""Chat transcripts for training from logs that hold a conversation's earlier states as well.

Loggers often store a conversation anew after each turn. A rolling hash of each conversation's
first turns tells which conversations are the beginning of a longer one; an anti-join drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hash(seed: int) -> Column:
    """A hash of a turn and its place, telling null from empty."""
    return F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are the beginning of a longer one, and all but one of equal ones.

    ``turns`` has conv_id, turn, role and text. Repeated rows count once; turns with one number
    follow each other by role and text, nulls first; rows without conv_id are ignored. Of equal
    conversations the smallest conv_id stays. Returns the turns left, numbered from 1 in place.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("place", F.row_number().over(order))
    begun = placed.select(
        "conv_id",
        "place",
        F.bit_xor(_turn_hash(1)).over(so_far).alias("first_hash"),
        F.bit_xor(_turn_hash(2)).over(so_far).alias("second_hash"),
        F.lead("place").over(order).isNull().alias("whole"),
    )
    state = ["place", "first_hash", "second_hash"]
    whole = begun.where("whole").groupBy(*state).agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(begun.where("not whole").select(*state).distinct(), state, "left_anti")
    return placed.join(kept.select("conv_id"), "conv_id", "left_semi")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """Each maximal conversation as one training text: conv_id, n_turns and text.

    A turn is written as its role and text between turn markers; a null role is "unknown" and a
    null text is empty. An empty table gives an empty result.
    """
    turn = F.concat(F.lit("<|turn|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    ordered = F.array_sort(F.collect_list(F.struct("place", turn.alias("turn"))))
    return maximal_conversations(turns).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_join(F.transform(ordered, lambda t: t["turn"]), "").alias("text")
    )
