"""Positions of rows in a sorted table, without putting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed

_ROW_BITS = 33  # monotonically_increasing_id: partition above, row within it below


def stored_in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """The rows sorted across all partitions and stored that way."""
    return checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order))


def numbered(stored: DataFrame, group: str) -> DataFrame:
    """Add place, each row's position in its group from 0, and size, the group's number of rows.

    ``stored`` is a checkpointed frame, ``group`` a column of it without nulls. A group may span
    many partitions: only its row counts in each of them are added up, so no group meets in a task.
    """
    at = F.monotonically_increasing_id()
    rows = stored.select("*", F.shiftright(at, _ROW_BITS).alias("part"), at.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("row"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("part", group).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.select("part", group, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(runs, ["part", group]).select(*stored.columns, (F.col("row") + F.col("shift")).alias("place"), "size")
