"""Row-ordered window features over long per-key series without one task per key.

A plain ``Window.partitionBy(sku)`` puts every row of a SKU in one task; a
best seller with a large share of all sales rows would then run alone. Here a
series is cut into blocks of at most ``block_rows`` rows:

1. rows are numbered within (key, block column), e.g. a SKU-day;
2. per (key, block column) counts, a small table, give each day's offset;
3. position = offset + number within the day, a gap-free 1-based row index;
4. rows are grouped into blocks of ``block_rows`` positions, and the last
   ``halo`` rows of each block are copied into the next block;
5. the window runs per (key, block) ordered by position, so a frame that
   reaches back at most ``halo`` rows sees exactly the rows it would see over
   the whole series; the copies are dropped afterwards.

Every task is bounded by ``block_rows + halo`` rows (plus one key-day for the
numbering step), however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2_000_000


def add_positions(df: DataFrame, key: str, day_col: str, order: list[Column],
                  pos_col: str = "_pos") -> DataFrame:
    """Adds a 1-based position within ``key`` ordered by ``day_col`` then ``order``."""
    w_day = Window.partitionBy(key, day_col).orderBy(*order)
    numbered = df.withColumn("_rn_day", F.row_number().over(w_day))
    counts = df.groupBy(key, day_col).agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(key).orderBy(day_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(key, day_col,
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, [key, day_col])
            .withColumn(pos_col, (F.col("_off") + F.col("_rn_day")).cast("long"))
            .drop("_off", "_rn_day"))


def blocked_window(df: DataFrame, key: str, pos_col: str, halo: int,
                   build, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Runs ``build(window)`` -> {name: Column} over blocks of one key's series.

    ``build`` receives a window partitioned by (key, block) and ordered by
    position; frames must not reach more than ``halo`` rows back.
    """
    q = F.col(pos_col) - 1
    blk = F.floor(q / F.lit(block_rows)).cast("long")
    # A row is also needed by every later block starting at most ``halo`` rows after it.
    last_needing = F.floor((q + halo) / F.lit(block_rows)).cast("long")
    dealt = df.withColumn("_blk", F.explode(F.sequence(blk, last_needing))) \
        .withColumn("_halo", F.col("_blk") > blk)
    w = Window.partitionBy(key, "_blk").orderBy(pos_col)
    return dealt.withColumns(build(w)).where(~F.col("_halo")).drop("_blk", "_halo")
