"""Blocked row windows equal plain per-key windows, whatever the block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.sequence import add_positions, blocked_window


def _rows():
    rnd = random.Random(3)
    rows = []
    # A hot key with many rows per day, a sparse key, and a key with one row.
    for day in range(40):
        for k in range(rnd.randint(1, 9)):
            rows.append(("hot", day, k, float(rnd.randint(0, 20))))
        if day % 3 == 0:
            rows.append(("sparse", day, 0, float(rnd.randint(0, 5))))
    rows.append(("single", 5, 0, 1.0))
    return rows


@pytest.mark.parametrize("block_rows", [3, 7, 50, 10_000])
def test_blocked_window_equals_plain_window(spark, block_rows):
    df = spark.createDataFrame(_rows(), "key string, day int, tie int, v double")
    pos = add_positions(df, "key", "day", [F.col("tie")], "pos")
    plain_w = Window.partitionBy("key").orderBy("day", "tie")

    def build(w):
        return {"lag3": F.lag("v", 3).over(w), "m5": F.avg("v").over(w.rowsBetween(-5, -1)),
                "c5": F.count("v").over(w.rowsBetween(-5, 0))}

    got = blocked_window(pos, "key", "pos", 5, build, block_rows) \
        .select("key", "day", "tie", "pos", "lag3", "m5", "c5")
    want = pos.withColumns(build(plain_w)).withColumn(
        "rn", F.row_number().over(plain_w))
    assert want.where("rn != pos").count() == 0
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.select("key", "day", "tie", "pos", "lag3", "m5", "c5")
               .collect())
    assert a == b
