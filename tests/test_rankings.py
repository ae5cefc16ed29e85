"""Distributed consecutive ranking equals a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfcast.operators.rankings import global_rank


def test_global_rank_is_consecutive_and_ordered(spark):
    rnd = random.Random(11)
    rows = [(f"s{rnd.randint(0, 30)}", rnd.randint(0, 5), float(rnd.randint(0, 100)), i)
            for i in range(500)]
    df = spark.createDataFrame(rows, "sku string, prio int, score double, id int").repartition(7)
    ranked = global_rank(df, [F.col("prio").asc(), F.col("score").desc(), F.col("id").asc()],
                         "r").collect()
    want = sorted(rows, key=lambda r: (r[1], -r[2], r[3]))
    got = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in got] == list(range(1, 501))
    assert [r["id"] for r in got] == [r[3] for r in want]
