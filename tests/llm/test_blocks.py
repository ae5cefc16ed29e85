"""Comparison in blocks, on made-up buckets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.blocks import LINKS, group_links, linked_groups, per_block


def grouped(spark, buckets, colours, most):
    """Groups of members that link when their colours are equal, and how many rows were compared."""
    compared = []

    def links(where):
        rows = where.select("id", F.explode("blocks").alias("block"))
        compared.append(rows.count())

        def alike(ids, _):
            colour = np.array([colours[i] for i in ids.tolist()])
            return group_links(ids, colour[:, None] == colour)

        return per_block(rows.withColumn("payload", F.lit(b"")), alike, LINKS)

    members = spark.createDataFrame([(i, 1, b) for b, ids in enumerate(buckets) for i in ids], "id long, weight long, bucket long")
    found = {r.node: r.component_id for r in linked_groups(members, most, 10**6, links).collect()}
    return found, sum(compared)


@pytest.mark.parametrize("copies", [100, 400])
def test_cost_of_one_large_group_is_in_proportion(spark, copies):
    found, compared = grouped(spark, [range(copies), range(0, copies, 2)], [0] * copies, 20)
    assert found == dict.fromkeys(range(copies), 0)
    assert compared <= 1.5 * copies * 1.1


def test_groups_of_a_large_bucket_are_whole(spark):
    """Groups of very different sizes in shared buckets, dealt into parts smaller than most of them."""
    rng = random.Random(3)
    colours = [min(int(rng.expovariate(0.5)), 9) for _ in range(150)]
    found, _ = grouped(spark, [range(150), range(40), range(90, 150)], colours, 8)
    assert {i: found.get(i, i) for i in range(150)} == {i: colours.index(c) for i, c in enumerate(colours)}
