"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has long columns a and b in any order and number; a link of a node with itself or
    with null says nothing. Returns node and component_id for every node that has a link. Each
    step replaces links by links to smaller nodes, so hubs are aggregated before any join.
    """
    links = _pointing_down(links.select("a", "b"))
    seen = None
    while True:
        links = checkpointed(links)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
            )
        seen = now
        links = _small_star(_large_star(links))


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("v"))
    return larger.join(lowest, "a", "left").select(F.col("v").alias("a"), F.coalesce("low", "a").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    smaller = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _pointing_down(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))))
