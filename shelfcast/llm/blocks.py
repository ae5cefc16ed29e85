"""Compare all members of hash buckets with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.frames import checkpointed

LINKS = "a long, b long"


def _parts(size: Column, weight: Column, most_members: float, most_weight: float) -> Column:
    return F.least(size, F.greatest(F.ceil(weight / most_weight), F.ceil(size / most_members)))


def _by_member(placed: DataFrame, block: Column) -> DataFrame:
    return placed.groupBy("id").agg(F.collect_list(block).alias("blocks"))


def linked_groups(members: DataFrame, most_members: int, most_weight: int, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Group members so that any two that share a bucket and link are in one group: node, component_id.

    ``members`` has id, weight and bucket, each (id, bucket) once. ``links`` compares all members of
    each block; it takes ids with their lists of blocks and returns pairs a and b that hold a block's
    groups together. A bucket with the same members as another one is compared once. A large bucket
    is dealt into parts within both limits, each with the bucket's first member, so copies of one text
    find each other at a cost in proportion to their number. Only what is then still apart has to be
    compared across parts.
    """
    size, weight = F.col("size"), F.col("weight")
    buckets = checkpointed(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("first"))
        .where("size > 1")
        .groupBy("who", "size", "weight", "first")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "first", _parts(size, weight, most_members, most_weight).alias("parts"))
    )
    part = F.pmod(F.xxhash64("id", "bucket"), F.col("parts"))
    parts = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    dealt = members.join(buckets, "bucket").select("id", "bucket", F.explode(parts).alias("part"))
    groups = connected_components(links(_by_member(dealt, F.xxhash64("bucket", "part"))))
    large = buckets.where("parts > 1").select("bucket")
    if large.isEmpty():
        return groups
    groups = checkpointed(groups)
    across = _blocks_across_groups(members.join(large, "bucket"), groups, most_members, most_weight)
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component_id").alias("b")).unionByName(links(across)))


def _blocks_across_groups(members: DataFrame, groups: DataFrame, most_members: int, most_weight: int) -> DataFrame:
    """Blocks in which every two members of a bucket meet that are not in one group yet.

    Members of a bucket's largest group meet all others, but not each other on purpose.
    """
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "weight", "bucket", F.coalesce("component_id", "id").alias("group"))
    sums = placed.groupBy("bucket", "group").agg(F.count("*").alias("size"), F.sum("weight").alias("weight"))
    apart = sums.groupBy("bucket").agg(F.max(F.struct("size", "weight", "group")).alias("main"), F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    rest = F.col("size") - F.col("main.size"), F.col("weight") - F.col("main.weight")
    half = most_members / 2, most_weight / 2
    apart = apart.where(rest[0] > 0).select(
        "bucket", F.col("main.group").alias("main"), _parts(F.col("main.size"), F.col("main.weight"), *half).alias("main_parts"), _parts(*rest, *half).alias("parts")
    )
    in_main = F.col("group") == F.col("main")
    dealt = placed.join(checkpointed(apart), "bucket").select(
        "id", "bucket", in_main.alias("in_main"), "main_parts", "parts", F.pmod(F.xxhash64("id", "bucket"), F.when(in_main, F.col("main_parts")).otherwise(F.col("parts"))).alias("part")
    )
    upto = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    part, other = F.col("part"), F.col("other")
    with_rest = dealt.where("in_main").select("id", "bucket", part.alias("main_part"), F.explode(upto("parts")).alias("low"), F.lit(None).cast("long").alias("high"))
    rest = dealt.where("not in_main")
    with_main = rest.select("id", "bucket", F.explode(upto("main_parts")).alias("main_part"), part.alias("low"), F.lit(None).cast("long").alias("high"))
    among = rest.select("id", "bucket", "part", F.explode(upto("parts")).alias("other")).where("part != other").select(
        "id", "bucket", F.lit(None).cast("long").alias("main_part"), F.least(part, other).alias("low"), F.greatest(part, other).alias("high")
    )
    # Nulls leave a hash as it is, so the kind of block is hashed too.
    return _by_member(with_rest.unionByName(with_main).unionByName(among), F.xxhash64("bucket", F.col("high").isNull(), F.coalesce("main_part", "high"), "low"))


def per_block(rows: DataFrame, work: Callable[..., pa.RecordBatch], schema: str, with_block: bool = False) -> DataFrame:
    """Run ``work`` on the ids and payloads of each block that has two members or more.

    ``rows`` has block, id and payload (binary), a row for each member of a block. ``with_block``
    also hands over the block number of each member, between ids and payloads.
    """

    def result(block: int, ids: list[int], payloads: list[bytes]) -> pa.RecordBatch:
        return work(np.array(ids), *([np.full(len(ids), block)] if with_block else []), payloads)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, payloads = None, [], []
        for batch in batches:
            for b, i, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if b != block:
                    if len(ids) > 1:
                        yield result(block, ids, payloads)
                    block, ids, payloads = b, [], []
                ids.append(i)
                payloads.append(payload)
        if len(ids) > 1:
            yield result(block, ids, payloads)

    return rows.select("block", "id", "payload").repartition("block").sortWithinPartitions("block").mapInArrow(_merged(blocks), schema)


def _merged(blocks: Callable) -> Callable:
    """Join small result batches, of which there may be one for each pair of rows."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in blocks(batches):
            if len(batch):
                held.append(batch)
            if len(held) >= 5000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return merged


def group_links(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Links that hold a block's groups together: each member with its group's smallest id."""
    np.fill_diagonal(linked, True)
    group = ids.copy()
    while True:
        lower = np.where(linked, group, np.iinfo(np.int64).max).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    other = ids != group
    return pa.record_batch({"a": pa.array(ids[other]), "b": pa.array(group[other])})
