"""Near-duplicate embeddings by cross-polytope hashing.

A fast Hadamard rotation turns each vector; its nearest signed axis is a hash value. Two values
make a bucket. A vector also enters the buckets of its next-best axes (multiprobe), so that near
vectors on either side of a border still meet. All members of a bucket are compared by cosine in
double precision. Components found this way are then compared in full, once, to count the links.
Equal vectors take part as one, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.blocks import LINKS, group_links, linked_groups, per_block
from shelfcast.llm.frames import checkpointed

LEAST_COSINE = 0.95
#: Independent tables, and buckets that a vector enters in each.
TABLES, PROBES = 10, 3
BLOCK_VECTORS = 1000


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random sign flips and the fast Hadamard transform, padded to a power of 2."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng(seed)
    for _ in range(3):
        x *= rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
        x /= np.sqrt(width)
    return x


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of unit vectors: a row for each vector, TABLES * PROBES columns."""
    out = []
    for table in range(TABLES):
        best, gap = [], []
        for part in (0, 1):
            turned = rotated(vectors, 2 * table + part)
            top = np.argsort(-np.abs(turned), axis=1)[:, :2]
            value = np.take_along_axis(turned, top, 1)
            best.append(2 * top + (value < 0))
            gap.append(np.abs(value[:, 0]) - np.abs(value[:, 1]))
        first, second = best[0].astype(np.int64) << 20, best[1] + (table << 40)
        first_closer = gap[0] <= gap[1]
        turn_first, turn_second = first[:, 1] + second[:, 0], first[:, 0] + second[:, 1]
        out += [first[:, 0] + second[:, 0], np.where(first_closer, turn_first, turn_second), np.where(first_closer, turn_second, turn_first)]
    return np.stack(out, 1)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group them.

    ``vectors`` has vec_id (unique) and embedding. Returns vec_id, n_links (vectors linked
    directly), component_id (smallest vec_id within reach) and kept (true for that vector). A
    vector that is null, empty or zero, or holds null or non-finite numbers, links with nothing,
    and vectors of different lengths don't link.
    """
    units = vectors.select("vec_id", "embedding").mapInArrow(_units, "id long, payload binary, buckets array<long>")
    units = checkpointed(units.withColumn("digest", F.sha2("payload", 256)))
    classes = checkpointed(
        units.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("payload").alias("payload"), F.first("buckets").alias("buckets"))
    )
    members = classes.select("id", F.lit(1).alias("weight"), F.explode(F.array_distinct("buckets")).alias("bucket"))

    def near(ids: np.ndarray, payloads: list[bytes]) -> pa.RecordBatch:
        x = np.stack([np.frombuffer(p) for p in payloads])
        return group_links(ids, x @ x.T >= least_cosine)

    def counts(ids: np.ndarray, payloads: list[bytes]) -> pa.RecordBatch:
        x = np.stack([np.frombuffer(p[9:]) for p in payloads])
        copies = np.frombuffer(b"".join(p[1:9] for p in payloads), ">i8").astype(np.int64)
        part = np.frombuffer(b"".join(p[:1] for p in payloads), np.uint8)
        linked = x @ x.T >= least_cosine
        np.fill_diagonal(linked, False)
        if part.any():
            linked &= part[:, None] != part
        return pa.record_batch({"id": pa.array(ids), "links": pa.array(linked @ copies)})

    def links(where: DataFrame) -> DataFrame:
        return per_block(classes.join(where, "id").select("id", "payload", F.explode("blocks").alias("block")), near, LINKS)

    groups = checkpointed(linked_groups(members, BLOCK_VECTORS, BLOCK_VECTORS, links))
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
    # Part p meets every part q. A block of one part counts the pairs inside it; a block of two
    # parts marks its members 1 and 2 and counts only the pairs between them.
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.col("other")
    in_parts = groups.join(checkpointed(sizes), "component_id").select("node", "component_id", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    side = F.when(F.col("part") == other, F.lit(b"\0")).when(F.col("part") < other, F.lit(b"\1")).otherwise(F.lit(b"\2"))
    blocks = in_parts.select(F.col("node").alias("id"), side.alias("side"), F.xxhash64("component_id", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    copies = F.unhex(F.lpad(F.hex("copies"), 16, "0"))
    others = per_block(classes.join(blocks, "id").select("block", "id", F.concat("side", copies, "payload").alias("payload")), counts, "id long, links long")
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    found = (
        classes.select("digest", "id", "copies")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .join(others.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .select("digest", F.coalesce("component_id", "id").alias("component_id"), n_links.alias("n_links"))
    )
    own = F.coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(units.select(F.col("id").alias("vec_id"), "digest").join(found, "digest"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
    )


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and their buckets; vectors that can't have a cosine are left out."""
    for batch in batches:
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for vec_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            if value.is_valid and not value.values.null_count and len(value.values):
                x = value.values.to_numpy(zero_copy_only=False).astype(float)
                if np.isfinite(x).all() and (top := np.abs(x).max()) > 0:
                    x = x / top
                    by_length.setdefault(len(x), []).append((vec_id, x / np.sqrt(x @ x)))
        for length, found in by_length.items():
            ids, units = zip(*found)
            keys = buckets(np.stack(units)) * 4099 + length
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([u.tobytes() for u in units], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))], ["id", "payload", "buckets"])


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The links and the group of near copies of each embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
