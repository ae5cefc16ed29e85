"""Near-duplicate documents by MinHash: universal hash minima, banding and exact verification.

Documents with equal shingle sets form one class, of which the smallest doc_id stands for all.
Classes that agree in all minima of some band share a bucket. Within a bucket, signatures of all
minima are compared first; classes that resemble another one are then compared on full shingle sets.
Both work in blocks of bounded size, and a block returns only the links that hold its groups
together. Connected components of these links are the groups of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.blocks import LINKS, group_links, linked_groups, per_block
from shelfcast.llm.frames import checkpointed
from shelfcast.llm.shingles import mix, shingle_hashes, word_hashes

#: A pair at the least similarity shares a bucket with probability 1 - (1 - 0.85**6)**24,
#: which misses about one such pair in 80,000.
BANDS, MINIMA_PER_BAND = 24, 6
SIMILAR_PERCENT = 85
#: Signatures may agree in this many percent fewer minima than the sets must share. They do so by
#: chance for fewer than one similar pair in a billion.
SIGNATURE_MARGIN = 20
#: Most shingles and classes in one block of a large bucket.
BLOCK_SHINGLES, BLOCK_CLASSES = 300_000, 800

_rng = np.random.default_rng(65521)
_FACTORS = _rng.integers(1, 2**32, (BANDS * MINIMA_PER_BAND, 1), np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 2**32, (BANDS * MINIMA_PER_BAND, 1), np.uint32)
_BAND_FACTORS = _rng.integers(1, 2**64, MINIMA_PER_BAND, np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray, factors: np.ndarray = _FACTORS, terms: np.ndarray = _TERMS) -> np.ndarray:
    """The least value of each universal hash function over a set of shingles."""
    low = np.full(len(factors), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(low, (factors * short[at : at + 2048] + terms).min(axis=1), out=low)
    return low


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    return mix(signature.reshape(BANDS, MINIMA_PER_BAND).astype(np.uint64) @ _BAND_FACTORS)


def resembling(signatures: np.ndarray, percent: int) -> np.ndarray:
    """Which signatures agree with some other one in at least ``percent`` of their minima."""
    found = np.zeros(len(signatures), bool)
    rows = max(1, (4 << 20) // signatures.size)
    for at in range(0, len(signatures), rows):
        agree = (signatures[at : at + rows, None] == signatures).sum(axis=2)
        agree[np.arange(len(agree)), np.arange(at, at + len(agree))] = 0
        found[at : at + rows] = (100 * agree >= percent * signatures.shape[1]).any(axis=1)
    return found


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit digest of the shingle set, the band keys and a byte of each minimum."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = word_hashes(batch.column(1))
            sizes, digests, keys, signatures = [], [], [], []
            for lo, hi in zip(at[:-1], at[1:]):
                shingles = np.unique(shingle_hashes(words[lo:hi]))
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(hi > lo)).sum(dtype=np.uint64)))
                low = minima(shingles)
                keys.append(band_keys(low).view(np.int64) if len(shingles) else None)
                signatures.append(low.astype(np.uint8).tobytes())
            digests = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


def _resembling_members(classes: DataFrame, where: DataFrame, percent: int) -> DataFrame:
    """The blocks of each class in which some other signature resembles its own."""

    def likely(ids: np.ndarray, blocks: np.ndarray, signatures: list[bytes]) -> pa.RecordBatch:
        found = resembling(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(ids), -1), percent)
        return pa.record_batch({"id": pa.array(ids[found]), "block": pa.array(blocks[found])})

    signed = classes.select(F.col("doc_id").alias("id"), F.col("signature").alias("payload")).join(where, "id").select("id", "payload", F.explode("blocks").alias("block"))
    return per_block(signed, likely, "id long, block long", with_block=True).groupBy("id").agg(F.collect_list("block").alias("blocks"))


def _block_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each class and block, with the class's whole shingle set."""
    for batch in batches:
        for i in range(0, len(batch), 64):
            some = batch.slice(i, 64)
            words, at = word_hashes(some.column(1))
            sets = [np.unique(shingle_hashes(words[lo:hi])).tobytes() for lo, hi in zip(at[:-1], at[1:])]
            blocks = some.column(2).to_pylist()
            for doc_id, shingles, into in zip(some.column(0).to_pylist(), sets, blocks):
                for j in range(0, len(into), step := max(1, (8 << 20) // (len(shingles) + 1))):
                    part = into[j : j + step]
                    yield pa.record_batch(
                        [pa.array(part, pa.int64()), pa.array([doc_id] * len(part), pa.int64()), pa.array([shingles] * len(part), pa.binary())],
                        ["block", "id", "payload"],
                    )


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of shingle sets share at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), (times > 1)[column]
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column][shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    both = np.zeros((len(sets), len(sets)), np.int64)
    width = max(1, (8 << 20) // len(sets))
    for at in range(0, columns, width):
        lo, hi = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), min(width, columns - at)), np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        both += (has @ has.T).astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links reach) and kept (true
    for that document). A text of fewer than five words is one shingle. A document without words
    or text has n_shingles 0 and stays alone. Needs doc_id, unique, and text; ignores the rest.
    """
    found = checkpointed(sketches(docs))
    classes = checkpointed(
        found.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )

    def similar(ids: np.ndarray, sets: list[bytes]) -> pa.RecordBatch:
        return group_links(ids, similar_sets([np.frombuffer(s, np.uint64) for s in sets], percent))

    def links(where: DataFrame) -> DataFrame:
        likely = _resembling_members(classes, where, percent - SIGNATURE_MARGIN)
        compared = docs.select("doc_id", "text").join(likely.withColumnRenamed("id", "doc_id"), "doc_id")
        return per_block(compared.mapInArrow(_block_sets, "block long, id long, payload binary"), similar, LINKS)

    bands = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("weight"), F.posexplode("bands").alias("band", "key"))
    groups = linked_groups(bands.select("id", "weight", F.xxhash64("band", "key").alias("bucket")), BLOCK_CLASSES, BLOCK_SHINGLES, links)
    representative = classes.join(groups, classes.doc_id == groups.node, "left").select(
        "set_a", "set_b", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    own = F.coalesce("component_id", "doc_id")
    return found.join(checkpointed(representative), ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which document represents it."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
