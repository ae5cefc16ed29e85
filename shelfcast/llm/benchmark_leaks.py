"""Test items that occur inside documents, by size-partitioned MinHash containment search.

A short item has next to no Jaccard similarity with a long document. Items are therefore dealt
into classes of doubling size, and documents are searched in overlapping windows of each class's
size. A window that shares a minimum with an item makes the document a candidate, and the exact
share of the item's shingles that the whole document holds decides. Items of a few shingles could
miss every window's minima; they are found by any of their shingles instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed
from shelfcast.llm.near_text import minima
from shelfcast.llm.shingles import WORDS_PER_SHINGLE, shingle_hashes, word_hashes

LEAST_CONTAINMENT = 0.8
#: A window of 2 * SMALLEST_WINDOW shingles or more shares a fifth of them with an item of at least
#: FEW shingles that it holds, so all minima differ with a probability below 0.8**64.
MINIMA = 64
SMALLEST_WINDOW = 16
FEW = 8
#: Item shingles, and items, searched in one pass over the documents: at most 100 MB of minima.
PASS_SHINGLES, PASS_ITEMS = 1_000_000, 100_000

_rng = np.random.default_rng(104729)
_FACTORS = _rng.integers(1, 2**32, MINIMA, np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 2**32, MINIMA, np.uint32)
_FILTER = 1 << 20


class ItemIndex:
    """The minima of a bounded set of items, by size class."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.ids = [i for i, _ in items]
        self.sets = [np.frombuffer(s, np.uint64) for _, s in items]
        sizes = np.array([len(s) for s in self.sets])
        few = np.flatnonzero(sizes < FEW)
        keys = np.concatenate([self.sets[i] for i in few] or [np.zeros(0, np.uint64)])
        order = np.argsort(keys)
        self.few = keys[order], np.repeat(few, sizes[few])[order]
        self.few_known = np.zeros(_FILTER, bool)
        self.few_known[keys % np.uint64(_FILTER)] = True
        classes = np.maximum(SMALLEST_WINDOW, 2 ** np.ceil(np.log2(sizes)).astype(np.int64))
        self.classes = []
        for size in np.unique(classes[sizes >= FEW]):
            own = np.flatnonzero((classes == size) & (sizes >= FEW))
            low = np.stack([minima(self.sets[i], _FACTORS[:, None], _TERMS[:, None]) for i in own])
            keys = low.astype(np.uint64) * np.uint64(MINIMA) + np.arange(MINIMA, dtype=np.uint64)
            order = np.argsort(keys, axis=None)
            known = np.zeros(_FILTER, bool)
            known[low.ravel() % _FILTER] = True
            self.classes.append((int(size), known, keys.ravel()[order], np.repeat(own, MINIMA)[order]))

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Positions of items that share a minimum with some window of a text's shingles.

        Items of few shingles are candidates if the text holds any of them.
        """
        found: set[int] = set()
        seen = np.unique(shingles[self.few_known[shingles & np.uint64(_FILTER - 1)]])
        found.update(_owners(seen, *self.few))
        size, blocks = SMALLEST_WINDOW, _block_minima(shingles)
        for wanted, known, keys, owners in self.classes:
            while size < wanted:
                if len(blocks) % 2:
                    blocks = np.concatenate([blocks, blocks[-1:]])
                blocks, size = np.minimum(blocks[::2], blocks[1::2]), 2 * size
            windows = np.minimum(blocks[:-1], blocks[1:]) if len(blocks) > 1 else blocks
            at, which = np.nonzero(known[windows & np.uint32(_FILTER - 1)])
            if len(at):
                seen = np.unique(windows[at, which].astype(np.uint64) * np.uint64(MINIMA) + which.astype(np.uint64))
                found.update(_owners(seen, keys, owners))
        return found


def _owners(seen: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> list[int]:
    """Owners of the sorted keys that were seen."""
    first, last = np.searchsorted(keys, seen), np.searchsorted(keys, seen, "right")
    return [i for lo, hi in zip(first[last > first], last[last > first]) for i in owners[lo:hi].tolist()]


def _block_minima(shingles: np.ndarray) -> np.ndarray:
    """The minima of each block of SMALLEST_WINDOW shingles in a row."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    short = np.concatenate([short, np.repeat(short[-1:], -len(short) % SMALLEST_WINDOW)])
    step = 64 * SMALLEST_WINDOW
    return np.concatenate([
        (short[i : i + step, None] * _FACTORS + _TERMS).reshape(-1, SMALLEST_WINDOW, MINIMA).min(axis=1) for i in range(0, len(short), step)
    ])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, at = word_hashes(batch.column(1))
        sets = [np.unique(shingle_hashes(words[lo:hi])) if hi - lo >= WORDS_PER_SHINGLE else words[:0] for lo, hi in zip(at[:-1], at[1:])]
        yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["item_id", "n", "shingles"])


def leaked_items(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a test item of whose five-word shingles it holds ``least`` or more.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are ignored.
    Returns doc_id, item_id and containment. An item of fewer than five words has no shingle and
    is never reported, nor is an item or document without text. Equal items are reported each.
    Items are searched in passes of bounded size, each over all documents.
    """
    sets = checkpointed(items.select("item_id", "text").mapInArrow(_shingle_sets, "item_id long, n long, shingles binary").where("n > 0"))
    n_shingles, n_items = sets.agg(F.sum("n"), F.count("*")).first()
    passes = max(-(-(n_shingles or 0) // PASS_SHINGLES), -(-n_items // PASS_ITEMS))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for turn in range(passes):
        some = sets.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(passes)) == turn).select("item_id", "shingles").collect()
        if some:
            found = found.unionByName(_search(docs, [tuple(r) for r in some], least))
    return found


def _search(docs: DataFrame, items: list[tuple[int, bytes]], least: float) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            words, at = word_hashes(batch.column(1))
            found = []
            for doc_id, lo, hi in zip(batch.column(0).to_pylist(), at[:-1], at[1:]):
                if hi - lo < WORDS_PER_SHINGLE:
                    continue
                shingles = shingle_hashes(words[lo:hi])
                if candidates := items.candidates(shingles):
                    shingles = np.unique(shingles)
                    for i in sorted(candidates):
                        share = len(np.intersect1d(items.sets[i], shingles, assume_unique=True)) / len(items.sets[i])
                        if share >= least:
                            found.append((doc_id, items.ids[i], share))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["doc_id", "item_id", "containment"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, containment double")


def without_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """The documents that hold no test item."""
    return docs.join(leaked_items(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return leaked_items(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
