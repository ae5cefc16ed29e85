"""Text likelihood under a hidden Markov model of words.

Each word of a text comes from one of STATES latent states, which follow each other as a Markov
chain. States are trained by Baum-Welch rounds with words hashed to BUCKETS: first over one share of
the documents after another, then over all of them. Then each word of the whole training text gets
counts of its own for every state. In both steps the tasks send expected counts, which Spark adds
up. A scaled forward recursion over the whole text gives its exact likelihood; each block of texts
is sent the counts of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed

#: STATES fits the low bits of a count's key, and BUCKETS is a power of two.
STATE_BITS, BUCKETS, ROUNDS = 3, 1 << 13, 8
STATES = 1 << STATE_BITS
#: Training ends with so many rounds over the whole training text.
WHOLE_ROUNDS = 2
#: Training treats so many words in a row as a sequence; scoring never cuts a text's chain.
SEGMENT = 64
#: The forward recursion runs over so many words of a text side by side with its other parts.
STRETCH = 256
#: Counts of a word for its states are kept in so many parts of 1; together they add up exactly.
PARTS = 16
#: Text that a task works on at a time, and text of a block that is sent its words' counts.
SLICE_BYTES, BLOCK_BYTES = 1 << 20, 16 << 20
#: Different words whose counts a task holds before it sends them on.
HELD_WORDS = 1_000_000

_RANDOM = np.random.default_rng(20)
_BYTE_KEYS = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_STEP = _RANDOM.integers(0, 1 << 64, 1, np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STATE_MASK = np.uint64(STATES - 1)
END = np.uint64(0)


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, END after each text, and each text's number of them.

    Words are parted by white space; A to Z count as lower case. The low bits are left free.
    """
    parts = [t or b"" for t in texts]
    raw = _LOWER[np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)]
    inside = np.flatnonzero(~_SPACE[raw])
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    sizes = np.diff(first, append=len(inside))
    powers = np.cumprod(np.repeat(_STEP, sizes.max(initial=0)), dtype=np.uint64)
    at = np.arange(len(inside)) - np.repeat(first, sizes)
    hashes = np.add.reduceat(_BYTE_KEYS[raw[inside]] * powers[at], first) if len(first) else np.zeros(0, np.uint64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    ends = np.searchsorted(inside[first], np.cumsum([len(p) + 1 for p in parts]))
    counts = np.diff(ends, prepend=0) + 1
    found = np.full(counts.sum(), END)
    own = np.ones(len(found), bool)
    own[np.cumsum(counts) - 1] = False
    found[own] = hashes & ~_STATE_MASK
    return found, counts


def _slices(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held: list[bytes | None] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text or b"") + 1
        if size > SLICE_BYTES:
            yield hashed_words(held)
            held, size = [], 0
    if held:
        yield hashed_words(held)


def _texts(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(STATE_BITS) & np.uint64(BUCKETS - 1)).astype(np.int64)


@dataclass
class States:
    """A chain of latent states: first state, next state, and each state's share of words in a bucket."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def untrained(cls) -> States:
        """States that last and differ a little, so that training can tell them apart."""
        emit = np.exp(np.random.default_rng(1).normal(0, 0.5, (BUCKETS, STATES)))
        return cls(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES), emit / emit.sum(0))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> States:
        """The likeliest states for expected counts, laid out as in :meth:`expected`."""
        emit, move, start = counts[:BUCKETS], counts[BUCKETS:-1] + 0.1, counts[-1] + 1
        overall = emit.sum(1) + 0.1
        emit = emit + 200 * (overall / overall.sum())[:, None]
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def posteriors(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How likely each word comes from each state; expected moves, and expected first states."""
        pieces = -(-counts // SEGMENT)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = np.repeat(np.cumsum(counts) - counts, pieces) + SEGMENT * within
        place = first + np.arange(SEGMENT)[:, None]
        outside = place >= np.repeat(np.cumsum(counts), pieces)
        place[outside] = len(words)
        emit = np.vstack([self.emit, np.ones(STATES)])[np.append(_buckets(words), BUCKETS)[place]]
        ahead, scales = np.empty_like(emit), np.empty((*place.shape, 1))
        now = self.start * emit[0]
        for t in range(SEGMENT):
            if t:
                now = now @ self.move * emit[t]
            scales[t] = now.sum(1, keepdims=True)
            now = ahead[t] = now / scales[t]
        found, after = ahead.copy(), emit / scales
        behind = np.ones_like(now)
        for t in range(SEGMENT - 1, 0, -1):
            after[t] *= behind
            behind = after[t] @ self.move.T
            found[t - 1] *= behind
        after[outside] = 0
        moves = self.move * (ahead[:-1].reshape(-1, STATES).T @ after[1:].reshape(-1, STATES))
        by_word = np.empty((len(words) + 1, STATES))
        by_word[place] = found
        return by_word[:-1], moves, found[0].sum(0)

    def expected(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected counts: a row for each bucket, for each state that another follows, and for starts."""
        found, moves, starts = self.posteriors(words, counts)
        return np.vstack([_summed(_buckets(words), found, BUCKETS), moves, starts])


def _summed(codes: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(codes, v, n) for v in values.T], 1)


def trained_states(docs: DataFrame) -> States:
    """Train latent states on the column text, in the end on all of it.

    The first rounds take one share of the rows after another, which tells the states apart
    cheaply. The rounds after them each count every row, so the states are those of the whole text.
    """
    names = [f"s{k}" for k in range(STATES)]
    states = States.untrained()
    share = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    for rows in [*(docs.where(share == turn) for turn in range(ROUNDS)), *[docs] * WHOLE_ROUNDS]:

        def count(batches: Iterator[pa.RecordBatch], states: States = states) -> Iterator[pa.RecordBatch]:
            total = np.zeros((BUCKETS + STATES + 1, STATES))
            for batch in batches:
                for words, counts in _slices(_texts(batch.column(0))):
                    total += states.expected(words, counts)
            found = np.flatnonzero(total.any(1))
            yield pa.record_batch([pa.array(found), *map(pa.array, total[found].T)], ["row", *names])

        sums = rows.select("text").mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        if len(sums):
            total = np.zeros((BUCKETS + STATES + 1, STATES))
            total[sums["row"]] = sums[names]
            states = States.from_counts(total)
    return states


def word_counts(docs: DataFrame, states: States) -> DataFrame:
    """How often each state gives each word of the texts: key (word and state) and parts, in 1 / PARTS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for words, counts in _slices(_texts(batch.column(0))):
                codes, different = pd.factorize(words)
                held.append((different, _summed(codes, states.posteriors(words, counts)[0], len(different))))
                if len(held) == 32:
                    held = [_merged(held)]
                    if len(held[0][0]) > HELD_WORDS:
                        yield from _keyed(*held.pop())
        if held:
            yield from _keyed(*_merged(held))

    return docs.select("text").mapInArrow(count, "key long, parts long").groupBy("key").agg(F.sum("parts").alias("parts"))


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, words = pd.factorize(np.concatenate([w for w, _ in held]))
    return words, _summed(codes, np.concatenate([c for _, c in held]), len(words))


def _keyed(words: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole parts for each word and state; the likeliest state takes what rounding left over."""
    parts = np.rint(counts * PARTS).astype(np.int64)
    parts[np.arange(len(words)), counts.argmax(1)] += np.rint(counts.sum(1)).astype(np.int64) * PARTS - parts.sum(1)
    word, state = np.nonzero(parts)
    keys = (words[word] | state.astype(np.uint64)).view(np.int64)
    whole = pa.record_batch([keys, parts[word, state]], ["key", "parts"])
    yield from (whole.slice(i, 100_000) for i in range(0, len(whole), 100_000))


def log_likelihoods(codes: np.ndarray, counts: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Natural log likelihood of each text by the forward recursion.

    ``codes`` has the rows of ``emit`` for the words of all texts, ``counts`` the number in each, at
    least 1. A long text is cut into stretches whose transfer matrices are worked out side by side
    and then multiplied in order, so that its likelihood is that of one chain.
    """
    first = np.cumsum(counts) - counts
    now, logs = _carried((start * emit[codes[first]])[:, None], first + 1, np.minimum(counts, STRETCH) - 1, codes, move, emit)
    now, logs = now[:, 0], logs[:, 0]
    more = (counts - 1) // STRETCH
    text = np.repeat(np.arange(len(counts)), more)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(more) - more, more) + 1
    at = first[text] + turn * STRETCH
    transfer, scales = _carried(np.tile(np.eye(len(start)), (len(text), 1, 1)), at, np.minimum(first[text] + counts[text] - at, STRETCH), codes, move, emit)
    order = np.argsort(turn, kind="stable")
    for at_turn in np.split(order, np.flatnonzero(np.diff(turn[order])) + 1) if len(order) else []:
        own = text[at_turn]
        top = scales[at_turn].max(1, keepdims=True)
        step = np.einsum("nk,nkj->nj", now[own] * np.exp(scales[at_turn] - top), transfer[at_turn])
        logs[own] += top[:, 0] + np.log(step.sum(1))
        now[own] = step / step.sum(1, keepdims=True)
    return logs + np.log(now.sum(1))


def _carried(rows: np.ndarray, first: np.ndarray, sizes: np.ndarray, codes: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry rows of state weights over the words from ``first`` on; weights and their log scales."""
    order = np.argsort(-sizes, kind="stable")
    rows, first, falling = rows[order], first[order], -sizes[order]
    logs = np.zeros(rows.shape[:2])
    for t in range(sizes.max(initial=0)):
        n = np.searchsorted(falling, -t)
        rows[:n] = rows[:n] @ move * emit[codes[first[:n] + t]][:, None]
        if t % 8 == 7:  # long before the weights get too small for a double
            total = rows[:n].sum(2, keepdims=True)
            rows[:n] /= total
            logs[:n] += np.log(total[..., 0])
    total = rows.sum(2, keepdims=True)
    back = np.argsort(order)
    return (rows / total)[back], (logs + np.log(total[..., 0]))[back]


@dataclass
class Totals:
    """Sums over the training text: words, different words, those seen once, and words by state."""

    words: int
    different: int
    once: int
    by_state: np.ndarray


def _totals(counts: DataFrame) -> Totals:
    key = F.col("key")
    word = key.bitwiseAND(F.lit(-STATES)).alias("word")
    n, different, once = counts.groupBy(word).agg((F.sum("parts") / PARTS).alias("n")).agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first()
    by_state = np.zeros(STATES)
    for state, total in counts.groupBy(key.bitwiseAND(F.lit(STATES - 1))).agg(F.sum("parts")).collect():
        by_state[state] = total / PARTS
    return Totals(int(n or 0), different, once, by_state)


def scored_documents(docs: DataFrame, learn: Column | None = None) -> DataFrame:
    """Log likelihood of every text under a model of the texts for which ``learn`` is true (all).

    ``docs`` has doc_id (long) and text. Returns for each row doc_id, learnt, n_tokens (words and
    the end), n_known (of them in the training text), train_tokens, base_score (by word frequency
    alone, each word counted once more) and score, both as log10. A word that the training text
    lacks counts as one more word of it. Null and empty texts have only their end. Repeated rows and
    null ids keep their rows. Without training text, both scores are 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learnt"))
    states = trained_states(docs.where("learnt"))
    counts = checkpointed(word_counts(docs.where("learnt"), states))
    totals = _totals(counts)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    blocks = docs.select(block, "doc_id", "learnt", F.col("text").cast("binary").alias("text"))

    def different(texts: pa.Table) -> pa.Table:
        found = pd.unique(np.concatenate([pd.unique(words) for words, _ in _slices(texts["text"].to_pylist())]))
        return pa.table({"block": pa.repeat(texts["block"][0], len(found)), "word": found.view(np.int64)})

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        found = list(_slices(texts["text"].to_pylist()))
        if not found:
            return pa.table({n: pa.array([], t) for n, t in zip(columns, types)})
        codes, words = pd.factorize(np.concatenate([w for w, _ in found]))
        sizes = np.concatenate([n for _, n in found])
        own = np.zeros((len(words), STATES))
        keys = known["key"].to_numpy().view(np.uint64)
        own[pd.Index(words).get_indexer(keys & ~_STATE_MASK), (keys & _STATE_MASK).astype(int)] = known["parts"].to_numpy() / PARTS
        n = own.sum(1)
        base = (n + 1) / (totals.words + totals.different + 1)
        rest = totals.once / totals.words if totals.words else 1.0  # the share of words still unseen
        rest = min(0.5, max(0.01, rest)) if totals.words else 1.0
        emit = (1 - rest) * own / np.maximum(totals.by_state, 1e-9) + rest * base[:, None]
        first = np.cumsum(sizes) - sizes
        values = [
            sizes,
            np.add.reduceat((n > 0)[codes].astype(np.int64), first),
            np.full(len(sizes), totals.words),
            np.add.reduceat(np.log10(base)[codes], first),
            log_likelihoods(codes, sizes, states.start, states.move, emit) / np.log(10),
        ]
        return pa.table([texts["doc_id"], texts["learnt"], *map(pa.array, values)], columns)

    columns = ["doc_id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    wanted = blocks.groupBy("block").applyInArrow(different, "block long, word long")
    known = wanted.join(counts.withColumn("word", F.col("key").bitwiseAND(F.lit(-STATES))), "word").select("block", "key", "parts")
    schema = "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log likelihood of every document; a seventh of them (by a checksum of the id) is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = scored_documents(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
