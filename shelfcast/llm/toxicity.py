"""Toxicity of whole texts by a bidirectional gated recurrent network with attention pooling.

A word enters as the sum of a vector of its own and vectors of its character runs, so inflected
and unseen forms are recognised. The network reads overlapping windows of words in both
directions and pools them by attention; a text's score is that of its worst window. It is trained
here in numpy, on a bounded sample of labelled texts, with a text counting as toxic if any of its
windows is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.shingles import located_words, mix

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 48, 36
HIDDEN, INPUT = 8, 8
WORD_ROWS, RUN_ROWS = 1 << 14, 1 << 16
RUN_LENGTHS = (3, 4, 5)
#: Documents chosen for each label to learn from, and the greatest length in bytes of their texts.
SAMPLE_LABELS, SAMPLE_BYTES = 3000, 3000
BATCH_TEXTS, BATCHES, RATE = 48, 320, 0.01
TOXIC_SCORE = 0.3

_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of word numbers (-1: none), each window's text, and the vectors each word sums."""
    hashes, bounds, data, first, last = located_words(texts, _SEPARATOR)
    codes, own = pd.factorize(hashes)
    where = np.zeros(len(own), np.int64)
    where[codes[::-1]] = np.arange(len(codes))[::-1]
    start, size = first[where], last[where] - first[where]
    # Each different word's bytes, with one mark before and one behind.
    word = np.repeat(np.arange(len(own)), size + 2)
    begin = np.cumsum(size + 2) - size - 2
    place = np.arange(len(word)) - begin[word]
    inner = (place > 0) & (place <= size[word])
    letters = np.ones(len(word), np.uint64)
    letters[inner] = _LOWER[data[(start[word] + place - 1)[inner]]]
    rows, owners = [(own % np.uint64(WORD_ROWS)).astype(np.int64)], [np.arange(len(own))]
    for n in RUN_LENGTHS:
        fits = np.flatnonzero(place + n <= size[word] + 2)
        run = np.full(len(fits), n, np.uint64)
        for k in range(n):
            run = run * np.uint64(257) + letters[fits + k]
        rows.append(WORD_ROWS + (mix(run) % np.uint64(RUN_ROWS)).astype(np.int64))
        owners.append(word[fits])
    counts = np.diff(bounds)
    n_windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(counts)), n_windows)
    at = (np.arange(len(text)) - (np.cumsum(n_windows) - n_windows)[text]) * STEP
    position = at[:, None] + np.arange(WINDOW)
    inside = position < counts[text][:, None]
    windows = np.where(inside, codes[np.where(inside, bounds[text][:, None] + position, 0)] if len(codes) else 0, -1)
    rows, owners = np.concatenate(rows), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return windows, text, rows[order], owners[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Parameters, scores and training steps. Direction 0 reads forwards, 1 backwards."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "vectors": normal(0.05, WORD_ROWS + RUN_ROWS, INPUT),
            "into": normal(0.5, 2, INPUT, 3 * HIDDEN),
            "again": normal(0.3, 2, HIDDEN, 3 * HIDDEN),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "attend": normal(0.3, 2 * HIDDEN),
            "out": normal(0.5, 2 * HIDDEN),
            "base": np.full(1, -2, np.float32),
        }
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        self.steps = 0

    def _words(self, rows: np.ndarray, owners: np.ndarray) -> np.ndarray:
        begins = np.flatnonzero(np.diff(owners, prepend=-1))
        return np.add.reduceat(self.weights["vectors"][rows], begins) if len(rows) else np.zeros((0, INPUT), np.float32)

    def window_logits(self, windows: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window. ``keep`` receives what a training step needs again."""
        w = self.weights
        inputs = words @ w["into"] + w["bias"]
        turns = np.stack([windows.T, windows.T[::-1]])
        real = (turns >= 0)[..., None].astype(np.float32)
        h = np.zeros((2, len(windows), HIDDEN), np.float32)
        states, steps = np.empty((2, WINDOW, len(windows), HIDDEN), np.float32), []
        for t in range(WINDOW):
            x = np.stack([inputs[0][turns[0, t]], inputs[1][turns[1, t]]])
            back = h @ w["again"]
            gates = _sigmoid(x[..., : 2 * HIDDEN] + back[..., : 2 * HIDDEN])
            stay, reset = gates[..., :HIDDEN] * real[:, t] + 1 - real[:, t], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + reset * back[..., 2 * HIDDEN :])
            if keep is not None:
                steps.append((h, gates, stay, new, back[..., 2 * HIDDEN :]))
            h = new + stay * (h - new)
            states[:, t] = h
        both = np.concatenate([states[0], states[1, ::-1]], -1)
        weight = np.where(windows.T >= 0, both @ w["attend"], -np.inf)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, both)
        if keep is not None:
            keep.update(turns=turns, real=real, steps=steps, both=both, weight=weight, pooled=pooled)
        return pooled @ w["out"] + w["base"]

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        windows, text, rows, owners = _features(texts)
        words = self._words(rows, owners)
        scores = np.zeros(len(texts))
        for i in range(0, len(windows), 2048):
            np.maximum.at(scores, text[i : i + 2048], _sigmoid(self.window_logits(windows[i : i + 2048], words)))
        return scores

    def learn(self, texts: pa.Array, toxic: np.ndarray) -> None:
        """One step on a batch. A text is toxic unless all its windows are clean."""
        windows, text, rows, owners = _features(texts)
        if not len(windows):
            return
        words, keep, w = self._words(rows, owners), {}, self.weights
        p = _sigmoid(self.window_logits(windows, words, keep)).clip(1e-6, 1 - 1e-6)
        clean = np.exp(np.bincount(text, np.log1p(-p), len(texts))).clip(1e-6, 1 - 1e-6)
        slope = (p * np.where(toxic, -clean / (1 - clean), 1.0)[text] / len(texts)).astype(np.float32)
        grown = {k: np.zeros_like(v) for k, v in w.items()}
        grown["out"], grown["base"] = slope @ keep["pooled"], slope.sum(keepdims=True)
        d_pooled = slope[:, None] * w["out"]
        both, weight = keep["both"], keep["weight"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, both)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        grown["attend"] = np.einsum("tb,tbh->h", d_score, both)
        d_both = weight[..., None] * d_pooled + d_score[..., None] * w["attend"]
        d_states = np.stack([d_both[..., :HIDDEN], d_both[::-1, :, HIDDEN:]])
        d_inputs = np.zeros((2, len(words) + 1, 3 * HIDDEN), np.float32)
        dh, d_steps = np.zeros_like(keep["steps"][0][0]), []
        again = w["again"].transpose(0, 2, 1)
        for t in reversed(range(WINDOW)):
            h, gates, stay, new, back = keep["steps"][t]
            dh = dh + d_states[:, t]
            d_new = dh * (1 - stay) * (1 - new**2)
            d_gates = np.concatenate([dh * (h - new) * keep["real"][:, t], d_new * back], -1) * gates * (1 - gates)
            d_back = np.concatenate([d_gates, d_new * gates[..., HIDDEN:]], -1)
            d_steps.append(np.concatenate([d_gates, d_new], -1))
            grown["again"] += h.transpose(0, 2, 1) @ d_back
            dh = dh * stay + d_back @ again
        d_steps = np.stack(d_steps[::-1], 1).reshape(2, -1, 3 * HIDDEN)
        for side in (0, 1):
            turn = keep["turns"][side].ravel()
            for k in range(3 * HIDDEN):
                d_inputs[side, :, k] = np.bincount(turn + 1, d_steps[side, :, k], len(words) + 1)
        d_inputs = d_inputs[:, 1:]
        grown["bias"] = d_inputs.sum(1, keepdims=True)
        grown["into"] = words.T @ d_inputs
        d_words = (d_inputs @ w["into"].transpose(0, 2, 1)).sum(0)
        for k in range(INPUT):
            grown["vectors"][:, k] = np.bincount(rows, d_words[owners, k], WORD_ROWS + RUN_ROWS)
        self._adapt(grown)

    def _adapt(self, grown: dict[str, np.ndarray]) -> None:
        """Adam, with its usual decay rates."""
        self.steps += 1
        for k, g in grown.items():
            mean, square = self.moments[k]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            scale = RATE * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            self.weights[k] -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def trained_network(docs: DataFrame, labels: DataFrame) -> Network | None:
    """Learn from a bounded sample of labelled documents; None if nothing is labelled.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1). For each label,
    SAMPLE_LABELS documents of up to SAMPLE_BYTES are chosen by a hash. Stops if a label has none.
    """
    usable = docs.where(F.octet_length("text").between(1, SAMPLE_BYTES)).select("doc_id", "text")
    known = labels.where("toxic in (0, 1)").join(usable.select("doc_id"), "doc_id")
    chosen = [known.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_LABELS) for k in (0, 1)]
    sample = usable.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").toPandas().sort_values("doc_id")
    kinds = [sample["text"][sample["toxic"] == k] for k in (0, 1)]
    if not all(map(len, kinds)):
        if labels.where("toxic in (0, 1)").isEmpty():
            return None
        raise ValueError(f"labels 0 and 1 both need documents of 1 to {SAMPLE_BYTES} bytes to learn from")
    rng, network = np.random.default_rng(11), Network()
    toxic = np.arange(BATCH_TEXTS) % 3 == 0
    for _ in range(BATCHES):
        network.learn(pa.array([kinds[int(k)].iloc[rng.integers(len(kinds[int(k)]))] for k in toxic]), toxic)
    network.moments = {}
    return network


def toxicity_scores(docs: DataFrame, network: Network | None) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; texts without words score 0.

    Without a network, as when nothing was labelled, every score is 0.
    """
    if network is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                yield pa.record_batch([part.column(0), pa.array(model.value.text_scores(part.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, from whose labels nothing is learnt."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, with a quarter of the labels held out for testing."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scores = toxicity_scores(docs, trained_network(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
