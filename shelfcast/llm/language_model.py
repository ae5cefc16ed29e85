"""Text quality by an interpolated modified Kneser-Ney model of runs in trusted text.

The model reads each text twice. Its characters show whether words are spelt as in trusted text. Its
words, each written as the one character that stands for its class, show whether words follow each
other as they do there. In both readings runs of ORDER characters are counted; the counts of shorter
runs are the numbers of different characters seen before them. Count tables are sharded by run and
joined to the runs of all documents. Limits are quantiles of trusted text of the same language and
length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed

#: Characters are 16-bit units, so a run fills a long. Texts begin after three zero units.
ORDER, UNIT_BITS = 4, 16
_PAD = "\0" * (ORDER - 1)
#: Runs whose probabilities are broadcast (12 bytes each); more are joined to groups of documents.
BROADCAST_RUNS = 4_000_000
GROUP_BYTES = 8 << 20
#: Words and marks. Those of up to SHORT letters have classes of their own, as far as there are
#: enough; the others belong to the class of their ending. Private characters stand for classes.
_WORD = re.compile(r"[^\W_]+|[^\w\s]+|_+")
SHORT, CLASSES, FIRST_CLASS = 3, 32, 0xE000
REMEMBERED_WORDS = 400_000
#: Bits of the filter that picks trusted documents before they are joined: 8 MB.
FILTER_BITS = 1 << 26
#: The share of trusted text of one language and length that stays below each of the two limits.
LIMIT_QUANTILE = 0.995
#: Lengths in characters at which limits change: the shorter texts are, the further they scatter.
LENGTHS = (100, 400)
#: Trusted texts that show this quantile. From fewer, the limit is their mean and so many standard
#: deviations, which covers it with 95 % confidence for the least number that sets a limit.
ENOUGH, LEAST, DEVIATIONS = 200, 20, 3.6


def _class(word: str) -> str:
    ending = word if len(word) <= SHORT else "-" + word[-2:]
    return chr(FIRST_CLASS + zlib.crc32(ending.lower().encode("utf-8", "surrogatepass")) % CLASSES)


class _Classes(dict):
    """The characters that stand for the words and marks between two spaces, worked out once."""

    def __missing__(self, piece: str) -> str:
        self[piece] = "".join(map(_class, _WORD.findall(piece)))
        return self[piece]

    def of(self, text: str) -> str:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return "".join(map(self.__getitem__, text.split()))


_classes = _Classes()


def readings(texts: list[str | None]) -> tuple[list[str | None], list[str | None]]:
    """The texts as they are, and as their words' classes."""
    return texts, [t and _classes.of(t) for t in texts]


def text_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a list of texts, one for each character, and where each text's runs begin."""
    units = np.frombuffer("".join(_PAD + (t or "") for t in texts).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    sizes = np.array([len((t or "").encode("utf-16-le", "surrogatepass")) // 2 if not (t or "").isascii() else len(t or "") for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    runs = units[ORDER - 1 :].copy()
    for k in range(1, ORDER):
        runs |= units[ORDER - 1 - k : len(units) - k] << np.uint64(UNIT_BITS * k)
    own = np.ones(len(runs), bool)
    ends = (starts + sizes + (ORDER - 1) * np.arange(len(texts)))[:-1]
    for k in range(ORDER - 1):
        own[ends + k] = False
    return runs[own].view(np.int64), np.append(starts, sizes.sum())


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[str | None]]]:
    """The texts of a batch, some megabytes at a time."""
    held: list[str | None] = []
    size = first = 0
    for i, text in enumerate(batch.column(column)):
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size > 1 << 20:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def run_counts(*parts: DataFrame) -> DataFrame:
    """How often each run occurs in both readings of the texts: run, and n, n1 and so on for each part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.Series] = []
        for batch in batches:
            for _, texts in _slices(batch, 0):
                codes, runs = pd.factorize(np.concatenate([text_runs(r)[0] for r in readings(texts)]))
                held.append(pd.Series(np.bincount(codes, minlength=len(runs)), runs))
                if len(held) == 32:
                    held = [pd.concat(held).groupby(level=0, sort=False).sum()]
                if len(held[0]) > 2_000_000:
                    yield from _counts(held)
                    held = []
        if held:
            yield from _counts(held)

    names = [f"n{k or ''}" for k in range(len(parts))]
    found = []
    for own, docs in zip(names, parts):
        counted = docs.select("text").mapInArrow(count, "run long, found long")
        found.append(counted.select("run", *((F.col("found") if name == own else F.lit(0).cast("long")).alias(name) for name in names)))
    return reduce(DataFrame.unionByName, found).groupBy("run").agg(*(F.sum(name).alias(name) for name in names))


def _counts(held: list[pd.Series]) -> Iterator[pa.RecordBatch]:
    total = pd.concat(held).groupby(level=0, sort=False).sum()
    for at in range(0, len(total), 100_000):
        part = total.iloc[at : at + 100_000]
        yield pa.record_batch({"run": pa.array(part.index.to_numpy(np.int64)), "found": pa.array(part.to_numpy(np.int64))})


def _discounts(counts: DataFrame) -> list[list[float]]:
    """What to take from each part's counts of 1, 2 and 3 or more, from how many runs have counts 1 to 4."""
    row = counts.agg(*(F.count_if(F.col(n) == k) for n in counts.columns[1:] for k in range(1, 5))).first()
    found = []
    for at in range(0, len(row), 4):
        n1, n2, n3, n4 = (max(1, x) for x in row[at : at + 4])
        y = n1 / (n1 + 2 * n2)
        found.append([min(k - 0.05, max(0.05, d)) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))])
    return found


def _discount(n: Column, by: list[float]) -> Column:
    return F.when(n == 1, by[0]).when(n == 2, by[1]).when(n > 2, by[2]).otherwise(0.0)


def run_probabilities(seen: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log probability of each run's last character after the others: run, and log_p, log_p1 and so on.

    ``seen`` lists the runs wanted; ``trusted`` has the :func:`run_counts` of the texts to learn from,
    and each of its parts gives a model. All models share the joins, so the runs are dealt out once.
    """
    names = trusted.columns[1:]
    parts = range(len(names))
    counts = [checkpointed(trusted)]
    for length in range(ORDER - 1, 0, -1):
        ending = F.col("run").bitwiseAND(F.lit((1 << UNIT_BITS * length) - 1))
        counts.append(checkpointed(counts[-1].groupBy(ending.alias("run")).agg(*(F.count_if(F.col(n) > 0).alias(n) for n in names))))
    p = None
    for length in range(1, ORDER + 1):
        own = counts[ORDER - length]
        discounts = [_discount(F.col(n), by) for n, by in zip(names, _discounts(own))]
        ending = F.col("run") if length == ORDER else F.col("run").bitwiseAND(F.lit((1 << UNIT_BITS * length) - 1))
        context = F.shiftrightunsigned("run", UNIT_BITS)
        totals = [F.nullif(F.sum(names[k]), F.lit(0)).alias(f"total_{k}") for k in parts]
        contexts = own.groupBy(context.alias("context")).agg(*totals, *(F.sum(discounts[k]).alias(f"freed_{k}") for k in parts))
        wanted = seen.select(ending.alias("run")).distinct().withColumn("context", context)
        found = wanted.join(own, "run", "left").join(contexts, "context", "left")
        direct = [F.coalesce((F.col(names[k]) - discounts[k]) / F.col(f"total_{k}"), F.lit(0.0)).alias(f"direct_{k}") for k in parts]
        left = [F.coalesce(F.col(f"freed_{k}") / F.col(f"total_{k}"), F.lit(1.0)).alias(f"left_{k}") for k in parts]
        found = found.select("run", *direct, *left)
        if p is None:
            found = found.withColumns({f"p_{k}": F.lit(2.0**-UNIT_BITS) for k in parts})
        else:
            shorter = F.col("run").bitwiseAND(F.lit((1 << UNIT_BITS * (length - 1)) - 1))
            found = found.join(p.withColumnRenamed("run", "shorter"), shorter == F.col("shorter"))
        p = found.select("run", *((F.col(f"direct_{k}") + F.col(f"left_{k}") * F.col(f"p_{k}")).alias(f"p_{k}") for k in parts))
    return p.select("run", *(F.log(f"p_{k}").cast("float").alias(f"log_p{k or ''}") for k in parts))


def _perplexities(texts: list[str | None], runs: np.ndarray, logs: np.ndarray) -> list[pa.Array]:
    """Log perplexity of each text's words and of its characters; ``runs`` is sorted and has all runs."""
    found = []
    for reading in reversed(readings(texts)):
        own, starts = text_runs(reading)
        codes, different = pd.factorize(own)
        sums = np.append(0, np.cumsum(logs[np.searchsorted(runs, different)].astype(float)[codes]))
        found.append(pa.array([(sums[a] - sums[b]) / (b - a) if b > a else None for a, b in zip(starts[:-1], starts[1:])], pa.float64()))
    return found


def log_perplexities(parts: list[DataFrame], seen: DataFrame, trusted: list[DataFrame]) -> DataFrame:
    """doc_id, log_perplexity for each word's class and spelling, that for each character.

    Each part of the documents is judged by a model of the trusted texts in the same place.
    ``seen`` has all runs of the documents. Both values are null for a text without words or characters.
    """
    table = checkpointed(run_probabilities(seen, run_counts(*trusted)))
    scored = _scored_with if table.count() <= BROADCAST_RUNS else _scored_in_groups
    return reduce(DataFrame.unionByName, (scored(docs, table.select("run", F.col(f"log_p{k or ''}").alias("log_p"))) for k, docs in enumerate(parts)))


_SCORES = "doc_id long, log_perplexity double, spelling double"


def _scored_with(docs: DataFrame, table: DataFrame) -> DataFrame:
    known = table.toArrow().sort_by("run")
    model = docs.sparkSession.sparkContext.broadcast((known["run"].to_numpy(), known["log_p"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _slices(batch, 1):
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), *_perplexities(texts, *model.value)], ["doc_id", "log_perplexity", "spelling"])

    return docs.select("doc_id", "text").mapInArrow(score, _SCORES)


def _scored_in_groups(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Send each group of documents the probabilities of the runs it holds."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = F.pmod(F.xxhash64("doc_id"), F.lit(size // GROUP_BYTES + 1)).alias("part")
    parts = docs.select(groups, "doc_id", "text")

    def held(rows: pa.Table) -> pa.Table:
        runs = pd.unique(np.concatenate([text_runs(r)[0] for r in readings(rows["text"].to_pylist())]))
        return pa.table({"part": pa.repeat(rows["part"][0], len(runs)), "run": runs})

    def score(rows: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("run")
        return pa.table([rows["doc_id"], *_perplexities(rows["text"].to_pylist(), own["run"].to_numpy(), own["log_p"].to_numpy())], ["doc_id", "log_perplexity", "spelling"])

    own = parts.groupBy("part").applyInArrow(held, "part long, run long").join(table, "run")
    return parts.groupBy("part").cogroup(own.groupBy("part")).applyInArrow(score, _SCORES)


def listed(ids: DataFrame) -> Column:
    """True for every doc_id of a list and for few others, by a filter whose size never grows.

    Rows that can't be in the list then need no shuffle to be told apart from those that are.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = ids.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, int(pmod(xxhash64(doc_id), {FILTER_BITS}L) & 63))").alias("bit"))
    found = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    known = ids.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def possible(at: pd.Series) -> pd.Series:
        return pd.Series((known.value[at.to_numpy() >> 6] >> (at.to_numpy() & 63) & 1).astype(bool))

    return possible(at)


def judged_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Perplexity of each document, the limit for its language and length, and whether it stays.

    ``docs`` has doc_id (unique), text and lang; ``trusted_ids`` has the doc_id of trusted ones.
    Returns doc_id, lang, log_perplexity, limit, spelling, spelling_limit and kept. Texts without words go. Each half of the documents
    is judged by a model of the other half's trusted texts, so that all of these are learnt from and
    all set limits, unaffected by having been learnt from. Where few of them have the same length,
    the limit is that of the language. In a language with too few of them, null included, all texts stay.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    # Labels grow with the documents, so this join deals out both sides at every size.
    trusted = docs.select("doc_id", "text").where(listed(trusted_ids)).join(trusted_ids.hint("merge"), "doc_id", "left_semi")
    # A task adds up the runs of all its texts, so few large tasks pass on far fewer rows than many small ones.
    trusted = trusted.coalesce(max(1, docs.rdd.getNumPartitions()))
    seen = checkpointed(run_counts(docs).select("run"))
    second = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    perplexities = log_perplexities([docs.where(~second), docs.where(second)], seen, [trusted.where(second), trusted.where(~second)])
    size = sum((F.length("text") >= n).cast("int") for n in LENGTHS).alias("size")
    scored = checkpointed(docs.select("doc_id", "lang", F.coalesce("lang", F.lit("")).alias("group"), size).join(perplexities, "doc_id"))
    sample = scored.join(trusted_ids, "doc_id", "left_semi")
    own = {}
    for measure in ("log_perplexity", "spelling"):
        cut, n = F.percentile_approx(measure, LIMIT_QUANTILE, 10_000), F.count(measure)
        own[measure] = F.when(n >= ENOUGH, cut).when(n >= LEAST, F.avg(measure) + DEVIATIONS * F.stddev(measure))
    by_size = sample.groupBy("group", "size").agg(*(limit.alias(f"near_{k}") for k, limit in own.items()))
    by_lang = sample.groupBy("group").agg(*(limit.alias(f"wide_{k}") for k, limit in own.items()))
    limit, spelling_limit = (F.coalesce(f"near_{k}", f"wide_{k}", F.lit(float("inf"))) for k in own)
    kept = F.coalesce((F.col("log_perplexity") <= limit) & (F.col("spelling") <= spelling_limit), F.lit(False))
    return scored.join(by_size, ["group", "size"], "left").join(by_lang, "group", "left").select(
        "doc_id", "lang", "log_perplexity", limit.alias("limit"), "spelling", spelling_limit.alias("spelling_limit"), kept.alias("kept")
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that people marked as good."""
    return labels.where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents read like the trusted ones of their language."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return judged_documents(docs, trusted_documents(spark.read.parquet(f"{source_dir}/labels.parquet")))
