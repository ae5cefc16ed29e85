"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

Every round sorts the waiting pieces and the open gaps by size across the cluster and gives each
gap, from the smallest up, the largest waiting piece that fits and that no smaller gap has taken.
That is the matching of brackets: in size order a piece opens a bracket and a gap closes one, so a
running depth finds the pairs without moving all rows through one task. Gaps then shrink and the
next round begins. The number of rounds hardly depends on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.llm.frames import checkpointed
from shelfcast.llm.tokens import SEQUENCE_TOKENS, tokenized_pieces

#: Pieces and gaps sorted by one task.
ROWS_PER_TASK = 100_000
#: New sequences are opened for all that waits after a round that placed a smaller share than this.
LEAST_PROGRESS = 0.02


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces of up to ``capacity`` tokens into as few sequences as best fit finds.

    ``pieces`` has doc_id, piece and length (1 to capacity), each (doc_id, piece) once; other
    columns are ignored. Returns doc_id, piece, sequence_id and offset. Offsets run without gaps
    from 0. An empty input gives an empty result.
    """
    pieces = checkpointed(pieces.select("doc_id", "piece", "length"))
    alone = F.col("length") > capacity // 2
    owner = F.concat_ws("-", "doc_id", "piece")
    placed = [pieces.where(alone).select("doc_id", "piece", "length", owner.alias("owner"))]
    gaps = pieces.where(alone & (F.col("length") < capacity)).select(
        owner.alias("owner"), (capacity - F.col("length")).alias("gap")
    )
    waiting = pieces.where(~alone)
    before = None
    for turn in count():
        n, tokens, largest = waiting.agg(F.count("*"), F.sum("length"), F.max("length")).first()
        if not n:
            break
        n_gaps, room = gaps.agg(F.count("*"), F.coalesce(F.sum("gap"), F.lit(0))).first()
        # Open what the waiting tokens need beyond the open gaps, or beyond all gaps once these
        # turn out too small for what is left.
        stuck = before is not None and n > (1 - LEAST_PROGRESS) * before
        new = max(0, -(-(tokens - room * (not stuck)) // capacity))
        before = n
        opened = pieces.sparkSession.range(new).select(
            F.concat_ws("-", F.lit(f"new{turn}"), "id").alias("owner"), F.lit(capacity).cast("long").alias("gap")
        )
        matched = _match(waiting, _slots(gaps.unionByName(opened), largest), n + n_gaps + new)
        placed.append(matched.where("is_piece and partner is not null").selectExpr("doc_id", "piece", "size as length", "partner as owner"))
        waiting = matched.where("is_piece and partner is null").selectExpr("doc_id", "piece", "size as length")
        gaps = matched.where("not is_piece").groupBy("owner").agg(F.sum(F.col("size") - F.coalesce("taken", F.lit(0))).alias("gap")).where("gap > 0")
    together = placed[0]
    for more in placed[1:]:
        together = together.unionByName(more)
    inside = Window.partitionBy("owner").orderBy(F.desc("length"), "doc_id", "piece")
    return together.select(
        "doc_id",
        "piece",
        F.xxhash64("owner").alias("sequence_id"),
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )


def _slots(gaps: DataFrame, largest: int) -> DataFrame:
    """Offer a gap that holds the largest waiting piece several times as that many equal slots."""
    times = F.greatest(F.lit(1), F.floor(F.col("gap") / largest)).cast("int")
    slot = F.explode(F.sequence(F.lit(1), F.col("count")))
    each = F.floor(F.col("gap") / F.col("count"))
    last = F.col("gap") - each * (F.col("count") - 1)
    return gaps.withColumn("count", times).select("owner", "gap", "count", slot.alias("slot")).select(
        "owner", "slot", F.when(F.col("slot") == F.col("count"), last).otherwise(each).cast("long").alias("size")
    )


def _match(waiting: DataFrame, slots: DataFrame, rows: int) -> DataFrame:
    """Pair pieces with slots; partner is the slot's owner, taken the length put into a slot."""
    both = waiting.selectExpr("true as is_piece", "length as size", "doc_id", "piece", "cast(null as string) as owner", "xxhash64(doc_id, piece) as tie").unionByName(
        slots.selectExpr("false as is_piece", "size", "cast(null as long) as doc_id", "cast(null as int) as piece", "owner", "xxhash64(owner, slot) as tie")
    )
    order = ["size", F.desc("is_piece"), "tie"]
    tasks = -(-rows // ROWS_PER_TASK)
    ranged = checkpointed(both.repartitionByRange(tasks, *order).sortWithinPartitions(*order))
    sums = dict(ranged.mapInArrow(_depth_change, "part int, change long").collect())
    parts = range(max(sums, default=0) + 1)
    before = [0, *accumulate(sums.get(p, 0) for p in parts)]

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        depth = before[min(part, len(before) - 1)]
        for batch in batches:
            opens = batch.column("is_piece").to_numpy(zero_copy_only=False)
            after = depth + np.cumsum(np.where(opens, 1, -1))
            if len(after):
                depth = int(after[-1])
            yield batch.append_column("level", pa.array(np.where(opens, after, after + 1), pa.int64()))

    level = Window.partitionBy("level").orderBy(*order)
    paired = ranged.mapInArrow(levels, StructType([*ranged.schema, StructField("level", LongType())])).select(
        "is_piece",
        "size",
        "doc_id",
        "piece",
        "owner",
        F.when(F.col("is_piece"), F.lead("owner").over(level)).alias("partner"),
        F.when(~F.col("is_piece") & F.lag("is_piece").over(level), F.lag("size").over(level)).alias("taken"),
    )
    return checkpointed(paired)


def _depth_change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    change = sum(2 * batch.column("is_piece").to_numpy(zero_copy_only=False).sum() - len(batch) for batch in batches)
    yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "change": pa.array([change], pa.int64())})


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents and say where each piece lies in the packed sequences."""
    pieces = checkpointed(tokenized_pieces(docs, tokenizer, capacity))
    return pieces.join(pack_pieces(pieces, capacity), ["doc_id", "piece"])


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids in order."""
    pieces = tokenized_pieces(docs, tokenizer, capacity, with_ids=True)
    places = pack_pieces(tokenized_pieces(docs, tokenizer, capacity), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.join(places, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    places = packed_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return places.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
