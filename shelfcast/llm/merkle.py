"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for each document.

Each source's documents are the leaves of a tree in which every node covers up to three; the
sources' roots are the leaves of one more such tree. Trees are cut into aligned subtrees of HEIGHT
levels. Spark builds each subtree in one task and stores its digests in van Emde Boas order: the
upper half of its levels first, then each subtree below, both laid out in the same way, so that a
path from leaf to root touches few memory blocks of any size. The subtrees' roots are the leaves of
the next tier, until one subtree is left. Proofs are read from the top tier down.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed
from shelfcast.llm.ordering import numbered, stored_in_order

#: Children of a node, and levels of a stored subtree below its root.
RUN, HEIGHT = 3, 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUBTREES = "tree string, block long, size long, nodes binary, digest string"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read the same."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a subtree are stored: for each level from the root, an address for each node."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    roots = np.arange(RUN ** (levels // 2)) * sum(map(len, lower)) + sum(map(len, upper))
    return upper + tuple((roots[:, None] + level).ravel() for level in lower)


def _height(size: int, most: int) -> int:
    """Levels below the root in the subtrees of a tree with so many leaves."""
    return next((h for h in range(most) if RUN**h >= size), most)


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def subtree(leaves: list[str], height: int) -> tuple[bytes, str]:
    """The stored nodes over up to RUN ** height leaves, and the digest at their root."""
    places = addresses(height + 1)
    stored = np.zeros((sum(map(len, places)), 32), np.uint8)
    for level in reversed(places):
        stored[level[: len(leaves)]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        root = leaves[0]
        leaves = [_digest(leaves[i : i + RUN]) for i in range(0, len(leaves), RUN)]
    return stored.tobytes(), root


def siblings(nodes: bytes, height: int, n_leaves: int) -> list[list[str]]:
    """For each leaf, the digests before and after it in its run, then those of the nodes above it."""
    stored = [nodes[i : i + 32].hex() for i in range(0, len(nodes), 32)]
    counts = [n_leaves]
    for _ in range(height):
        counts.append(-(-counts[-1] // RUN))
    above: list[list[str]] = [[]]
    for level, n in list(zip(addresses(height + 1), reversed(counts)))[1:]:
        row = [stored[a] for a in level[:n]]
        starts = [i - i % RUN for i in range(n)]
        above = [["".join(row[s:i]), "".join(row[i + 1 : s + RUN]), *above[i // RUN]] for i, s in enumerate(starts)]
    return above


def folded(leaf: str, path: list[str]) -> str:
    """The root that a leaf and the digests beside its path lead to."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = _digest([before, leaf, after])
    return leaf


def _in_blocks(leaves: DataFrame, height: int) -> DataFrame:
    return leaves.withColumn("block", F.floor(F.col("place") / RUN**height)).withColumn("place", F.col("place") % RUN**height)


def _build(rows: pd.DataFrame, height: int) -> pd.DataFrame:
    first = rows.iloc[0]
    nodes, root = subtree(list(rows.sort_values("place")["digest"]), _height(first["size"], height))
    return pd.DataFrame({"tree": [first["tree"]], "block": [first["block"]], "size": [first["size"]], "nodes": [nodes], "digest": [root]})


def tiers(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """Build the stored subtrees of many trees, a tier above the other.

    ``leaves`` has tree, place (from 0), size (the tree's number of leaves) and digest. A tree's
    root is the digest of its only subtree in its last tier, where size is at most RUN ** height.
    """
    found: list[DataFrame] = []
    most = RUN**height
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while not found or largest > 1:
        blocks = _in_blocks(leaves.select("tree", "place", "size", "digest"), height).groupBy("tree", "block")
        found.append(checkpointed(blocks.applyInPandas(lambda rows: _build(rows, height), _SUBTREES)))
        leaves = found[-1].where(F.col("size") > most).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / most).alias("size"), "digest")
        largest = -(-largest // most)
    return found


def _roots(found: list[DataFrame], height: int) -> DataFrame:
    whole = [tier.where(F.col("size") <= RUN**height).select("tree", "digest") for tier in found]
    for more in whole[1:]:
        whole[0] = whole[0].unionByName(more)
    return whole[0]


def _below(rows: pd.DataFrame, height: int) -> pd.DataFrame:
    """The path from each leaf of a subtree to the root of its whole tree."""
    row = rows.iloc[0]
    first = row["block"] * RUN**height
    n = min(RUN**height, row["size"] - first)
    paths = [path + list(row["above"]) for path in siblings(row["nodes"], _height(row["size"], height), n)]
    return pd.DataFrame({"tree": row["tree"], "block": first + np.arange(n), "above": paths})


def _paths_below(blocks: DataFrame, height: int) -> DataFrame:
    return blocks.groupBy("tree", "block").applyInPandas(lambda rows: _below(rows, height), "tree string, block long, above array<string>")


def _with_paths(found: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest subtrees with above, the digests beside the path from their roots to the top.

    ``tops`` has tree and above, what lies over each tree's own root.
    """
    passed = None
    for tier in reversed(found):
        last = tier.where(F.col("size") <= RUN**height).join(tops, "tree")
        inner = tier.where(F.col("size") > RUN**height)
        blocks = last if passed is None else last.unionByName(inner.join(passed, ["tree", "block"]).select(last.columns))
        passed = _paths_below(blocks, height)
    return blocks


def _prove(docs: pd.DataFrame, blocks: pd.DataFrame, height: int) -> pd.DataFrame:
    block = blocks.iloc[0]
    paths = siblings(block["nodes"], _height(block["size"], height), len(docs))
    whole = [paths[i] + list(block["above"]) for i in docs["place"]]
    return pd.DataFrame({
        "doc_id": docs["doc_id"],
        "source": docs["source"],
        "leaf": docs["digest"],
        "subroot": block["subroot"],
        "root": block["root"],
        "proof": whole,
        "folded_root": [folded(leaf, path) for leaf, path in zip(docs["copy"], whole)],
    })


def proven_documents(docs: DataFrame, copy: Column | None = None, fields: tuple[str, ...] = FIELDS, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of each document against its root.

    ``docs`` has doc_id (long), source and ``fields``; ``copy`` is the :func:`row_digest` of the
    copy's fields, by default of the document as it is. Returns doc_id, source, leaf, subroot (of
    the source), root (of the dataset), proof (before and after each node of the path, upwards, the
    digests of its run), folded_root (what the copy and the proof lead to) and verified.

    Leaves ascend by doc_id, null first, equal ids by digest; repeated rows are leaves of their own.
    A null source is a source, before all others. An empty table gives no rows.
    """
    leaf = row_digest(*fields)
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "source", leaf.alias("digest"), (leaf if copy is None else copy).alias("copy"))
    leaves = checkpointed(numbered(stored_in_order(leaves, "tree", "doc_id", "digest", "copy"), "tree"))
    found = tiers(leaves, height)
    subroots = _roots(found, height).withColumnRenamed("tree", "source_tree").withColumn("tree", F.lit("all"))
    subroots = checkpointed(numbered(stored_in_order(subroots, "source_tree"), "tree"))
    upper = tiers(subroots, height)
    root = _roots(upper, height).select("tree", F.col("digest").alias("root"))
    nothing = root.select("tree", F.array().cast("array<string>").alias("above"))
    paths = _paths_below(_with_paths(upper, nothing, height), height)
    tops = subroots.join(paths.withColumnRenamed("block", "place"), ["tree", "place"]).join(root, "tree")
    tops = checkpointed(tops.select(F.col("source_tree").alias("tree"), "above", F.col("digest").alias("subroot"), "root"))
    blocks = _with_paths(found, tops.select("tree", "above"), height).join(tops.drop("above"), "tree")
    schema = "doc_id long, source string, leaf string, subroot string, root string, proof array<string>, folded_root string"
    both = _in_blocks(leaves, height).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    proven = both.applyInPandas(lambda docs, blocks: _prove(docs, blocks, height), schema)
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove that each document belongs to the dataset, and detect copies that lost their line breaks.

    Every second document (by a checksum of its id) is checked in a copy without line breaks.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    joined = [F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else c for c in FIELDS]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(damaged, row_digest(*joined)).otherwise(row_digest(*FIELDS))
    return proven_documents(docs, copy).select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"), "folded_root", "verified")
