"""Merkle proofs against plain trees, whole subtrees, and copies that differ."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import merkle

FIELDS = ("doc_id", "source", "text")
SCHEMA = "doc_id long, source string, text string"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def plain(rows):
    """Each row with its source's root, the dataset's root and the siblings on its path."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, levels([leaf(r) for r in own])))
    top = levels([tree[-1][0] for _, tree in trees])
    for at, (own, tree) in enumerate(trees):
        for place, row in enumerate(own):
            path = []
            for nodes, i in ((tree, place), (top, at)):
                for level in nodes[:-1]:
                    path += ["".join(level[i - i % 3 : i]), "".join(level[i + 1 : i - i % 3 + 3])]
                    i //= 3
            yield row[0], leaf(row), tree[-1][0], top[-1][0], path


def key(row):
    return tuple(map(str, row))


@pytest.mark.parametrize("height", [1, 2, 6])
def test_proofs_equal_those_of_plain_trees(spark, height):
    """Low subtrees make several tiers, as a large table does."""
    rows = [(i, "hot", f"text {i}\n") for i in range(40)] + [(i, f"s{i}", "é") for i in range(12)]
    rows += [(7, None, None), (7, None, None), (None, None, ""), (None, "hot", "x" * 100_000)]
    got = merkle.proven_documents(spark.createDataFrame(rows, SCHEMA), fields=FIELDS, height=height).collect()
    assert all(r["verified"] for r in got)
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got), key=key) == sorted(plain(rows), key=key)


def test_a_changed_copy_is_found(spark):
    docs = spark.createDataFrame([(i, "s", f"line\n{i}" if i % 3 else f"line {i}") for i in range(10)], SCHEMA)
    copy = merkle.row_digest("doc_id", "source", F.replace("text", F.lit("\n"), F.lit("")))
    got = {r["doc_id"]: r["verified"] for r in merkle.proven_documents(docs, copy, FIELDS).collect()}
    assert got == {i: i % 3 == 0 for i in range(10)}


def test_addresses_keep_each_half_together():
    whole = merkle.addresses(4)
    assert sorted(a for level in whole for a in level) == list(range(40))
    below_first = {whole[2][0], *whole[3][:3]}
    assert {*whole[0], *whole[1]} == set(range(4)) and below_first == set(range(4, 8))
