"""The forward recursion against its definition, word counts, and what the states are worth."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import hidden_markov as hm

SCHEMA = "doc_id long, text string"


def test_likelihoods_equal_those_word_by_word(monkeypatch):
    monkeypatch.setattr(hm, "STRETCH", 7)
    data = np.random.default_rng(4)
    start, *move = data.dirichlet(np.ones(3), 4)
    emit = data.dirichlet(np.ones(9), 3).T
    counts = np.array([1, 7, 8, 50, 2, 21])
    codes = data.integers(0, 9, counts.sum())
    want = []
    for end, n in zip(np.cumsum(counts), counts):
        now = start * emit[codes[end - n]]
        for code in codes[end - n + 1 : end]:
            now = now @ np.array(move) * emit[code]
        want.append(math.log(now.sum()))
    assert np.allclose(hm.log_likelihoods(codes, counts, start, np.array(move), emit), want)


def test_expected_counts_add_up():
    words, counts = hm.hashed_words([b"a b c " * 50, None, b"d"])
    expected = hm.States.untrained().expected(words, counts)
    assert list(counts) == [151, 1, 2]
    assert math.isclose(expected[: hm.BUCKETS].sum(), 154)
    pieces = sum(-(-n // hm.SEGMENT) for n in counts)
    assert math.isclose(expected[-1].sum(), pieces) and math.isclose(expected[hm.BUCKETS : -1].sum(), 154 - pieces)


def test_words_are_parted_by_white_space_and_lower_cased():
    one, counts = hm.hashed_words([b"  The\tCAT\x0bsat. ", "É the".encode(), b""])
    two, _ = hm.hashed_words([b"the cat sat.", "É\nTHE ".encode(), None])
    assert list(counts) == [4, 3, 1] and list(one) == list(two) and len(set(one)) == 5


def test_states_learn_languages_and_base_counts_words(spark):
    """Two made-up languages: once the states know the language, its words are likelier."""
    draw = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "xy"]
    rows = [(i, " ".join(draw.choices(tongues[i % 2], k=80))) for i in range(300)]
    rows += [(300, None), (301, ""), (301, ""), (None, "x1 unseen"), (304, "y1 " * 30_000)]
    held_out = F.col("doc_id") % 5 == 4
    got = hm.scored_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), ~held_out).collect()
    assert len(got) == len(rows)
    learnt = Counter(w for i, t in rows if i is not None and i % 5 != 4 for w in [*(t or "").split(), ""])
    n, v = sum(learnt.values()), len(learnt)
    texts = {str(i): (t or "").split() + [""] for i, t in rows}
    for r in got:
        words = texts[str(r["doc_id"])]
        assert (r["n_tokens"], r["train_tokens"], r["n_known"]) == (len(words), n, sum(w in learnt for w in words))
        assert math.isclose(r["base_score"], sum(math.log10((learnt[w] + 1) / (n + v + 1)) for w in words))
    new = [r for r in got if r["doc_id"] and r["doc_id"] < 300 and not r["learnt"]]
    assert len(new) == 60 and all(r["score"] > r["base_score"] + 15 for r in new)  # 80 words, nearly twice as likely each


def test_states_come_from_the_whole_text(spark, monkeypatch):
    rounds = []
    from_counts = hm.States.from_counts
    monkeypatch.setattr(hm.States, "from_counts", lambda counts: rounds.append(counts) or from_counts(counts))
    docs = spark.createDataFrame([(i, f"w{i} a b") for i in range(100)], SCHEMA)
    hm.trained_states(docs)
    assert math.isclose(rounds[-1][: hm.BUCKETS].sum(), 400)  # three words and the end of each text
    assert math.isclose(rounds[-1][-1].sum(), 100)


def test_without_training_text_nothing_is_known(spark):
    got = hm.scored_documents(spark.createDataFrame([(1, "a b"), (2, None)], SCHEMA), F.lit(False)).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"], abs(r["score"]) < 1e-9) for r in got} == {(1, 3, 0, 0.0, True), (2, 1, 0, 0.0, True)}
