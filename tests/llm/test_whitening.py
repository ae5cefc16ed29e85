"""Whitened vectors against numpy, and vectors that can't be whitened."""

import numpy as np
import pytest

from shelfcast.llm import whitening

SCHEMA = "vec_id long, embedding array<double>"


def test_components_equal_those_of_a_plain_decomposition(spark):
    data = np.random.default_rng(3)
    vectors = data.normal(0, 1, (300, 5)) * [5, 4, 3, 2, 1] + 50
    vectors = np.vstack([vectors, np.tile(vectors[0], (200, 1))])
    got = whitening.whitened_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA), 4).toPandas()
    steps = np.floor(vectors * 64).astype(int) + 1_000_000
    fit = np.unique(steps, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    want = (steps - fit.mean(0)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(got.pivot(index="vec_id", columns="component", values="whitened")), np.abs(want), atol=1e-8)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:0:-1] / values.sum())
    assert list(got.query("component == 1").sort_values("vec_id")["deviation"]) == ((steps * len(fit) - fit.sum(0)) ** 2).sum(1).tolist()
    assert got["n"].eq(len(fit)).all() and got["identity_error"].max() < 1e-9


def test_vectors_with_gaps_are_left_out(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 3.0]), (None, [2.0, 1.0]), (None, [2.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, []), (8, [1.0])]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r["vec_id"]) for r in got) == sorted(["1", "2", "None", "None"] * 2)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_tell_apart_gives_no_rows(spark, rows):
    assert whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
