"""Whitened vectors against NumPy, and exact sums against Python's own numbers."""

import math
import random

import numpy as np
import pytest

from shiftframe.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n int, row string"
ODD = [None, [], [0.5], [None, 1.0, 2.0, 3.0], [math.nan, 1.0, 2.0, 3.0], [math.inf, 0.0, 0.0, 0.0], [1e300, 0.0, 0.0, 0.0]]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def by_vector(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


@pytest.mark.parametrize("scale, offset", [(1024, 100_000), (2 ** 31, 7)])
def test_equals_numpy_and_is_exact(spark, scale, offset):
    rng = random.Random(5)
    good = [[rng.gauss(0, 1), rng.gauss(3, 2), rng.gauss(0, 0.1), rng.random()] for _ in range(300)]
    good += good[:40]
    got = by_vector(whiten(table(spark, good + ODD), components=3, scale=scale, offset=offset))
    assert sorted(got) == list(range(len(good)))
    grid = [[math.floor(scale * c) + offset for c in v] for v in good]
    n, sums = len(grid), [sum(c) for c in zip(*grid)]
    x = np.array(grid, dtype=float)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for i, row in enumerate(grid):
        assert {int(r.deviation) for r in got[i].values()} == {sum((n * c - s) ** 2 for c, s in zip(row, sums))}
        for k in (1, 2, 3):
            r = got[i][k]
            assert r.n == n and r.identity_error < 1e-9
            assert r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
            assert abs(r.whitened) == pytest.approx(abs(centred[i] @ axes[:, -k]) / values[-k] ** 0.5, abs=1e-6)


def test_equal_vectors_have_no_axes(spark):
    rows = whiten(table(spark, [[1.0, 2.0]] * 5), components=8).collect()
    assert {(r.component, r.whitened, r.deviation, r.explained) for r in rows} == {(1, None, 0, 0.0), (2, None, 0, 0.0)}
    assert len(rows) == 10


def test_no_usable_vector(spark):
    assert whiten(table(spark, ODD[:2]), keep=["vec_id", "row"]).collect() == []
    assert whiten(table(spark, ODD).limit(0)).collect() == []
