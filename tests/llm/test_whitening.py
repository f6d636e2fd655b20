"""Whitened embeddings against double-precision linear algebra."""

import math

import numpy as np
import pytest

from farebox.llm import spectrum
from farebox.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component int, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def test_result_is_white_and_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(300, 6)).astype(np.float32) * [3, 2, 1, .5, .2, .1]
    odd = [None, [], [1.0, None, 1, 1, 1, 1], [math.nan] * 6, [math.inf] * 6, [1e30] * 6, [1.0] * 5]
    rows = whiten(frame(spark, [*good, *odd]), components=4).toPandas()
    assert set(rows.vec_id) == set(range(300)) and len(rows) == 1200 and rows.identity_error.max() < 1e-9

    steps = np.floor(good.astype(np.float32).astype(float) * 1024)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - steps.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(rows.explained[:4], values[::-1][:4] / values.sum())
    total = [int(v) for v in steps.sum(axis=0)]
    assert all(int(r.deviation) == sum((300 * int(a) - b) ** 2 for a, b in zip(steps[r.vec_id], total)) for r in rows[:80].itertuples())


def test_large_entries_stay_exact(spark):
    rows = whiten(frame(spark, [[2.0 ** 40, 0], [2.0 ** 40 + 2 ** 20, 1]] * 3)).toPandas()
    assert len(rows) == 6 and np.allclose(np.abs(rows.whitened), 1)
    assert {int(v) for v in rows.deviation} == {9 * (2 ** 60 + 2 ** 20)}


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[1, 2]] * 5])
def test_without_variance_there_are_no_axes(spark, vectors):
    assert whiten(frame(spark, vectors)).count() == 0


def test_repeated_and_close_eigenvalues(spark):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(5, 5)))[0]
    assert [float(p.value) for p in spectrum.leading_eigenpairs(spark, np.diag([7, 7, 0, 3, 7]).astype(object), 9)] == pytest.approx([7, 7, 7, 3])
    close = np.array([[int(v) for v in r] for r in np.rint((turn * [9e9, 9e9 + 5, 4e9, 7, 8e9]) @ turn.T)], dtype=object)
    close = (close + close.T) // 2
    pairs = spectrum.leading_eigenpairs(spark, close @ close, 4)
    vectors = np.stack([p.vector for p in pairs])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    for p in pairs:
        exact = [int(x * 2 ** 60) for x in p.vector]
        image = (close @ close) @ np.array(exact, dtype=object)
        assert max(abs(a - p.value * b) for a, b in zip(image, exact)) / 2 ** 60 < float(p.value) * 1e-14
