"""Whitening against numpy's eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from ledgermatch.llm import whitening
from ledgermatch.llm.jacobi_davidson import largest_eigenpairs, minres

SCHEMA = "vec_id long, embedding array<float>, component string, x int"  # the last columns clash with the operator's own


@pytest.mark.parametrize("size", [1, 3, 6, 64, 200])
@pytest.mark.parametrize("kind", ["flat", "falling", "two directions", "none"])
def test_eigenpairs_reach_double_precision(size, kind):
    rows = np.random.default_rng(size).standard_normal((3000, size))
    if kind == "falling":
        rows = rows / np.arange(1, size + 1) ** 0.5
    if kind == "two directions":
        rows = rows[:, :1] * np.arange(size) + rows[:, -1:]
    whole = rows.T @ rows / len(rows) * (kind != "none")
    values, axes = largest_eigenpairs(lambda block: whole @ block, size, 4)
    expected = np.linalg.eigvalsh(whole)[::-1][:4]
    assert np.allclose(values, expected, rtol=0, atol=1e-13 * max(expected[0], 1e-300))
    assert np.abs(whole @ axes - axes * values).max() <= 1e-12 * expected[0]
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13


def test_minres_solves_indefinite_systems():
    draw = np.random.default_rng(0)
    whole = np.diag(np.r_[np.arange(-5.0, 0), np.arange(1.0, 16)])
    right = draw.standard_normal((20, 3))
    assert np.allclose(whole @ minres(lambda block: whole @ block, right, 25, 1e-12), right)


@pytest.mark.parametrize("direct", [0, 64])
def test_rows_equal_plain_whitening(spark, monkeypatch, direct):
    monkeypatch.setattr(whitening, "DIRECT_PARTS", direct)
    vectors = (np.random.default_rng(1).standard_normal((400, 12)) * np.arange(12, 0, -1) + 30).astype(np.float32)
    rows = [(i, v.tolist(), "a", 0) for i, v in enumerate(vectors)]
    rows += [rows[7], (None, rows[8][1], None, None), (1000, rows[9][1], None, None)]  # counted once in the fit
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    frame = spark.createDataFrame(rows + [(2000 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    found = whitening.whitened_embeddings(frame).collect()
    assert len(found) == 4 * len(rows)
    x = np.floor(vectors.astype(float) * 256)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        own = {r.vec_id: r for r in found if r.component == k}
        white = (x - sums / n) @ axes[:, -k] / values[-k] ** 0.5
        ours = np.array([own[i].whitened for i in range(n)])
        assert np.allclose(ours * np.sign(ours[0] * white[0]), white, atol=1e-9)
        assert all(own[i].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(n))
        assert np.isclose(own[0].explained, values[-k] / values.sum(), rtol=1e-9) and own[0].n == n
        assert own[0].identity_error < 1e-9 and own[1000].whitened == own[9].whitened


def test_vectors_with_little_or_no_variance(spark):
    one = [(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]
    for rows in ([], one, [(1, [], "", 0)], [(1, None, "", 0)]):
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []
    short = whitening.whitened_embeddings(spark.createDataFrame([*one, (3, [5.0], "", 0)], SCHEMA)).collect()
    assert len(short) == 3 and {r.component for r in short} == {1}
    assert np.allclose([abs(r.whitened) for r in short], 1)  # two different vectors, one on each side of the mean
