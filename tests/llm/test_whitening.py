"""Whitening, compared with numpy's own decomposition and exact integer sums; all vectors are made up."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm.whitening import polar_factor, principal_directions, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
@pytest.mark.parametrize("kind", ["spread", "clustered", "low rank", "scalar", "diagonal"])
def test_directions_are_eigenvectors(size, kind):
    rng = np.random.default_rng(size)
    q = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = {
        "spread": rng.uniform(0.1, 9, size),
        "clustered": np.where(np.arange(size) % 2, 2.0, 2.0 + 1e-9 * np.arange(size)),
        "low rank": np.where(np.arange(size) < 3, 5.0, 0.0),
        "scalar": np.full(size, 3.0),
        "diagonal": np.arange(size, dtype=float),
    }[kind]
    matrix = np.diag(values) if kind == "diagonal" else q @ np.diag(values) @ q.T
    found, vectors = principal_directions(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-12 * max(values.max(), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values.max(), 1))


def test_polar_factor_has_signs_of_eigenvalues():
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((5, 5)))[0]
    values = np.array([4.0, 1e-9, -2.0, -1e-6, 7.0])
    assert np.allclose(polar_factor(q @ np.diag(values) @ q.T), q @ np.diag(np.sign(values)) @ q.T, atol=1e-6)


def _usable(vector, width):
    return vector is not None and len(vector) == width and all(x is not None and math.isfinite(x) for x in vector)


def test_whitening_matches_plain_numbers(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.standard_normal((300, 6)) @ rng.standard_normal((6, 20)) * 0.2 + rng.standard_normal((300, 20)) * 0.05]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [0.5] * 3, [1e30] * 20]
    rows = [(i, v, "extra") for i, v in enumerate(vectors + odd)] + [(3, vectors[3], "again"), (None, vectors[4], None), (900, vectors[5], None)] * 3
    out = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components=16).collect()
    kept = [(i, v) for i, v, _ in rows if _usable(v, 20) and abs(v[0]) < 2**40]
    assert len(out) == 16 * len(kept)
    whole = {i: [math.floor(64 * x) + 1_000_000 for x in v] for i, v in kept}
    fit = sorted({tuple(v) for v in whole.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    centred = np.array(fit, dtype=float) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    by_component = defaultdict(list)
    for r in out:
        assert r.n == n
        assert r.deviation == sum((n * x - s) ** 2 for x, s in zip(whole[r.vec_id], sums, strict=True))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        want = (np.array(whole[r.vec_id]) - np.array(sums) / n) @ directions[:, r.component - 1] / np.sqrt(values[r.component - 1])
        by_component[r.component].append((r.whitened, want))
    for pairs in by_component.values():
        got, want = np.array(pairs).T
        assert np.allclose(got, want, atol=1e-7) or np.allclose(got, -want, atol=1e-7)


def test_nothing_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(1, [0.5, 1.0], None), (2, [0.5, 1.0], None)], SCHEMA)
    assert whiten(same).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whiten(same).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    far = spark.createDataFrame([(1, [1e10, 0.0], None), (2, [-1e10, 1.0], None)], SCHEMA)
    found = whiten(far).collect()
    assert [r.deviation for r in found] == [None, None] and all(abs(abs(r.whitened) - 1) < 1e-9 for r in found)
