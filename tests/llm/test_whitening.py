"""Whitened embeddings against numpy on the whole matrix. The small vectors are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetspark.llm import whitening


def check(rows, vectors: list[tuple[int, list[float]]], components: int = 16) -> None:
    """Compare with the definition; the sign of each component is free."""
    x = np.array([[int(np.floor(float(c) * 64)) + 1_000_000 for c in v] for _, v in vectors])
    fit = np.unique(x, axis=0)
    n, centred = len(fit), (x - fit.mean(0))
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    found = {}
    for r in rows:
        found.setdefault(r.component, {}).setdefault(r.vec_id, []).append(r)
    assert sorted(found) == list(range(1, min(components, x.shape[1]) + 1))
    for k, by_id in found.items():
        want = centred @ turn[:, k - 1] / np.sqrt(values[k - 1])
        pairs = [(by_id[i][0], w) for (i, _), w in zip(vectors, want)]
        sign = np.sign(sum(r.whitened * w for r, w in pairs))
        assert sum(map(len, by_id.values())) == len(vectors)
        for (r, w), row in zip(pairs, x):
            assert r.whitened * sign == pytest.approx(w, abs=1e-6)
            assert r.n == n and r.explained == pytest.approx(values[k - 1] / values.sum()) and r.identity_error < 1e-9
            assert r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, fit.sum(0)))


def test_equals_numpy(spark, odd):
    table = pq.read_table(os.path.join(odd, "embeddings.parquet")).to_pylist()
    good = [(r["vec_id"], r["embedding"]) for r in table
            if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    check(whitening.whitened_embeddings(spark, odd).collect(), good)


def test_many_blocks_repeated_and_odd_rows(spark, tmp_path):
    """Two blocks of distinct vectors, one vector that fills a third of the rows, and rows that don't count."""
    made = np.random.default_rng(3).normal(size=(5000, 4)) * [9, 5, 2, 1]
    good = [(i, v.tolist()) for i, v in enumerate(made)] + [(10_000 + i, [0.5, 1.0, 0.0, -2.0]) for i in range(2500)]
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 2.0, 3.0]), (-4, [float("nan")] * 4), (-5, [float("-inf"), 0.0, 0.0, 0.0]), (-6, [1.0, 2.0])]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = [(i, np.float32(v)) for i, v in good]
    check(whitening.whitened_embeddings(spark, str(tmp_path)).collect(), exact, components=4)


def test_nothing_to_whiten(spark):
    kind = "vec_id long, x array<long>"
    for rows in ([], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]):
        assert whitening.whiten(spark.createDataFrame(rows, kind)).collect() == []


def test_deviations_beyond_a_long():
    assert whitening.deviations(np.array([[1 << 40, 0], [3, 4]]), 1 << 20, np.array([0, 0])) == [None, 25 << 40]
