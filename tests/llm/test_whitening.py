"""Whitened embeddings against plain linear algebra on exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, component string"  # the last two clash with working columns


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "c") for k, v in enumerate(vectors)], SCHEMA)


def test_popcounts_give_exact_products():
    draw = np.random.default_rng(3)
    for low, high in ((-300, 300), (5, 6), (-(2**62), 2**62), (0, 2)):
        x = draw.integers(low, high, (131, 5))
        wide = x.astype(object)
        assert (whitening.cross_products(x) == wide.T @ wide).all()
    edge = np.array([[-(2**63), 0], [2**63 - 1, 7]])
    assert (whitening.cross_products(edge) == edge.astype(object).T @ edge.astype(object)).all()


def test_scores_have_unit_covariance_over_distinct_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = whitening.whiten(frame(spark, vectors + [vectors[0]] * 400 + odd)).collect()
    x = np.floor(np.array(vectors, float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    every = np.concatenate([x, np.repeat(x[:1], 400, axis=0)])
    assert len(rows) == 4 * len(every) and {r.n for r in rows} == {n}
    deviation = ((n * every - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r.deviation) == deviation[r.vec_id] for r in rows)
    got = np.zeros((len(every), 4))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
    first = [np.flatnonzero((every == d).all(axis=1))[0] for d in distinct]
    assert np.allclose(np.cov(got[first].T, bias=True), np.eye(4), atol=1e-9)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for k in range(4):
        want = (every - distinct.mean(axis=0)) @ directions[:, -1 - k] / np.sqrt(variances[-1 - k])
        assert np.allclose(got[:, k], want) or np.allclose(got[:, k], -want)
    explained = {r.component: r.explained for r in rows}
    assert [explained[k + 1] for k in range(4)] == pytest.approx((variances[::-1] / variances.sum())[:4])
    assert max(r.identity_error for r in rows) < 1e-9


def test_no_vectors_one_vector_and_huge_entries(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [None, []])).count() == 0
    alone = whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in alone] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 3
    huge = whitening.whiten(frame(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])).collect()
    assert len(huge) == 6 and all(r.whitened is not None for r in huge if r.component == 1)
