"""Whitened components against NumPy's covariance, with odd vectors among them."""

import math

import numpy as np

from tallyframe.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_components_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    odd = [None, [], [None] * 6, [1.0] * 5 + [math.nan], [math.inf] * 6, [1.0] * 3, [1e300] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(0, vectors[0], "y"), (None, vectors[1], None)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 4).collect()
    x = np.floor(1024 * np.array([*vectors, vectors[0], vectors[1]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    exact = {i: sum(int(d) ** 2 for d in n * row - sums) for i, row in enumerate(x[:300])}
    for r in got:
        if r.vec_id is not None:
            k = -r.component
            want = (x[r.vec_id] - sums / n) @ axes[:, k] / math.sqrt(values[k])
            assert abs(abs(r.whitened) - abs(want)) < 1e-6 and r.deviation == exact[r.vec_id]
            assert abs(r.explained - values[k] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "")], [(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_huge_entries_stay_exact(spark):
    rows = [(1, [1e9, 0.0], ""), (2, [-1e9, 1.0], ""), (3, [0.0, 2.0], "")]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect() if r.component == 1}
    assert abs(got[1].whitened + got[2].whitened) < 1e-6 and got[3].deviation == 9 * 1024**2
