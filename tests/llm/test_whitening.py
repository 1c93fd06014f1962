"""Whitening against NumPy's eigenvectors of the exact covariance."""

import numpy as np
import pytest

from tessera.llm.qd import right_vectors
from tessera.llm.whitening import whitened


@pytest.mark.parametrize("name", ["random", "few rows", "equal values", "rank 3", "copied columns", "graded", "diagonal"])
def test_right_vectors(name):
    rng = np.random.default_rng(5)
    matrix = {
        "random": rng.normal(size=(90, 24)), "few rows": rng.normal(size=(9, 24)), "equal values": np.linalg.qr(rng.normal(size=(24, 24)))[0],
        "rank 3": rng.normal(size=(90, 3)) @ rng.normal(size=(3, 24)), "copied columns": np.repeat(rng.normal(size=(90, 12)), 2, 1),
        "graded": rng.normal(size=(90, 24)) * np.logspace(0, -8, 24), "diagonal": np.diag([3.0, 3, 2, 0, 2, 1e-3]),
    }[name]
    square = np.zeros((matrix.shape[1],) * 2)
    factor = np.linalg.qr(matrix, mode="r")
    square[: len(factor)] = factor
    values, vectors = right_vectors(square)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == np.linalg.matrix_rank(matrix)
    assert values == pytest.approx(want[: len(values)], rel=1e-6, abs=1e-13 * want[0])
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-9)
    assert matrix.T @ (matrix @ vectors) == pytest.approx(vectors * values, abs=1e-12 * want[0])


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    x = np.floor(64 * rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))).astype(int) + 1_000_000
    x[500:] = x[3]  # one vector makes up much of the table
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [None] * 12, "x"), (902, [], "x"), (903, [1, 2], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, n string")
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    for parts in (1, 20):
        got = sorted(whitened(vectors.repartition(parts), 5).collect(), key=lambda r: (r.vec_id, r.component))
        assert [(r.vec_id, r.component) for r in got] == [(i, k) for i in range(700) for k in range(1, 6)]
        own = np.array([r.whitened for r in got]).reshape(700, 5)
        want = (x - x.mean(axis=0)) @ directions[:, :5] / np.sqrt(values[:5])
        assert own * np.sign((own * want).sum(axis=0)) == pytest.approx(want, abs=1e-8)
        assert np.array([r.explained for r in got]).reshape(700, 5)[0] == pytest.approx(values[:5] / values.sum())
        assert {r.n for r in got} == {700} and max(r.identity_error for r in got) < 1e-9
        assert [r.deviation for r in got[::5]] == [sum((700 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, vector array<long>")
    assert whitened(same).count() == whitened(same.limit(0)).count() == 0
    assert whitened(same.limit(0)).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    line = whitened(spark.createDataFrame([(1, [5, 6]), (2, [7, 6])], "vec_id long, vector array<long>")).collect()
    assert sorted(r.whitened * r.component for r in line) == pytest.approx([-1, 1])
