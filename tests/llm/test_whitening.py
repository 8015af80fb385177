"""Whitened vectors against a dense decomposition."""

import numpy as np

from tradeledger.llm.whitening import largest_eigenpairs, minres, whitened_vectors


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")


def test_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((700, 12)) * np.linspace(0.2, 3, 12) + 5).astype("f4")
    x[50:90] = x[3]
    odd = [None, [], [1.0] * 5, [float("nan")] * 12, [float("inf")] * 12, [None] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(-1 - i, v, None) for i, v in enumerate(odd)]
    found = whitened_vectors(frame(spark, rows), components=9).toPandas()
    steps = np.floor(64 * x.astype("f8")).astype("i8") + 1_000_000
    n, apart = len(x), steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    values, vectors = values[::-1][:9], vectors[:, ::-1][:, :9]
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[range(n)].to_numpy()
    expected = apart @ vectors / np.sqrt(values)
    assert len(found) == n * 9 and set(found.n) == {n}
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert found.identity_error.max() < 1e-12
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained,
                       values / np.square(apart).sum() * n, rtol=1e-10)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, steps.sum(axis=0))) for row in steps]
    assert found[found.component == 1].set_index("vec_id").deviation.loc[range(n)].tolist() == exact


def test_tables_without_variance_and_huge_entries(spark):
    assert whitened_vectors(frame(spark, [])).count() == 0
    assert whitened_vectors(frame(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")])).count() == 0
    two = whitened_vectors(frame(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 3.0], "")])).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.deviation, abs(round(r.whitened, 12))) for r in two] == [
        (1, 1, 64 ** 2, 1), (2, 1, 64 ** 2, 1)]
    huge = whitened_vectors(frame(spark, [(1, [3e38, 2.0], ""), (2, [1.0, 3.0], "")])).collect()
    assert {(r.deviation, abs(round(r.whitened, 6))) for r in huge if r.component == 1} == {(None, 1)}


def test_eigenpairs_of_a_matrix_larger_than_the_subspace():
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((400, 400)))[0]
    values = np.sort(rng.uniform(0, 1, 400) ** 4)[::-1]
    matrix = (turn * values) @ turn.T
    found, vectors = largest_eigenpairs(lambda x: matrix @ x, 400, 12, spare=4)
    assert np.allclose(found, values[:12], rtol=0, atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12


def test_side_by_side_systems():
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((30, 30))
    matrix += matrix.T
    wanted = rng.standard_normal((30, 4))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, wanted, 60, 1e-10), wanted, atol=1e-6)
