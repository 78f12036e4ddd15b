"""Whitened vectors are uncorrelated, and their components are the covariance's eigenvectors."""

import numpy as np
import pytest

from larder.llm.whitening import fit_whitening, refined_eigenvectors, whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, row string, whitened int"


def with_eigenvalues(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        np.arange(1.0, 41),
        1 + 1e-10 * np.arange(30),
        np.concatenate([1 + 1e-9 * np.arange(10), 5 + 1e-12 * np.arange(5), [5.1, 9]]),
        np.ones(8),
        np.zeros(6),
        np.geomspace(1e-9, 1e3, 20),
        np.array([3.0]),
    ],
)
def test_eigenvectors_in_double_precision(values):
    matrix = with_eigenvalues(values)
    found, axes = refined_eigenvectors(matrix)
    scale = max(values.max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * scale)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-13 * scale


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 12)) * np.arange(1, 13) + 50) @ rng.standard_normal((12, 12))
    vectors[:, 11] = 3  # a dimension without variance
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    bad = [None, [], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12, [1.0] * 5]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(bad)] + [rows[0], (None, rows[1][1], None, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(table, 12)
    found = whiten(table, model).select("row.*", "whitened").toPandas()
    assert model.count == len(found) == 402
    parts = np.array(found.iloc[:, -1].tolist(), float)
    assert np.isnan(parts[:, 11]).all() and model.variances[11] == 0
    assert np.abs(np.cov(parts[:, :11].T, bias=True) - np.eye(11)).max() < 1e-9 and model.identity_error < 1e-9
    assert abs(model.explained.sum() - 1) < 1e-12


def test_components_equal_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((90, 40)) * np.linspace(20, 90, 40)).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)] + [(500, None, "x", 1), (501, [None] * 40, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "long"))
    found = whitened_components(table).toPandas().sort_values(["component", "vec_id"])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    assert len(found) == 90 * 32 and set(found["n"]) == {90} and found["identity_error"].max() < 1e-9
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert found["deviation"].tolist() == exact * 32
    assert np.allclose(found["explained"].to_numpy()[::90], values / np.trace(centred.T @ centred / n), rtol=1e-9)
    parts = found["whitened"].to_numpy().reshape(32, 90).T
    expected = centred @ axes / np.sqrt(values)
    assert np.allclose(parts * np.sign(parts[0]), expected * np.sign(expected[0]), atol=1e-8)


def test_deviations_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(1, [2**40]), (2, [-(2**40)]), (3, [5])], "vec_id long, embedding array<long>")
    assert {r.vec_id: r.deviation for r in whitened_components(table).collect()} == {1: None, 2: None, 3: 100}


def test_takes_empty_and_single_row_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(empty) is None and whitened_components(empty).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], "x", 1)], SCHEMA)
    assert whiten(one, fit_whitening(one)).first()["whitened"] == [None, None]
