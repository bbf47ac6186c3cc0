"""Whitened embeddings against numpy's eigenvectors and exact integer sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelrank.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def made_up_vectors(rows: int, size: int) -> np.ndarray:
    rnd = np.random.default_rng(3)
    return (rnd.normal(size=(rows, size)) * np.linspace(1, 0.01, size) + 0.3).astype(np.float32)


def test_components_variances_and_deviations(spark):
    vectors = made_up_vectors(500, 13)
    odd = [(900, None), (901, [float("nan")] * 13), (902, [math.inf] + [0.0] * 12), (903, [None] * 13), (904, [1.0]), (905, [])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in odd]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert sorted(set(found["vec_id"])) == list(range(500)) and len(found) == 500 * 8

    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1][:8], components[:, ::-1][:, :8]
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ components / np.sqrt(values)
    signs = np.sign((white * expected).sum(0))
    np.testing.assert_allclose(white * signs, expected, atol=1e-8)
    share = found.drop_duplicates("component").sort_values("component")["explained"]
    np.testing.assert_allclose(share, values / np.trace(covariance), rtol=1e-10)
    assert 0 <= found["identity_error"].iloc[0] < 1e-9 and found["identity_error"].nunique() == 1
    exact = {i: sum((500 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0))) for i, row in enumerate(x)}
    assert {i: int(d) for i, d in zip(found["vec_id"], found["deviation"])} == exact


def test_directions_without_variance_are_left_out(spark):
    line = [(i, [float(i), 2.0 * i, 0.5], "x") for i in range(20)] * 2
    found = whitening.whitened_components(spark.createDataFrame(line, SCHEMA)).toPandas()
    assert set(found["component"]) == {1} and len(found) == 40 and found["explained"].iloc[0] == pytest.approx(1)
    same = spark.createDataFrame([(1, [0.1, 0.2], "x"), (2, [0.1, 0.2], "x")], SCHEMA)
    assert whitening.whitened_components(same).count() == 0
    assert whitening.whitened_components(same.limit(0)).count() == 0


def test_deviations_beyond_64_bits_stay_exact():
    big = np.array([[3_000_000_007, -5_000_000_021, 1]], np.int64) * 1000
    assert int(whitening._square_sums(big)[0]) == sum(int(v) ** 2 for v in big[0])


def test_factor_and_rotation():
    rnd = np.random.default_rng(1)
    half = rnd.normal(size=(20, 6)) * [1e6, 1e3, 1, 1e-1, 1e-2, 1e-2]
    factor = whitening.pivoted_cholesky(half @ half.T)
    np.testing.assert_allclose(factor @ factor.T, half @ half.T, rtol=1e-9, atol=1e-3)
    columns = whitening.orthogonal_columns(factor)
    products = columns.T @ columns
    lengths = np.sqrt(products.diagonal())
    off = products / np.maximum(np.outer(lengths, lengths), 1e-300)
    assert np.abs(off - np.diag(off.diagonal())).max() < 1e-12
