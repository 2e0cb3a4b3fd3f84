"""Whitening against the eigenvectors of a plain covariance, on small made-up vectors."""

import numpy as np
import pytest
from loadwright.llm import whitening
from pyspark.sql import functions as F


def whitened(spark, rows, components=16):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("component", F.lit("x"))
    return whitening.whiten(df, ["vec_id"], components=components).select("row.vec_id", "*").drop("row").collect()


@pytest.mark.parametrize(("count", "size"), [(200, 6), (4, 7), (30, 1)])
def test_agrees_with_the_plain_version(spark, count, size):
    rows = np.random.default_rng(count).normal(0, 2, size=(count, size)).astype(np.float32) * np.arange(1, size + 1, dtype=np.float32)
    table = [(i, x.tolist()) for i, x in enumerate(rows)]
    table += [(900, table[0][1]), (901, None), (902, [None] * size), (903, [float("nan")] * size), (904, [float("inf")] * size), (905, []), (906, [1.0] * (size + 1))]
    got = whitened(spark, table)
    grid = np.floor(64 * rows.astype(np.float64)) + 1_000_000
    fit = np.unique(grid, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(size, size))
    kept = min(16, size, len(fit) - 1)
    values, axes = values[::-1][:kept], axes[:, ::-1][:, :kept]
    assert {r.vec_id for r in got} == {*range(count), 900} and len(got) == (count + 1) * kept
    expected = (grid - fit.mean(axis=0)) @ axes / np.sqrt(values)
    for k in range(kept):
        own = {r.vec_id: r for r in got if r.component == k + 1}
        mine = np.array([own[i].whitened for i in range(count)])
        assert np.allclose(mine * np.sign(mine[0] * expected[0, k]), expected[:, k], atol=1e-6)
        assert own[900].whitened == own[0].whitened
        assert own[0].explained == pytest.approx(values[k] / np.trace(np.cov(fit.T, bias=True).reshape(size, size)), rel=1e-9)
    assert got[0].identity_error < 1e-9 and got[0].n == len(fit)
    sums = fit.sum(axis=0).astype(int).tolist()
    assert all(r.deviation == sum((len(fit) * int(x) - s) ** 2 for x, s in zip(grid[r.vec_id], sums, strict=True)) for r in got if r.vec_id < 900)


def test_equal_and_missing_variances(spark):
    corners = [(i, [float(i & 1), float(i >> 1 & 1), float(i >> 2), 5.0]) for i in range(8)]
    got = whitened(spark, corners)
    assert {r.component for r in got} == {1, 2, 3} and {round(r.explained, 12) for r in got} == {round(1 / 3, 12)}
    assert got[0].identity_error < 1e-9
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert whitened(spark, []) == []


def test_close_roots_are_told_apart():
    matrix = np.diag([10**12 + 1, 10**12, 10**12 - 1, 7, 0]).astype(object)
    values, axes = whitening.principal_components(matrix, 5)
    assert [round(float(x - 10**12), 6) for x in values[:3]] == [1, 0, -1] and len(values) == 4
    assert np.allclose(np.abs(axes.astype(float)[:3, :3]), np.eye(3), atol=1e-12)


def test_sums_of_large_numbers_are_exact():
    points = np.array([[2**61, -(2**61)], [3, 2**40]], np.int64)
    assert whitening._products(points)[1, 2] == -(2**122) + 3 * 2**40
