"""Whitening against numpy's eigenvalues and exact integers, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plancraft.llm.whitening import complete, fit, identity_error, largest_roots, polynomials_modulo, primes_for, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)


def whitened(frame, model):
    rows = frame.select("vec_id", whiten(F.col("embedding"), model).alias("w")).select("vec_id", "w.*")
    return rows, {r["vec_id"]: r for r in rows.collect()}


def test_equals_numpy(spark):
    draws = np.random.default_rng(1).normal(size=(400, 9)) * np.arange(1, 10)
    vectors = draws.tolist() + [draws[0].tolist()] * 3
    odd = [None, [], [1.0], [None] * 9, [math.nan] * 9, [math.inf] * 9, [1e300] * 9]
    frame = complete(table(spark, vectors + odd))
    model = fit(frame, components=5)
    rows, got = whitened(frame, model)
    assert set(got) == set(range(len(vectors))) and model.n == len(vectors)

    grid = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    assert model.eigenvalues == pytest.approx(values, rel=1e-12)
    expected = (grid - grid.mean(axis=0)) @ axes / np.sqrt(values)
    actual = np.array([got[i]["whitened"] for i in range(len(vectors))])
    assert np.abs(np.abs(actual) - np.abs(expected)).max() < 1e-9
    far = ((len(grid) * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[i]["deviation"]) for i in range(len(vectors))] == far.tolist()
    assert identity_error(rows) < 1e-9


def test_equal_eigenvalues_and_flat_directions(spark):
    # Three directions with the same variance, one that repeats another, one without any.
    corners = [[a, b, c, c, 7.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    frame = table(spark, corners)
    model = fit(frame)
    assert model.explained == pytest.approx([0.5, 0.25, 0.25])
    assert identity_error(whitened(frame, model)[0]) < 1e-12


def test_entries_of_any_size_sum_exactly(spark):
    vectors = [[float(2**50), 1.0], [-float(2**50), 2.0], [3.0, -float(2**49)]]
    frame = table(spark, vectors)
    _, got = whitened(frame, fit(frame))
    grid = [[int(64 * x) for x in v] for v in vectors]
    sums = [sum(c) for c in zip(*grid)]
    # Beyond 38 digits no decimal holds the sum; these stay below.
    assert [int(got[i]["deviation"]) for i in range(3)] == [sum((3 * x - s) ** 2 for x, s in zip(g, sums)) for g in grid]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    frame = complete(table(spark, vectors))
    model = fit(frame)
    rows, got = whitened(frame, model)
    assert all(r["whitened"] == [] and r["deviation"] == 0 for r in got.values())
    assert identity_error(rows) == 0


def test_polynomial_and_roots():
    matrix = np.array([[0, 0, 1, 0], [0, 5, 0, 2], [1, 0, 3, 0], [0, 2, 0, 4]], object)
    primes = primes_for(1 << 40)
    expected = np.round(np.poly(matrix.astype(float)))[::-1].astype(int)
    for p, row in zip(primes, polynomials_modulo(matrix, primes)):
        assert [int(c) % p for c in expected] == row.tolist()
    # (x - 2) (x - 5) ** 2 (x - 9) x
    poly = np.round(np.poly([2, 5, 5, 9, 0]))[::-1].astype(int).tolist()
    assert largest_roots(poly, 10, 22) == [9, 5, 5, 2]
