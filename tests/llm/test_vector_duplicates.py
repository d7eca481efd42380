"""Near-duplicate embeddings against all pairs, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from plancraft.llm import vector_duplicates
from plancraft.llm.texts import lookup
from plancraft.llm.vector_duplicates import near_vectors

SCHEMA = "vec_id long, embedding array<double>, v string, n_links int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors):
    """n_links and component of every vector, by comparing all pairs."""
    x = np.array([v if v and len(v) == 16 and all(c is not None and math.isfinite(c) for c in v) else [0] * 16 for v in vectors], float)
    length = np.linalg.norm(x, axis=1)
    x = x / np.where(length == 0, 1, length)[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(x))
    for _ in range(len(x)):
        least = np.where(linked, component, len(x)).min(axis=1)
        new = np.minimum(component, least)
        if (new == component).all():
            break
        component = new
    return {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), component))}


def around(rng, centre, spread, n):
    return (centre + rng.normal(size=(n, 16)) * spread).tolist()


def test_equals_all_pairs(spark, monkeypatch):
    # Small shards, so that the nodes are dealt more than once.
    monkeypatch.setattr(vector_duplicates, "SHARD_NODES", 200)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16)).tolist()
    vectors += around(rng, rng.normal(size=16), 0.03, 250)  # a tight group, counted without comparing its members
    vectors += around(rng, rng.normal(size=16), 0.2, 120)  # a loose one, in which some pairs are linked
    vectors += [vectors[5]] * 60 + [[3 * c for c in vectors[6]]] * 2
    chain = np.eye(16)
    vectors += [(chain[0] * math.cos(a) + chain[1] * math.sin(a)).tolist() for a in np.arange(0, 3, 0.25)]
    vectors += [None, [], [0.0] * 16, [1.0] * 15, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15, [1e300] * 16, [1e-300] * 16]
    got = near_vectors(table(spark, vectors)).collect()
    want = expected(vectors[:-2] + [[1.0] * 16] * 2)
    found = sum(r["n_links"] for r in got) / sum(n for n, _ in want.values())
    assert len(got) == len(vectors) and 0.9 <= found <= 1
    assert all(r["n_links"] <= want[r["vec_id"]][0] for r in got)
    assert {r["vec_id"]: r["component_id"] for r in got} == {i: c for i, (_, c) in want.items()}
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert got[0]["recall"] == pytest.approx(found, abs=0.01)


@pytest.mark.parametrize("vectors", [[], [None, None], [[1.0, 0.0]], [[1.0, 0.0]] * 3])
def test_few_vectors(spark, vectors):
    got = near_vectors(table(spark, vectors)).collect()
    assert len(got) == len(vectors)
    linked = len(vectors) - 1 if vectors and vectors[0] else 0
    assert all(r["n_links"] == linked and r["component_id"] == (0 if linked else r["vec_id"]) for r in got)


def test_tables_that_grow_are_not_broadcast(spark):
    """A table repeated for every salt is many times larger than the planner takes it for, so it must not pass the driver."""
    rows = spark.range(100).selectExpr("id", "id % 7 AS k")
    found = lookup(rows, spark.range(5).selectExpr("id AS k", "10 * id AS v"), "k", "id")
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["id"], r["v"]) for r in found.collect()} == {(i, 10 * (i % 7) if i % 7 < 5 else None) for i in range(100)}
    linked = near_vectors(table(spark, [[1.0] * 16, [1.0] * 16, None]))
    assert "BroadcastExchange" not in linked._jdf.queryExecution().executedPlan().toString()
    assert {r["vec_id"]: r["n_links"] for r in linked.collect()} == {0: 1, 1: 1, 2: 0}
