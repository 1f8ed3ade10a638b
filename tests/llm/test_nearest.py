"""Nearest vectors against a comparison of all pairs (vectors made up for the test)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def all_pairs(ids: list[int], vectors: np.ndarray, queries: list[int], k: int) -> dict[int, list[int]]:
    out = {}
    for q in queries:
        score = (vectors * vectors[ids.index(q)]).sum(axis=1)
        out[q] = [i for _, i in sorted((-s, i) for s, i in zip(score, ids) if i != q)[:k]]
    return out


def found(rows: list) -> dict[int, list[int]]:
    out: dict[int, dict[int, int]] = {}
    for r in rows:
        assert r["rank"] not in out.setdefault(r["query_id"], {})
        out[r["query_id"]][r["rank"]] = r["vec_id"]
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in out.values())
    return {q: [ranks[i] for i in sorted(ranks)] for q, ranks in out.items()}


@pytest.mark.parametrize("radius", [0, 5, 11, 16, 23, 64])
def test_index_finds_every_code_within_the_radius(radius):
    rng = np.random.default_rng(1)
    query = rng.integers(0, 256, 8, dtype=np.uint8)
    flips = rng.random((3000, 64)) < rng.random((3000, 1)) / 2
    codes = query ^ np.packbits(flips, axis=1)
    expected = np.flatnonzero(flips.sum(axis=1) <= radius)
    assert nearest.ByteIndex(codes).within(query, radius).tolist() == expected.tolist()


@pytest.mark.parametrize("block_values", [4000, 640_000])
def test_recall_on_vectors_of_different_length(spark, monkeypatch, block_values):
    """In one block and in many; groups lie away from the origin, and norms differ."""
    monkeypatch.setattr(nearest, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 20)) + 1
    vectors = (centres[rng.integers(30, size=1500)] + 0.3 * rng.standard_normal((1500, 20))) * rng.uniform(0.5, 2, (1500, 1))
    vectors = vectors.astype(np.float32).astype(np.float64)
    ids = list(range(0, 4500, 3))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in zip(ids, vectors)], SCHEMA)
    result = nearest.nearest_vectors(table, F.col("vec_id") % 10 == 0, 20).collect()
    truth = all_pairs(ids, vectors, [i for i in ids if i % 10 == 0], 20)
    got = found(result)
    assert got.keys() == truth.keys() and all(len(v) == 20 for v in got.values())
    assert sum(len(set(got[q]) & set(truth[q])) for q in truth) >= 0.9 * 20 * len(truth)
    for r in result:
        assert r["score"] == pytest.approx(vectors[ids.index(r["query_id"])] @ vectors[ids.index(r["vec_id"])], rel=1e-12)


def test_odd_vectors_and_ties(spark):
    """All candidates come back where there are few; equal vectors are ordered by id."""
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame([
        (0, [1.0, 0.0], 0), (7, [2.0, 5.0], 0), (3, [2.0, 5.0], 0), (5, [2.0], 0), (4, [-1.0, 0.0], 0),
        (20, None, 0), (21, [0.0, 0.0], 0), (22, [nan, 1.0], 0), (23, [inf, 1.0], 0), (24, [None, 1.0], 0), (25, [], 0),
        (None, [1.0, 1.0], 0)], SCHEMA)
    result = nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, 20)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert found(result.collect()) == {0: [3, 5, 7, 4]}


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)]])
def test_tables_without_a_pair(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect() == []
