"""Nearest vectors: recall and scores against all distances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.llm.hilbert_search import hilbert_keys, nearest


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (5, 1)])
def test_curve_visits_every_cell_step_by_step(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 16)) + rng.normal(size=(20, 16))[rng.integers(0, 20, 4000)] * 2
    vectors[500:900] = vectors[500]  # a very common vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(100_000, None, 1), (200_000, [0.0] * 16, 1), (300_000, [float("nan")] * 16, 1), (None, [1.0] * 16, 1),
           (400_000, [1.0], 1), (500_000, [None] * 16, 1), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, curve int")
    got = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 4000, 100))
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(4000), distance)) if i != query][:10]
        assert sorted(found) == list(range(1, 11))
        assert all(s == pytest.approx(distance[v], abs=1e-12) and v != query for v, s in found.values())
        hits += len({v for v, _ in found.values()} & set(order))
    assert hits / len(got) / 10 > 0.95


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (7, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 7, 1.0)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("n", [5, 11, 16, 40, 75])
def test_small_tables_give_all_or_ten_neighbours(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 8))
    found = {}
    for r in nearest(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"), F.lit(True)).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert len(found) == n and all(len(x) == min(10, n - 1) for x in found.values())
    if n <= 40:  # everything is compared
        for i, near in found.items():
            distance = ((vectors - vectors[i]) ** 2).sum(axis=1)
            assert sorted(near) == sorted(j for j in np.argsort(distance) if j != i)[:n] if n <= 11 else set(near) == set(np.argsort(distance)[1:11])
