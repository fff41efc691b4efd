"""Hard negatives against a plain search through all pairs, and cover trees against their definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.llm import hard_negatives as module
from propensa.llm.hard_negatives import Tree, cover_tree, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _expected(rows, is_anchor):
    usable = [(i, [int(np.floor(x * 256)) for x in v], lab) for i, v, lab, *_ in rows
              if i is not None and lab is not None and v is not None and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, lab) for i, v, lab in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def _rows(seed, n, spread):
    """Vectors made up for the test: clusters, many ties, few labels, one of which holds half of the rows."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 4))
    values = np.round(centres[draw.integers(0, 6, n)] + spread * draw.normal(size=(n, 4)), 1)
    return [(i, v.tolist(), int(max(0, draw.integers(-3, 4))), "own") for i, v in enumerate(values)]


@pytest.mark.parametrize("spread", [0.0, 0.1, 1.0])
def test_like_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_ROWS", 64)
    monkeypatch.setattr(module, "ASKING_ROWS", 10)
    rows = _rows(1, 600, spread)
    odd = [(1000, None, 1, None), (1001, [1.0, None, 0.0, 0.0], 1, None), (1002, [1.0, float("nan"), 0.0, 0.0], 1, None), (1008, [0.0] * 4, 2, None),
           (1003, [1.0, float("inf"), 0.0, 0.0], 1, None), (None, [9.0] * 4, 1, None), (1004, [9.0] * 4, None, None), (1005, [9.0], 1, None),
           (1006, [-5.0] * 4, 77, None), (1050, [3e5, 0.0, 0.0, 0.0], 2, None), (1051, [3e5, 1.0, 0.0, 0.0], 1, None), (1052, [3e5, 0.0, 2.0, 0.0], 2, None)]
    got = hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows + odd, lambda i: i % 10 == 0)


def test_few_rows(spark):
    anchor = F.col("vec_id") == 1
    assert hard_negatives(spark.createDataFrame([], SCHEMA), anchor).collect() == []
    rows = [(1, [1.0, 0.0, 0.0, 0.0], 1, None), (2, [0.9, 0.0, 0.0, 0.0], 1, None), (3, [0.9, 0.0, 0.0, 0.0], 2, None)]
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(rows + rows, SCHEMA), anchor).collect()] == [
        (1, 2, 1, 3, 256 * 230, 256 * 230)]


def test_trees_cover_their_points_and_save_work():
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(12, 8))[draw.integers(0, 12, 1500)] * 300 + draw.normal(size=(1500, 8)) * 5).astype(np.int64)
    order, levels = cover_tree(vectors)
    assert sorted(order) == list(range(1500))
    points, _ = module._raised(vectors[order].astype(np.float64))

    def covered(place, step=0):
        below = []
        for _, start, stop in levels[place][step:]:
            for child in range(start, stop):
                below += [child, *covered(child)]
        return below

    for place, own in enumerate(levels):
        for step, (radius, start, stop) in enumerate(own):
            apart = np.linalg.norm(points[covered(place, step)] - points[place], axis=1)
            assert apart.max() <= radius + 1e-6 and (apart[: stop - start] >= 0).all()
    assert len(covered(0)) == 1499

    tree = Tree(np.arange(1500), np.zeros(1500), vectors[order], [[dict(zip(("radius", "start", "stop"), x)) for x in own] for own in levels])

    class Counted(np.ndarray):
        met = 0

        def __matmul__(self, other):
            Counted.met += len(self)
            return np.asarray(self) @ np.asarray(other)

    tree.vectors = tree.vectors.view(Counted)
    query = vectors[7]
    best = tree.search(query, np.ones(1500, bool), [(-(1 << 63), (1 << 63) - 1)], 5)[0]
    assert [-s for s, _ in best] == sorted((vectors @ query).tolist())[::-1][:5]
    assert Counted.met < 750
