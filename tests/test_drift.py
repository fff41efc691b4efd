"""Distances between distributions: against SQL, by their definition, and with the sides swapped."""

import numpy as np
import pytest

from propensa.operators.drift import distribution_distance
from propensa.plans.drift import FEATURE_DRIFT_SQL, feature_drift
from tests.oracle import assert_same


def test_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same(feature_drift(spark, folder), FEATURE_DRIFT_SQL, folder)


def _distances(a, b):
    return {r.feature: (r.n_a, r.n_b, r.distance) for r in distribution_distance(a, b, ["job"], ["age", "none"]).collect()}


def test_brute_force_and_swapped_sides(spark):
    draw = np.random.default_rng(1)
    schema = "job string, age double, none int"
    sides = []
    for n, centre, jobs in ((700, 40, ["clerk", " Clerk", "nurse", None]), (300, 45, ["unknown", "nurse", "pilot"])):
        rows = [(str(j) if j else None, float(x), None) for j, x in zip(draw.choice(np.array(jobs, object), n), draw.normal(centre, 9, n).round())]
        sides.append([*rows, (None, None, None), (None, float("nan"), None)])
    a, b = (spark.createDataFrame(s, schema) for s in sides)
    got = _distances(a, b)

    ages = [np.array([x for _, x, _ in s if x is not None and x == x]) for s in sides]
    gap = max(abs((ages[0] <= v).mean() - (ages[1] <= v).mean()) for v in np.concatenate(ages))
    jobs = [[(j or "unknown").strip().lower() for j, *_ in s] for s in sides]
    apart = sum(abs(jobs[0].count(x) / len(jobs[0]) - jobs[1].count(x) / len(jobs[1])) for x in set(jobs[0] + jobs[1])) / 2
    assert got == {"age": (700, 300, pytest.approx(gap)), "job": (702, 302, pytest.approx(apart)), "none": (0, 0, None)}
    assert {f: (y, x, pytest.approx(d)) if d else (y, x, d) for f, (x, y, d) in got.items()} == _distances(b, a)
    assert {f: d for f, (_, _, d) in _distances(a, a).items()} == {"age": 0.0, "job": 0.0, "none": None}


def test_one_side_empty(spark):
    rows = spark.createDataFrame([("clerk", 1.0, None)], "job string, age double, none int")
    assert _distances(rows, rows.limit(0)) == {"age": (1, 0, None), "job": (1, 0, None), "none": (0, 0, None)}
