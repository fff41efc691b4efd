"""Source mixing: every document stays, and budgets follow the weights."""

from __future__ import annotations

from collections import Counter

import pytest

from propensa.llm.mixing import exponent_for, mixed


def test_budgets_and_whole_sources(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 8 else ("small" if i % 16 else None), 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    got = mixed(docs, passes=2.5).select("row.*", "pass", "place").collect()
    assert all(0 <= r.place < 1 for r in got)
    seen = Counter((r.doc_id, r["pass"]) for r in got)
    assert set(seen.values()) == {1} and {i for i, p in seen if p == 0} == set(range(4000))
    words = Counter()
    for r in got:
        words[r.source] += len(r.text.split())
    had = Counter()
    for _, text, source, _ in rows:
        had[source] += len(text.split())
    times = {s: words[s] / had[s] for s in had}
    assert times["big"] == 1 and max(times.values()) == pytest.approx(2.5, rel=0.02)
    assert times["small"] == pytest.approx((had["big"] / had["small"]) ** (1 - exponent(had, 2.5)), rel=0.02)


def exponent(had, passes):
    import math

    return 1 - math.log(passes) / math.log(max(had.values()) / min(had.values()))


def test_target_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "of string, total long")
    import math

    a = exponent_for(totals, passes=1e9, entropy=1.2)
    w = [x**a for x in (900, 90, 10)]
    assert -sum(x / sum(w) * math.log2(x / sum(w)) for x in w) == pytest.approx(1.2, abs=1e-5)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed(empty).count() == 0
    odd = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x", "b")], empty.schema)
    assert mixed(odd).count() == 4
