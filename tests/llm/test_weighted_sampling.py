"""Fingerprints: edited versions against plain slicing, likeness against generalised Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from propensa.llm.weighted_sampling import _of, edited_fingerprints, likeness


def say(rng, n):
    return " ".join("".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 7))) for _ in range(n))


def similarity(a, b):
    weigh = lambda t: {w: c * len(w.encode()) for w, c in Counter(t.split()).items() if len(w.encode()) <= 8}
    a, b = weigh(a), weigh(b)
    return sum(min(a.get(w, 0), b.get(w, 0)) for w in a | b) / sum(max(a.get(w, 0), b.get(w, 0)) for w in a | b)


def test_edited_versions_follow_document_order(spark):
    rng = random.Random(2)
    rows = [(i * 3, say(rng, rng.randint(0, 30))) for i in range(60)] + [(4, None), (7, ""), (7, "x"), (8, "😀é" * 9), (None, "none")]
    docs = spark.createDataFrame([(*r, 1, True) for r in rows], "doc_id long, text string, part int, guest boolean")
    got = {(r.doc_id, r.edited, r.n_chars) for r in edited_fingerprints(docs.repartition(4)).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = set()
    for k, (i, t) in enumerate(ordered):
        half = len(t) // 2
        want.add((i, t[: len(t) - half] + ordered[(k + 1) % len(ordered)][1][:half], len(t)))
    assert got == want


def test_one_document_and_none(spark):
    one = edited_fingerprints(spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")).collect()
    assert [(r.edited, r.near_next) for r in one] == [("a b a b"[:4] + "a b", 1.0)]
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likeness_estimates_generalised_jaccard():
    rng = random.Random(4)
    errors = []
    for _ in range(60):
        words = [w for w in say(rng, 120).split() if len(w.encode()) <= 8]
        cut = rng.randint(0, len(words))
        a, b = " ".join(words), " ".join(words[:cut] + say(rng, 60).split() + words[:5])
        b = " ".join(w for w in b.split() if len(w.encode()) <= 8)
        (pa, ha), (pb, hb) = _of([a.encode()]), _of([b.encode()])
        errors.append(likeness(pa, ha, pb, hb)[0] - similarity(a, b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
    same, has = _of([b"a b", b"b  a", b"", b" "])
    assert (same[0] == same[1]).all() and list(likeness(same[:3], has[:3], same[1:], has[1:])) == [1, 0, 1]


def test_likeness_of_texts_with_many_distinct_words():
    # three pairs of texts: many common words and 100,000 and more that occur once
    draw = np.random.default_rng(6)
    errors = []
    for turn in range(3):
        common = [f"{turn}c{i:x}" for i in range(3000)] * 40
        rare = [f"{turn}r{i:x}" for i in draw.permutation(150_000)]
        a, b = " ".join(common + rare[:110_000]), " ".join(common + rare[40_000:])
        (pa, pb), (ha, hb) = _of([a.encode(), b.encode()])
        errors.append(likeness(pa[None], np.array([ha]), pb[None], np.array([hb]))[0] - similarity(a, b))
    assert abs(np.mean(errors)) < 0.06
