"""Quality scores: held-out accuracy on made-up texts and odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from propensa.llm.quality import fit_quality, statistics


def text(rng, good):
    """Made-up prose, or the same spoilt by capitals, signs or repetition."""
    words = ["".join(rng.choice("abcdefghi") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(20, 200))]
    spoil = rng.choice([lambda w: w.upper() + "!!", lambda w: w + rng.choice(["$$$", "%%%"]), lambda w: words[0]])
    return " ".join(w if good else spoil(w) for w in words) + "."


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, good), good) for i in range(1600) for good in [int(rng.random() < 0.8)]] + [(5000, None, 1), (5001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.filter("doc_id % 4 != 2").select("doc_id", "quality"))
    scored = docs.withColumn("score", model.column()(F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id % 4 == 2]
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in held]) > 0.95


def test_without_labels_of_both_kinds_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (1, None)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        assert [r[0] for r in docs.select(fit_quality(docs, given).column()(F.col("text"))).collect()] == [1.0, 1.0]


def test_statistics_do_not_depend_on_neighbours():
    texts = ["a b", "", "B! b b", "é\n|", " "]
    together = statistics(pa.array(texts))
    for i, one in enumerate(texts):
        assert np.allclose(statistics(pa.array([one]))[0], together[i])
