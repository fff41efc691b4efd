"""Repeated word windows: the operator against a count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from propensa.llm.recompression import WIDTH, _runs, remove_repeated_words
from propensa.llm.text_rows import SLICE_BYTES
from propensa.llm.window_runs import RUN_COLUMNS, marked_runs
from propensa.llm.words import Words


def brute_force(rows, width):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + width]) for w in texts for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), w in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i : i + width])] > 1:
                gone.update(range(i, i + width))
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def texts(seed):
    """Made-up texts with shared passages, near copies, periodic parts, odd gaps and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(40)] + ["\xa0", "w" * 5000]
    say = lambda n: "".join(rng.choice(words) + rng.choice((" ", " ", "\n", "\t ")) for _ in range(n))
    passage = say(60)
    out = ["", None, " ", "one", "a " * 300, "a b " * 90, passage, "  " + passage.strip(), say(50)]
    for _ in range(25):
        text = say(rng.randint(0, 60)) + (passage[rng.randint(0, 90) :] if rng.random() < 0.6 else "") + say(rng.randint(0, 60))
        out += [text] * rng.choice((1, 1, 2)) + [text.replace("a", "#", 1)] * (rng.random() < 0.4)
    rng.shuffle(out)
    return out


@pytest.mark.parametrize(("seed", "width", "bounds"), [(1, 35, {}), (2, 35, {"block_bytes": 2000}), (3, 20, {})])
def test_equals_count_of_every_window(spark, seed, width, bounds):
    rows = list(enumerate(texts(seed))) + [(3, "z " * 20), (None, None), (None, "y " * 40)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, runs string")
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept.decode())
           for r in remove_repeated_words(docs.repartition(3), width, **bounds).collect()]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(brute_force(rows, width), key=order)


def test_unlike_windows_of_common_words_are_rarely_compared_one_by_one(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(rng.choices(words, k=300))) for i in range(200)]
    texts = spark.createDataFrame(rows, "row_key long, text string")
    runs = texts.mapInArrow(lambda batches: _runs(batches, WIDTH, SLICE_BYTES), RUN_COLUMNS)
    compared = marked_runs(runs).filter("open").agg({"n": "sum"}).first()[0] or 0
    assert compared < 0.2 * 200 * (300 - WIDTH + 1)


def test_empty_table(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_of_neighbouring_texts_stay_apart():
    parts = [b"ab cd", b"", b"ef", b" ", b"\tab"]
    words = Words(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    assert list(np.diff(words.bounds)) == [2, 0, 1, 0, 1]
    assert words.code[0] == words.code[3] != words.code[1]
