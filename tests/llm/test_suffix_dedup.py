"""Repeated byte strings: the operator against a search of every string."""

from __future__ import annotations

import random

import pytest

from propensa.llm.suffix_dedup import remove_repeats


def brute_force(rows, width):
    """(doc_id, kept bytes, removed ranges) by a look-up of every string, in document order."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            piece = data[i : i + width]
            if piece in seen:
                gone[i : i + width] = [True] * width
            seen.add(piece)
        spans = [i for i in range(len(data)) if gone[i] and not (i and gone[i - 1])]
        out.append((doc_id, bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), len(spans)))
    return out


def texts(seed):
    """Made-up texts with shared passages, near copies, repeats inside a text, runs of one letter and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9))) for _ in range(60)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = say(30)
    out = ["", None, "short", "x" * 700, "x" * 300, passage, say(50)]
    for _ in range(25):
        text = say(rng.randint(0, 80)) + (passage[rng.randint(0, 40) :] if rng.random() < 0.6 else "") + say(rng.randint(0, 40))
        out += [text] * rng.choice((1, 1, 2)) + [text.replace(text[40:43], "#", 1)] * (rng.random() < 0.3)
    rng.shuffle(out)
    return out


def check(spark, rows, width, **bounds):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, pos string, row_key int")
    got = [(r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.spans), len(r.spans))
           for r in remove_repeats(docs.repartition(3), width, **bounds).collect()]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(brute_force(rows, width), key=order)


@pytest.mark.parametrize("width", [16, 100])
def test_equals_search_of_every_string(spark, width):
    check(spark, list(enumerate(texts(width))), width)


def test_small_blocks_give_the_same(spark):
    """Buckets that go on over several blocks, and texts longer than a block."""
    check(spark, list(enumerate(texts(3))), 50, block_bytes=300)


def test_repeated_and_missing_ids_stay_documents(spark):
    check(spark, [(None, "b" * 120), (None, None), (4, "b" * 120), (4, "b" * 120), (4, "c" * 130)], 100)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
