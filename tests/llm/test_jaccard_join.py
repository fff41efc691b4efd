"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from propensa.llm.components import components
from propensa.llm.jaccard_join import similar_documents


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {(rows[i][0], len(a), rows[find(i)][0]) for i, a in enumerate(sets)}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(("The", "the", "of", "é")) if rng.random() < 0.2 else "".join(rng.choice("abcdef") for _ in range(5))
    rows = ["", None, " ", "a", "A", "a b c", "x " * 50, "X  " * 70]
    passage = [word() for _ in range(40)]
    for size in (3, 7, 12, 20, 33, 60, 90, 150, 400):
        for _ in range(5):
            base = [word() for _ in range(size)] + (passage if rng.random() < 0.3 else [])
            for _ in range(rng.randint(1, 9)):  # near copies around the threshold, some of them chained
                rows.append(" ".join(base))
                for _ in range(rng.randint(0, max(1, size // 18))):
                    base[rng.randrange(len(base))] = word()
                if rng.random() < 0.4:
                    base = base[: len(base) - rng.randint(0, len(base) // 8)]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, size int, name string")
    got = {(r.doc_id, r["size"], r.root) for r in similar_documents(docs.repartition(3)).collect()}
    assert got == brute_force(rows)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "A b c"), (2, "A b c"), (3, None)], "doc_id long, text string")
    groups = {}
    for r in similar_documents(docs).collect():
        groups.setdefault(r.root, []).append(r.doc_id)
    assert sorted(map(len, groups.values())) == [1, 3]
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (129, 300), (300, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 130), 200, 300]}
