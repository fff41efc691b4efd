"""Merkle proofs against a plain tree built in memory."""

import hashlib
import random

from pyspark.sql import functions as F

from propensa.llm.merkle import folded, proof_digest, proved, record_digest


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves):
    """The root of a list of digests, and the siblings of each leaf from the bottom up."""
    paths, level, members = [""] * len(leaves), list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, above_members = [], []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i] += "".join(run[:k] + run[k + 1 :])
            above.append(_h("".join(run)))
            above_members.append([i for m in members[start : start + 16] for i in m])
        level, members = above, above_members
    return level[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((ordered, *_tree([_leaf(r) for r in ordered])))
    root, tops = _tree([t[1] for t in trees])
    return sorted((repr(r), subroot, root, _h(path + top)) for (ordered, subroot, paths), top in zip(trees, tops)
                  for r, path in zip(ordered, paths))


def _check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", record_digest("doc_id", "source", "text"))
    out = proved(df, "source", "doc_id", "leaf")
    honest, changed = folded(F.col("row.leaf"), F.col("path")), folded(record_digest("row.text"), F.col("path"))
    found = out.select("row.doc_id", "row.source", "row.text", "subroot", "root", proof_digest(F.col("path")).alias("proof"),
                       (honest == F.col("root")).alias("right"), (changed == F.col("root")).alias("wrong")).collect()
    assert sorted((repr((r.doc_id, r.source, r.text)), r.subroot, r.root, r.proof) for r in found) == _expected(rows)
    assert all(r.right and not r.wrong for r in found)


def test_large_small_and_odd_groups(spark):
    draw = random.Random(2)
    rows = [(i, "hot", f"text {i}") for i in range(4500)] + [(10_000 + i, "run", "é\n" * i) for i in range(17)]
    rows += [(20_000 + i, f"one row {i}", "") for i in range(40)] + [(30_000, None, None), (None, None, "x"), (None, None, "x"), (5, "", "y")]
    draw.shuffle(rows)
    _check(spark, rows)


def test_one_group_and_one_row(spark):
    _check(spark, [(i, "a", "t") for i in range(16)])
    _check(spark, [(1, None, "t"), (2, None, "t"), (2, None, "t")])
    _check(spark, [(1, "a", "t")])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string, root string")
    assert proved(empty, "source", "doc_id", "leaf").collect() == []
