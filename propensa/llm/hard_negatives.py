"""Hard negatives for contrastive training, by inner product over cover trees.

An anchor's positives are the rows of its own label that score highest; its hard
negatives are rows of other labels that score nearly as high.  Candidates are
sorted by label and cut into blocks, and each block is a cover tree.  One
component more gives all its vectors the same norm, so that a distance to a
point bounds the inner products of everything the point covers.  A search goes
down the most promising branch first, skips those whose bounds miss what is
wanted, and computes the score of every point it reaches exactly.
"""

from __future__ import annotations

import heapq
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.spread import looked_up, numbered
from propensa.llm.text_rows import saved

# Vectors of one tree, and anchors that search it in one task.
BLOCK_ROWS, ASKING_ROWS = 4096, 2048

# Components become whole numbers of this many steps a unit, so that scores are exact and ties are ties.
STEPS = 256

_TREE = "block long, at int, vec_id long, label long, vector array<long>, levels array<struct<radius: double, start: int, stop: int>>"


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` (a whole number);
    ``is_anchor`` picks rows of it.  A score is the inner product of two
    vectors in whole steps; higher ones come first, ties go to the smaller
    ``vec_id``.  A negative scores at most as high as the positive and at least
    ``least_percent`` of it, so a positive with a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null in a column or in
    their vector, with a non-finite component, or with a vector of another
    length than most take no part, nor do those so long that a score may not
    fit a long.  Of rows with the same ``vec_id`` one counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * STEPS + F.signum(x.cast("double")), 2))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("long"))
    rows = rows.filter(norm < float(1 << 62)).select("vec_id", F.col("label").cast("long"), vector.alias("vector"), "asks")
    rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("vec_id", "row.*"), "vectors")
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.filter(F.size("vector") == (usual["width"] if usual else 0))

    placed = numbered(rows.select(F.lit(0).alias("all"), "vec_id", "label", "vector"), "all", "label", "vec_id")
    blocks = placed.withColumn("block", F.floor(F.col("i") / BLOCK_ROWS)).groupBy("block").applyInArrow(_planted, _TREE)
    trees = saved(blocks, "cover_trees")
    anchors = rows.filter("asks").select(F.col("vec_id").alias("anchor_id"), "label", F.col("vector").alias("anchor"))
    deals = max(1, -(-anchors.count() // ASKING_ROWS))

    # sorted by label, the blocks of a label follow each other
    spans = trees.groupBy("label").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    everything = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("score")))
    own = looked_up(anchors, spans, "label").select(
        "anchor_id", "label", "anchor", everything.alias("wanted"), F.explode(F.sequence("first", "last")).alias("block"))
    near = _searched(trees, own, deals, positives, least_percent)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
    wanted = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), "score")).alias("wanted"))

    count = (trees.agg(F.max("block")).first()[0] or 0) + 1
    others = anchors.join(wanted, "anchor_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
    found = _searched(trees, others, deals, negatives, least_percent)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _searched(trees: DataFrame, asking: DataFrame, deals: int, k: int, least_percent: int) -> DataFrame:
    """What each row of ``asking`` finds in the tree of its ``block``."""
    every = trees.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))))
    dealt = asking.withColumn("deal", F.pmod(F.xxhash64("anchor_id"), F.lit(deals)).cast("int"))
    return every.groupBy("block", "deal").cogroup(dealt.groupBy("block", "deal")).applyInArrow(
        lambda tree, asks: _answers(tree, asks, k, least_percent),
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


# -- trees ------------------------------------------------------------------------------------------------------------


def _raised(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one component more that gives them all the same norm, and that norm squared."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    most = squares.max(initial=0.0)
    return np.column_stack([vectors, np.sqrt(most - squares)]), most


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[list[tuple[float, int, int]]]]:
    """An order of the vectors, and for each place in it the levels at which it covers others.

    A level is (radius, start, stop).  Everything that the point covers from
    this level on lies within the radius, and the places from start to stop
    lie beyond half of it: they are centres of their own, each covering what is
    within half of the radius.  The first place covers all others.
    """
    points, _ = _raised(vectors.astype(np.float64))
    order, levels = [0], [[]]
    from_first = np.sqrt(((points[1:] - points[0]) ** 2).sum(axis=1))
    waiting = deque([(0, np.arange(1, len(points)), from_first)])
    while waiting:
        centre, members, distances = waiting.popleft()
        while len(members):
            radius, start = float(distances.max()), len(order)
            far = distances > radius / 2 if radius else np.ones(len(members), bool)
            rest = members[far]
            while len(rest):
                apart = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1))
                within = apart <= radius / 2 if radius else np.arange(len(rest)) == 0
                within[0] = False
                if within.any():
                    waiting.append((len(order), rest[within], apart[within]))
                order.append(rest[0])
                levels.append([])
                rest = rest[1:][~within[1:]]
            levels[centre].append((radius, start, len(order)))
            members, distances = members[~far], distances[~far]
    return np.array(order), levels


def _planted(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    order, levels = cover_tree(_matrix(group["vector"]))
    level = pa.struct([("radius", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())])
    group = group.take(pa.array(order))
    return pa.table({
        "block": group["block"], "at": pa.array(np.arange(len(order), dtype=np.int32)), "vec_id": group["vec_id"], "label": group["label"],
        "vector": group["vector"], "levels": pa.array([[dict(zip(level.names, x)) for x in own] for own in levels], pa.list_(level))})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


# -- searches ---------------------------------------------------------------------------------------------------------


@dataclass
class Tree:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[list[dict]]

    def __post_init__(self) -> None:
        self.covers = np.array([bool(x) for x in self.levels])
        self.radii = np.array([x[0]["radius"] if x else 0.0 for x in self.levels])
        squares = np.einsum("ij,ij->i", self.vectors.astype(np.float64), self.vectors.astype(np.float64))
        self.most = float(squares.max())
        if self.most < 1 << 52:
            self.vectors = self.vectors.astype(np.float64)  # sums stay exact, and fast

    def search(self, query: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest and highest score) the ``k`` best of the ``wanted`` places, as (-score, id)."""
        long = float(query.astype(np.float64) @ query.astype(np.float64))
        query = query.astype(self.vectors.dtype) if long < 1 << 52 else query
        slack = 1e-6 * (long + self.most)  # more than rounding moves a distance
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors = [low for low, _ in windows]

        def offer(start: int, stop: int) -> np.ndarray:
            scores = self.vectors[start:stop] @ query
            for w, (_, high) in enumerate(windows):
                good = np.flatnonzero(wanted[start:stop] & (scores >= floors[w]) & (scores <= high))
                if len(good) > k:  # the k-th best score decides; its ties stay
                    good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                if len(good):
                    found[w] = sorted(found[w] + [(-int(scores[i]), int(self.ids[start + i])) for i in good])[:k]
                    if len(found[w]) == k:
                        floors[w] = max(floors[w], -found[w][-1][0])
            return scores

        def bounds(score: np.ndarray | float, radius: np.ndarray | float) -> tuple:
            distance = np.sqrt(np.maximum(long + self.most - 2.0 * score, 0.0))
            return ((long + self.most - (distance + radius) ** 2) / 2 - slack,
                    (long + self.most - np.maximum(distance - radius, 0.0) ** 2) / 2 + slack)

        def needed(low: float, high: float) -> bool:
            return any(high >= floor and low <= top for floor, (_, top) in zip(floors, windows))

        scores = offer(0, 1)
        heap = [(-np.inf, -np.inf, 0, 0, float(scores[0]))] if self.covers[0] else []
        while heap:
            high, low, place, step, score = heapq.heappop(heap)
            if not needed(low, -high):
                continue
            level = self.levels[place][step]
            start, stop = level["start"], level["stop"]
            scores = offer(start, stop)
            inner = np.flatnonzero(self.covers[start:stop])
            lows, highs = bounds(scores[inner], self.radii[start + inner])
            for i, lowest, highest in zip(inner, lows, highs):
                if needed(lowest, highest):
                    heapq.heappush(heap, (-highest, lowest, int(start + i), 0, float(scores[i])))
            if step + 1 < len(self.levels[place]):
                lowest, highest = bounds(score, self.levels[place][step + 1]["radius"])
                heapq.heappush(heap, (-highest, lowest, place, step + 1, score))
        return found


def _answers(tree: pa.Table, asks: pa.Table, k: int, least_percent: int) -> pa.Table:
    """Own label without limits if the wanted positive is null, else other labels in the window below each positive."""
    rows: list[tuple] = []
    if tree.num_rows and asks.num_rows:
        tree = tree.sort_by("at").combine_chunks()
        index = Tree(tree["vec_id"].to_numpy(), tree["label"].to_numpy(), _matrix(tree["vector"]), tree["levels"].to_pylist())
        queries = _matrix(asks["anchor"])
        for anchor, label, wanted, query in zip(*(asks[x].to_pylist() for x in ("anchor_id", "label", "wanted")), queries, strict=True):
            if wanted[0]["positive_id"] is None:
                among, windows = (index.labels == label) & (index.ids != anchor), [(-(1 << 63), (1 << 63) - 1)]
            else:
                among, windows = index.labels != label, [(-(-p["score"] * least_percent // 100), p["score"]) for p in wanted]
            if among.any():
                for positive, best in zip(wanted, index.search(query, among, windows, k), strict=True):
                    rows += [(anchor, positive["positive_id"], positive["score"], vec_id, -score) for score, vec_id in best]
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(names)})
