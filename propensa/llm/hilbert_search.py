"""Approximate nearest neighbours on shifted Hilbert curves.

Vectors are projected at random onto a few dimensions, shifted, and put in the
order in which a Hilbert curve visits them; near vectors tend to lie close
together on the curve.  Each of several curves cuts the vectors into ranges of
about equal size.  A query meets its own range and the next one on both sides,
and the exact distances of all these decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.text_rows import saved

CURVES = 24
RANGES = 32
DIMENSIONS, BITS = 10, 6

# Vectors of a range that one task compares at once; a larger range is dealt to several.
GROUP_ROWS = 50_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells (rows of coordinates below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for axis in x:  # the sub-cube's own curve is reflected or has two axes swapped
            upper = (axis & side) > 0
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(x)):  # Gray code to place
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


class Curves:
    """Projections and shifts of all curves for vectors with a known centre and spread."""

    def __init__(self, centre: np.ndarray, spread: float, n: int = CURVES) -> None:
        draw = np.random.default_rng(4)
        self.centre, self.spread = centre, spread or 1.0
        self.turns = [draw.normal(size=(len(centre), DIMENSIONS)) / np.sqrt(len(centre)) for _ in range(n)]
        self.shifts = draw.random((n, DIMENSIONS)) / 4

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One row of keys per curve."""
        flat = (vectors - self.centre) / self.spread
        # three and a half standard deviations to each side fill three quarters of the grid
        places = [np.clip((flat @ turn / 3.5 + 1) * 0.375 + shift, 0, 1 - 1e-9)
                  for turn, shift in zip(self.turns, self.shifts, strict=True)]
        return np.stack([hilbert_keys((p * (1 << BITS)).astype(np.int64), BITS) for p in places])


def _fit_to_search(column: str) -> F.Column:
    """Vectors that take part: with finite numbers only, and not all of them zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 10, curves: int = CURVES) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` picks.

    Nearness is the Euclidean distance in double precision; ties go to the
    smaller ``vec_id``, and no vector is its own neighbour.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Rows without an id or with a null, zero or non-finite vector take no part,
    nor do vectors of another length than most.  Every other row is indexed,
    but of equal vectors only the k + 1 with the smallest ids, as no others can
    be among the nearest.  Ranges hold a fixed share of the rows, so that recall
    does not fall as a table grows.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).filter(
        _fit_to_search("embedding") & F.col("vec_id").isNotNull()).distinct()
    usual = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = usual["width"] if usual else 1
    rows = rows.filter(F.size("embedding") == width)
    axes = rows.select(F.posexplode("embedding").alias("axis", "x")).groupBy("axis").agg(
        F.avg("x").alias("centre"), F.var_pop("x").alias("spread")).orderBy("axis").collect()  # a row per dimension
    lines = Curves(np.array([a["centre"] for a in axes] or [0.0]), float(np.sqrt(np.mean([a["spread"] for a in axes] or [1.0]))), curves)

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = saved(rows.withColumn("nth", F.row_number().over(copies)).filter(F.col("nth") <= k + 1), "vectors").drop("nth")
    placed = indexed.select("embedding").mapInArrow(lambda batches: _keys(batches, lines), "curve int, key long")
    cuts = placed.groupBy("curve").agg(
        F.percentile_approx("key", [i / RANGES for i in range(1, RANGES)], 100 * RANGES).alias("cuts"), F.count("*").alias("n"))
    found = cuts.orderBy("curve").collect()  # a row per curve
    edges, deals = [_edges(c["cuts"], c["n"], k) for c in found], max([1, *(-(-c["n"] // (RANGES * GROUP_ROWS)) for c in found)])

    schema = "curve int, stretch int, deal int, asks boolean, vec_id long, embedding array<double>"
    dealt = indexed.withColumn("asks", F.lit(False)).unionByName(rows.filter("asks")).mapInArrow(
        lambda batches: _stretches(batches, lines, edges, deals), schema)
    close = dealt.groupBy("curve", "stretch", "deal").applyInArrow(
        lambda group: _closest(group, k), "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return close.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _edges(cuts: list[int], rows: int, k: int) -> np.ndarray:
    """The cuts to use, each once, so that no range is empty, and so few that a range has 2 k rows or so.

    Two ranges are always compared as a whole, so in a small table every vector meets all others.
    """
    ranges = min(RANGES, max(1, rows // (2 * k)))
    return np.unique([cuts[i * RANGES // ranges - 1] for i in range(1, ranges)]).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _keys(batches: Iterator[pa.RecordBatch], lines: Curves) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = lines.keys(_matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(keys), dtype=np.int32), batch.num_rows)), pa.array(keys.ravel())], ["curve", "key"])


def _stretches(batches: Iterator[pa.RecordBatch], lines: Curves, edges: list[np.ndarray],
               deals: int) -> Iterator[pa.RecordBatch]:
    """Each vector in its range of every curve; queries also in the ranges beside it and with every deal."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, asks = batch.column("vec_id").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        values = batch.column("embedding").cast(pa.list_(pa.float64()))
        for curve, keys in enumerate(lines.keys(_matrix(values))):
            stretch = np.searchsorted(edges[curve], keys, side="right")
            plain, query = np.flatnonzero(~asks), np.flatnonzero(asks)
            parts = [(plain, stretch[plain], ids[plain] % deals)]
            parts += [(query, stretch[query] + side, np.full(len(query), deal)) for side in (-1, 0, 1) for deal in range(deals)]
            at, stretches, deal = (np.concatenate(x) for x in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), curve, np.int32)), pa.array(stretches.astype(np.int32)), pa.array(deal.astype(np.int32)),
                 pa.array(asks[at]), pa.array(ids[at]), values.take(pa.array(at))],
                ["curve", "stretch", "deal", "asks", "vec_id", "embedding"])


def _closest(group: pa.Table, k: int) -> pa.Table:
    group = group.combine_chunks()
    asks, ids = group["asks"].to_numpy(), group["vec_id"].to_numpy()
    values = _matrix(group["embedding"].combine_chunks()) if group.num_rows else np.zeros((0, 1))
    others, names = values[~asks], ids[~asks]
    queries, found, scores = [], [], []
    for query, value in zip(ids[asks], values[asks], strict=True):
        score = np.sqrt(((others - value) ** 2).sum(axis=1))
        score[names == query] = np.inf
        limit = np.partition(score, k - 1)[k - 1] if len(score) > k else np.inf
        near = np.flatnonzero((score <= limit) & (names != query))
        near = near[np.lexsort((names[near], score[near]))][:k]
        queries.append(np.full(len(near), query))
        found.append(names[near])
        scores.append(score[near])
    none = [np.zeros(0)]
    return pa.table({"query_id": np.concatenate(queries or none).astype(np.int64), "vec_id": np.concatenate(found or none).astype(np.int64),
                     "score": np.concatenate(scores or none)})
