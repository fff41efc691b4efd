"""Distances between the distributions of the same columns in two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.columns import category
from propensa.operators.ordered import running_sums


def _values(rows: DataFrame, side: str, columns: dict[str, Column], kind: str) -> DataFrame:
    """``feature``, ``value`` and their count as ``side``: one scan, one small row per distinct value."""
    long = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), v.cast(kind).alias("value")) for c, v in columns.items()])))
    return long.filter("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias(side))


def _both(a: DataFrame, b: DataFrame, columns: dict[str, Column], kind: str) -> DataFrame:
    both = _values(a, "n_a", columns, kind).unionByName(_values(b, "n_b", columns, kind), allowMissingColumns=True)
    return both.groupBy("feature", "value").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("n_a", "n_b")])


def distribution_distance(a: DataFrame, b: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """How far each column is apart in ``a`` and ``b``: ``feature``, ``n_a``, ``n_b`` and ``distance``.

    For categorical columns (normalised, null as ``unknown``) the distance is half
    the sum of the differences between the levels' shares, for numeric ones (nulls
    and NaN left out) the largest gap between the shares of values up to any
    point.  Both lie between 0 and 1; without values on one side there is none.

    Numeric values of both sides are merged into one table of distinct values,
    and their running sums are taken in ranges, so no task sorts a whole column.
    """
    levels = _both(a, b, {c: category(c) for c in categorical}, "string")
    totals = levels.groupBy("feature").agg(F.sum("n_a").alias("all_a"), F.sum("n_b").alias("all_b"))
    gap = F.abs(F.try_divide("n_a", "all_a") - F.try_divide("n_b", "all_b"))
    of_levels = levels.join(totals, "feature").groupBy("feature").agg(
        F.first("all_a").alias("n_a"), F.first("all_b").alias("n_b"), (F.sum(gap) / 2).alias("distance"))

    points = _both(a, b, {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in numeric}, "double")
    totals = points.groupBy("feature").agg(F.sum("n_a").alias("all_a"), F.sum("n_b").alias("all_b"))
    gap = F.abs(F.try_divide("cum_n_a", "all_a") - F.try_divide("cum_n_b", "all_b"))
    of_points = running_sums(points, ["feature"], "value", ["n_a", "n_b"], descending=False).join(totals, "feature").groupBy("feature").agg(
        F.first("all_a").alias("n_a"), F.first("all_b").alias("n_b"), F.max(gap).alias("distance"))

    names = a.sparkSession.createDataFrame([(c,) for c in [*categorical, *numeric]], "feature string")
    found = names.join(of_levels.unionByName(of_points), "feature", "left")
    return found.select("feature", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_a", "n_b")], "distance")
