"""Projections, filters, renames, orderings and the current-version collapse."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Rows of a partition that models learn from.  A forest keeps about 1 kB for each, and a task reads a whole partition.
PART_ROWS = 250_000


def _require(df: DataFrame, cols: list[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; available: {df.columns}")


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``n``: the number of rows (a partial + final count)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ordered projection; unknown names are an error."""
    _require(df, cols)
    return df.select(*cols)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; unlike ``withColumnRenamed`` an absent column is an error."""
    _require(df, [old])
    return df.withColumnRenamed(old, new)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    _require(df, cols)
    return df.drop(*cols)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the ``numeric`` (any numeric type) or ``categorical`` (string) columns."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind == "categorical":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError("kind must be 'numeric' or 'categorical'")
    return df.select(*keep)


def filter_class(df: DataFrame, value_col: Column, value) -> DataFrame:
    """Rows whose (possibly normalised) class column equals ``value``."""
    return df.filter(value_col == F.lit(value))


def filter_expr(df: DataFrame, predicate: str) -> DataFrame:
    """Rows matching a SQL predicate such as ``label = 1 AND prediction <> label``."""
    return df.filter(F.expr(predicate))


def encode_outcome(df: DataFrame, indicator: Column, out: str = "label") -> DataFrame:
    """Add a 0/1 label column computed by ``indicator``."""
    return df.withColumn(out, indicator)


def decode_prediction(df: DataFrame, col: str, positive: str = "yes", negative: str = "no",
                      out: str = "answer") -> DataFrame:
    """Map a numeric prediction back to text: 1.0 gives ``positive``, anything else ``negative``."""
    return df.withColumn(out, F.when(F.col(col) == 1.0, F.lit(positive)).otherwise(F.lit(negative)))


def first_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (a per-partition top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return a.unionByName(b)


def dealt_evenly(df: DataFrame, key: str, part_rows: int | None = None) -> DataFrame:
    """The same rows in partitions of about ``part_rows`` (``PART_ROWS``) each, in the order of ``key`` (practically unique).

    What a task holds then doesn't grow with the table, and draws that follow the
    order of rows don't depend on how they were stored.  Small tables still get
    a partition per core, but not for less than a tenth of ``part_rows``.
    """
    n, part_rows = df.count(), part_rows or PART_ROWS
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(math.ceil(n / part_rows), min(cores, math.ceil(10 * n / part_rows)), 1)
    return df.repartition(parts, key).sortWithinPartitions(key)


def classes_by_frequency(df: DataFrame, label: Column, label_name: str = "outcome") -> DataFrame:
    """Classes by descending count, ties by class ascending with NULL last, ranked 1, 2, ...

    The ranking window runs over the grouped result (one row per class).
    """
    grouped = df.groupBy(label.alias(label_name)).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last(label_name))
    return grouped.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Written as ``max_by`` in a grouped aggregate rather than a ranking window:
    the partial aggregate keeps one row per key in every map task before the
    shuffle, so re-delivered copies and a key holding a large share of rows
    collapse early, and no task ever sorts a whole key group.  Rows with equal
    key and version must be identical (copies), so which copy wins is irrelevant.
    The key column is the grouping column itself, so the result is known to be
    hash-partitioned by it and later joins or writes keyed by it need no
    further shuffle.
    """
    others = [c for c in df.columns if c != key]
    packed = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(version))
    out = df.groupBy(key).agg(packed.alias("__row")).select(key, "__row.*")
    return out.select(*[F.col(f"`{c}`") for c in df.columns])
