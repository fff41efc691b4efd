"""Reproducible sampling, rebalancing and splitting.

Draws are keyed (see ``propensa.functions.hashing``): a row's fate depends only
on a salt, the seed and the row itself, never on partitioning or task order, so
results are identical on any cluster layout and a recomputed task redraws
exactly what it drew before.

Identical rows must still be drawn independently.  Where rows carry no key, those
that repeat are therefore collapsed to ``(row, multiplicity)`` with a partial
aggregate (copies merge inside each map task, so even a row repeated a billion
times costs one shuffled record per task) and re-expanded with a copy ordinal
that enters the hash.  A row with very many copies is expanded in bounded chunks
spread over tasks, never in one task.  Rows without copies stay where they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.hashing import poisson_count, uniform

# Largest number of copies of one row expanded by a single task.
COPY_CHUNK = 100_000

# Repeated rows whose fingerprints all tasks get (16 bytes each).
KNOWN_COPIES = 1_000_000

# Largest Poisson rate drawn from one threshold table; larger rates are split into parts.
MAX_PART_RATE = 64.0


@dataclass(frozen=True)
class Imbalance:
    major: str
    minor: str
    n_major: int
    n_minor: int

    @property
    def ratio(self) -> int:
        return self.n_major // self.n_minor


def imbalance(df: DataFrame, outcome: Column, negative: str = "no", positive: str = "yes") -> Imbalance:
    """Majority and minority class of a two-class outcome (``negative`` wins a tie).

    One grouped count; its two numbers are fetched to the driver because the
    rebalancing rate must be known before drawing.  Fails when a class is empty.
    """
    row = df.agg(
        F.count_if(outcome == negative).alias("neg"),
        F.count_if(outcome == positive).alias("pos"),
    ).first()
    return class_sizes(int(row["neg"]), int(row["pos"]), negative, positive)


def class_sizes(neg: int, pos: int, negative: str = "no", positive: str = "yes") -> Imbalance:
    """Majority and minority, given the number of rows of each class."""
    if neg == 0 or pos == 0:
        raise ValueError(f"both classes are needed to rebalance: {negative}={neg}, {positive}={pos}")
    if neg >= pos:
        return Imbalance(negative, positive, neg, pos)
    return Imbalance(positive, negative, pos, neg)


def imbalance_table(df: DataFrame, outcome: Column, negative: str = "no", positive: str = "yes") -> DataFrame:
    """One-row report: major, minor, n_major, n_minor, ratio = floor(n_major / n_minor).

    Stays lazy; evaluating it raises an error when a class has no rows.
    """
    counts = df.agg(
        F.count_if(outcome == negative).alias("neg"),
        F.count_if(outcome == positive).alias("pos"),
    )
    neg_major = F.col("neg") >= F.col("pos")
    n_major = F.greatest("neg", "pos")
    n_minor = F.least("neg", "pos")
    ratio = F.when(
        n_minor > 0,
        F.floor(n_major / n_minor).cast("bigint"),
    ).otherwise(F.raise_error(F.lit(f"both classes are needed: one of '{negative}' or '{positive}' has no rows")).cast("bigint"))
    return counts.select(
        F.when(neg_major, F.lit(negative)).otherwise(F.lit(positive)).alias("major"),
        F.when(neg_major, F.lit(positive)).otherwise(F.lit(negative)).alias("minor"),
        n_major.cast("bigint").alias("n_major"),
        n_minor.cast("bigint").alias("n_minor"),
        ratio.alias("ratio"),
    )


def _fingerprint(df: DataFrame) -> DataFrame:
    """Two hashes of the whole row, ``__a`` and ``__b``: equal rows share them, others practically never do."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.withColumns({"__a": F.xxhash64(*cols), "__b": F.xxhash64(F.lit("b"), *cols)})


def _numbered(grouped: DataFrame, chunk: int) -> DataFrame:
    """Rows with their number of copies ``__m`` written out as ``__copy`` 1..m.

    Rows with at most ``chunk`` copies are expanded where they land; bigger
    groups are first cut into chunk descriptors that are redistributed, so each
    task expands at most ``chunk`` copies of a row.
    """
    cols = [F.col(f"`{c}`") for c in grouped.columns if c != "__m"]
    small = grouped.filter(F.col("__m") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__m"))).alias("__copy")
    )
    big = grouped.filter(F.col("__m") > chunk)
    big = big.select(
        *cols, "__m",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__m") - 1) / chunk).cast("bigint"))).alias("__c"),
    )
    big = big.repartition(F.xxhash64(*cols, F.col("__c")))
    big = big.select(
        *cols,
        F.explode(
            F.sequence(F.col("__c") * chunk + 1, F.least(F.col("__m"), (F.col("__c") + 1) * chunk))
        ).alias("__copy"),
    )
    return small.unionByName(big)


def with_copy_ordinal(df: DataFrame, chunk: int = COPY_CHUNK, known: int = KNOWN_COPIES) -> DataFrame:
    """Every row once, plus ``__copy`` numbering identical rows 1..m and the row's fingerprint.

    A first pass shuffles fingerprints only and finds those that repeat.  While
    there are at most ``known`` of them, all tasks get them, and only rows
    that do repeat are shuffled; beyond that all rows are.
    """
    marked = _fingerprint(df)
    repeated = marked.groupBy("__a", "__b").agg(F.count(F.lit(1)).alias("__m")).filter("__m > 1").select("__a", "__b")
    found = repeated.limit(known + 1).toArrow()
    if found.num_rows <= known:
        repeated = F.broadcast(df.sparkSession.createDataFrame(found, repeated.schema))
    once = marked.join(repeated, ["__a", "__b"], "left_anti").withColumn("__copy", F.lit(1).cast("bigint"))
    copies = marked.join(repeated, ["__a", "__b"], "left_semi")
    grouped = copies.groupBy(*[F.col(f"`{c}`") for c in marked.columns]).agg(F.count(F.lit(1)).alias("__m"))
    return once.select(*[F.col(f"`{c}`") for c in marked.columns], "__copy").unionByName(_numbered(grouped, chunk))


# What tells a row without a key, and each of its copies, from all others.
_COPY_KEY = ["__a", "__b", "__copy"]


def sample_bernoulli(df: DataFrame, fraction: float, seed: int, key: list[str] | None = None,
                     salt: str = "bernoulli") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``key`` (columns unique per row) no shuffle is needed; without it,
    identical rows are numbered first so each copy has its own draw.
    """
    base = df if key else with_copy_ordinal(df)
    kept = base.filter(uniform(f"{salt}:{seed}", *(key or _COPY_KEY)) < F.lit(float(fraction)))
    return kept if key else kept.drop(*_COPY_KEY)


def sample_with_replacement(df: DataFrame, rate: float, seed: int, key: list[str] | None = None,
                            salt: str = "poisson") -> DataFrame:
    """Emit each row k times, k ~ Poisson(rate) drawn per row (rate may exceed 1).

    Rates above ``MAX_PART_RATE`` are drawn as the sum of independent
    Poisson(rate / m) parts (exact, as sums of independent Poisson draws are
    Poisson), so the threshold table stays small for any rate.
    """
    base = df if key else with_copy_ordinal(df)
    counted = base.withColumn("__k", _times_drawn(rate, f"{salt}:{seed}", key or _COPY_KEY)).filter(F.col("__k") > 0)
    out = counted.withColumn("__rep", F.explode(F.sequence(F.lit(1), F.col("__k")))).drop("__k", "__rep")
    return out if key else out.drop(*_COPY_KEY)


def _times_drawn(rate: float, salt: str, keys: list[str]) -> Column:
    """The Poisson(rate) draw of a row."""
    if rate <= MAX_PART_RATE:
        return poisson_count(uniform(salt, *keys), rate)
    parts = math.ceil(rate / MAX_PART_RATE)
    return F.aggregate(F.sequence(F.lit(0), F.lit(parts - 1)), F.lit(0),
                       lambda drawn, part: drawn + poisson_count(uniform(salt, *keys, part), rate / parts))


def oversample_minority(df: DataFrame, outcome: Column, seed: int = 1, key: list[str] | None = None,
                        negative: str = "no", positive: str = "yes") -> DataFrame:
    """All majority rows once plus a Poisson(ratio) resample of each minority row.

    The resample replaces the minority, so a minority row may be absent.  Only
    labelled rows are kept.  ``ratio`` = floor(n_major / n_minor).
    """
    labelled = df.filter(outcome.isin(negative, positive))
    imb = imbalance(labelled, outcome, negative, positive)
    major = labelled.filter(outcome == imb.major)
    minor = labelled.filter(outcome == imb.minor)
    return major.unionByName(sample_with_replacement(minor, float(imb.ratio), seed, key=key, salt="oversample"))


def oversampling_weights(df: DataFrame, outcome: Column, key: list[str], seed: int = 1, negative: str = "no",
                         positive: str = "yes", weight: str = "weight") -> DataFrame:
    """The rows that ``oversample_minority`` gives with ``key``, each once, with the number of its copies as ``weight``.

    Whatever takes weights learns the same from them, and nothing is copied,
    sorted or shuffled.
    """
    labelled = df.filter(outcome.isin(negative, positive))
    imb = imbalance(labelled, outcome, negative, positive)
    drawn = _times_drawn(float(imb.ratio), f"oversample:{seed}", key)
    weighted = labelled.withColumn(weight, F.when(outcome == imb.minor, drawn).otherwise(1).cast("double"))
    return weighted.filter(F.col(weight) > 0)


def undersample_majority(df: DataFrame, outcome: Column, seed: int, key: list[str] | None = None,
                         negative: str = "no", positive: str = "yes") -> DataFrame:
    """All minority rows once plus each majority row kept with probability 1 / ratio."""
    labelled = df.filter(outcome.isin(negative, positive))
    imb = imbalance(labelled, outcome, negative, positive)
    major = labelled.filter(outcome == imb.major)
    minor = labelled.filter(outcome == imb.minor)
    kept = sample_bernoulli(major, 1.0 / imb.ratio, seed, key=key, salt="undersample")
    return minor.unionByName(kept)


def undersampled_sizes(df: DataFrame, outcome: Column, seed: int, imb: Imbalance) -> DataFrame:
    """``outcome`` and ``n``: how many rows of each class ``undersample_majority`` keeps, given the classes' sizes.

    One scan, in which only fingerprints are shuffled.
    """
    rows = _fingerprint(df).withColumn("outcome", outcome).filter(F.col("outcome").isin(imb.major, imb.minor))
    copies = _numbered(rows.groupBy("outcome", "__a", "__b").agg(F.count(F.lit(1)).alias("__m")), COPY_CHUNK)
    kept = (F.col("outcome") == imb.minor) | (uniform(f"undersample:{seed}", *_COPY_KEY) < F.lit(1.0 / imb.ratio))
    return copies.filter(kept).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def split_side(key: list[Column | str], weights: tuple[float, ...], names: tuple[str, ...], seed: int,
               salt: str = "split") -> Column:
    """The side each key falls on: ranges of one keyed uniform draw, in weight order.

    All rows sharing a key share the draw, so they land on one side; no shuffle.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = uniform(f"{salt}:{seed}", *[F.col(k) if isinstance(k, str) else k for k in key])
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, n in zip(bounds, names[:-1]):
        expr = F.when(u < F.lit(b), F.lit(n)) if expr is None else expr.when(u < F.lit(b), F.lit(n))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def train_test_split(df: DataFrame, key: list[str], weights: tuple[float, float] = (0.7, 0.3), seed: int = 742,
                     split_col: str = "split") -> DataFrame:
    """Label every row ``train`` or ``test``; all rows of a key share one side."""
    return df.withColumn(split_col, split_side(key, weights, ("train", "test"), seed))
