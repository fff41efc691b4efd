"""Profiling operators: frequencies, summaries, crosstabs, correlations, histograms.

Every operator scans its input once (or twice where a range must be known
before binning) regardless of the number of columns: columns are unpivoted into
``(feature, value)`` pairs or folded into one wide aggregate.  All aggregates
are partial + final, so a hot value is combined inside each map task before
anything is shuffled, and only aggregated rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa.operators.ordered import running_sums

STATS = ("count", "mean", "stddev", "min", "max")


def _pairs(cols: list[str], value_of=None) -> Column:
    """An array of (feature, value) structs, one per column, values as text."""
    value_of = value_of or (lambda c: F.col(c).cast("string"))
    return F.array(*[F.struct(F.lit(c).alias("feature"), value_of(c).alias("value")) for c in cols])


def unpivot_text(df: DataFrame, cols: list[str], keep: list[Column] | None = None, value_of=None) -> DataFrame:
    """Long form ``(feature, value)`` of ``cols`` with values cast to text, plus ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.inline(_pairs(cols, value_of)))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per value of each column: feature, value (text, NULL kept), n."""
    return unpivot_text(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The distinct stored values of each column: feature, value."""
    return unpivot_text(df, cols).distinct()


def group_counts(df: DataFrame, features: list[str], by: Column, by_name: str = "outcome") -> DataFrame:
    """Rows per (feature, value, ``by``); pairs that do not occur give no row."""
    long = unpivot_text(df, features, keep=[by.alias(by_name)])
    return long.groupBy("feature", "value", by_name).agg(F.count(F.lit(1)).alias("n"))


def group_share(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Rows per group and their share of all rows.

    The total is summed from the grouped counts into one row, which is
    broadcast to every group, so no single task ever gathers the groups and the
    input is scanned once.
    """
    grouped = df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("n"))
    total = grouped.agg(F.sum("n").alias("__total")).withColumn("__one", F.lit(1))
    joined = grouped.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
    return joined.select(key_name, "n", (F.col("n") / F.col("__total")).alias("share"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL count and NaN count (NaN only exists in floating columns)."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"null__{f.name}"))
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan__{f.name}"))
    row = df.agg(*aggs)
    structs = []
    for f in df.schema.fields:
        nan = F.col(f"`nan__{f.name}`") if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.lit(0).cast("bigint")
        structs.append(
            F.struct(
                F.lit(f.name).alias("feature"),
                F.col(f"`null__{f.name}`").alias("n_null"),
                nan.alias("n_nan"),
            )
        )
    return row.select(F.inline(F.array(*structs)))


def numeric_aggregates(cols: list[str]) -> list[Column]:
    """``<statistic>__<column>`` for every one of ``STATS`` and each column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    return aggs


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min, max: one row per statistic, one double column per input."""
    row = df.agg(*numeric_aggregates(cols))
    structs = [
        F.struct(
            F.lit(s).alias("summary"),
            *[F.col(f"{s}__{c}").cast("double").alias(c) for c in cols],
        )
        for s in STATS
    ]
    return row.select(F.inline(F.array(*structs)))


def numeric_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per numeric column (all integer and floating columns by default):
    feature, count, mean, stddev, min, max."""
    cols = cols or numeric_columns(df)
    row = df.agg(*numeric_aggregates(cols))
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"count__{c}").alias("count"),
            *[F.col(f"{s}__{c}").cast("double").alias(s) for s in STATS[1:]],
        )
        for c in cols
    ]
    return row.select(F.inline(F.array(*structs)))


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count (as text), smallest and largest value by code point: one row per statistic."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).cast("string").alias(f"count__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(s).alias("summary"), *[F.col(f"{s}__{c}").alias(c) for c in cols])
        for s in ("count", "min", "max")
    ]
    return row.select(F.inline(F.array(*structs)))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact discrete quantiles: per column, the smallest stored value v with
    at least ``p * count`` values <= v.  Returns feature plus one column per p.

    Values are first counted per distinct value (a partial aggregate).  The
    cumulative counts are range-bucketed running sums, so no column is ever
    ordered in one task.
    """
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols]))
    ).filter(F.col("v").isNotNull())
    vc = long.groupBy("feature", "v").agg(F.count(F.lit(1)).alias("k"))
    cum = running_sums(vc, ["feature"], "v", ["k"], descending=False)
    totals = vc.groupBy("feature").agg(F.sum("k").alias("__total"))  # a row per column
    cum = cum.join(F.broadcast(totals), "feature")
    aggs = [F.min(F.when(F.col("cum_k") >= F.lit(p) * F.col("__total"), F.col("v"))).alias(_qname(p)) for p in probs]
    return cum.groupBy("feature").agg(*aggs)


def _qname(p: float) -> str:
    return f"p{round(p * 100):d}"


def summary_quartiles(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Describe statistics plus 25th, 50th and 75th percentiles, one row per column.

    ``exact=False`` uses ``percentile_approx`` (a mergeable sketch; rank error at
    most 1/accuracy of the count), the choice for very large tables.
    """
    probs = [0.25, 0.5, 0.75]
    stats = numeric_profile(df, cols)
    if exact:
        q = exact_quantiles(df, cols, probs)
    else:
        row = df.agg(
            *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q__{c}") for c in cols]
        )
        q = row.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("feature"),
                            *[F.col(f"q__{c}")[i].alias(_qname(p)) for i, p in enumerate(probs)],
                        )
                        for c in cols
                    ]
                )
            )
        )
    out = stats.join(q, "feature", "left")
    return out.select("feature", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def crosstab(df: DataFrame, row: Column, row_name: str, col: Column, values: list[str]) -> DataFrame:
    """Wide contingency table: one row per ``row`` value, one count column per listed ``col`` value.

    Written as conditional counts rather than ``pivot`` so the values are fixed
    (no extra job to discover them) and absent pairs count 0.
    """
    return df.groupBy(row.alias(row_name)).agg(*[F.count_if(col == v).alias(v) for v in values])


def crosstab_all(df: DataFrame, features: list[str], outcome: Column, negative: str, positive: str,
                 value_of=None) -> DataFrame:
    """Every feature against a two-class outcome in long form: feature, value, n_neg, n_pos."""
    long = unpivot_text(df, features, keep=[outcome.alias("__outcome")], value_of=value_of)
    return long.groupBy("feature", "value").agg(
        F.count_if(F.col("__outcome") == negative).alias("n_neg"),
        F.count_if(F.col("__outcome") == positive).alias("n_pos"),
    )


def pearson(x: str, y: str) -> Column:
    """Pearson r of two columns over rows where neither is null; null if one is constant or fewer than two rows remain."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))


def correlation_matrix(df: DataFrame, variables: list[tuple[str, Column]]) -> DataFrame:
    """Pearson r for every ordered pair of variables, diagonal included.

    Each pair uses the rows where both are non-null.  Rows are unpivoted into
    one ``(a, b, x, y)`` row per unordered pair and grouped by pair, so the
    aggregate holds three mergeable, numerically stable co-moments
    (``regr_sxx``/``regr_syy``/``regr_sxy``) per group and stays inside
    generated code however many variables there are; the partial aggregate
    leaves one row per pair and task before the shuffle.  r is NULL when a
    variable is constant or fewer than two rows remain.
    """
    names = [n for n, _ in variables]
    proj = df.select(*[c.cast("double").alias(n) for n, c in variables])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    long = proj.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs
    ])))
    moments = long.groupBy("a", "b").agg(
        F.regr_sxx(F.col("y"), F.col("x")).alias("sxx"),
        F.regr_syy(F.col("y"), F.col("x")).alias("syy"),
        F.regr_sxy(F.col("y"), F.col("x")).alias("sxy"),
    )
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    r = (
        F.when(F.col("a") == F.col("b"), F.when(sxx > 0, F.lit(1.0)))
        .when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))
    )
    both = F.when(
        F.col("a") == F.col("b"), F.array(F.struct(F.col("a"), F.col("b"), r.alias("r")))
    ).otherwise(F.array(
        F.struct(F.col("a"), F.col("b"), r.alias("r")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), r.alias("r")),
    ))
    return moments.select(F.inline(both))


def correlation_pairs(matrix: DataFrame, order: list[str]) -> DataFrame:
    """The strict lower triangle of a correlation matrix: pairs where b comes before a."""
    pos = F.create_map(*[x for i, n in enumerate(order) for x in (F.lit(n), F.lit(i))])
    return matrix.filter(pos[F.col("b")] < pos[F.col("a")])


def column_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column's non-null values (one small aggregate collected to the driver)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"mn__{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"mx__{c}") for c in cols]).first()
    return {c: (row[f"mn__{c}"], row[f"mx__{c}"]) for c in cols}


def bin_expr(x: Column, mn: float, mx: float, bins: int) -> Column:
    """Equal-width bin 1..bins of ``x`` over [mn, mx]; the maximum falls in the last bin,
    and a constant column puts every value in bin 1."""
    if mn is None or mx is None:
        return F.lit(None).cast("int")
    if mx == mn:
        return F.when(x.isNotNull(), F.lit(1))
    raw = F.floor(F.lit(float(bins)) * (x.cast("double") - F.lit(mn)) / F.lit(mx - mn))
    return F.when(x.isNotNull(), F.least(F.lit(bins), F.lit(1) + raw.cast("int")).cast("int"))


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram per column: feature, bin, lo, hi, n, with empty bins as 0.

    Ranges come from a first aggregate; the second pass bins every value with
    the ranges as literals and counts with a partial aggregate.  The bin grid
    (columns x bins rows) is built from the same literals.
    """
    spark = df.sparkSession
    ranges = column_ranges(df, cols)
    long = df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), bin_expr(F.col(c), *ranges[c], bins).alias("bin"))
            for c in cols
        ]))
    ).filter(F.col("bin").isNotNull())
    counts = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid_rows = []
    for c in cols:
        mn, mx = ranges[c]
        for b in range(1, bins + 1):  # a column without values has bins without bounds
            lo, hi = (None, None) if mn is None else (mn + (b - 1) * (mx - mn) / bins, mn + b * (mx - mn) / bins)
            grid_rows.append((c, b, lo, hi))
    grid = spark.createDataFrame(grid_rows, "feature string, bin int, lo double, hi double")
    out = F.broadcast(grid).join(counts, ["feature", "bin"], "left")
    return out.select("feature", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def pair_density(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Joint bin counts for each pair (a before b): a, b, bin_a, bin_b, n; empty cells omitted."""
    ranges = column_ranges(df, cols)
    binned = df.select(*[bin_expr(F.col(c), *ranges[c], bins).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
        for i, a in enumerate(cols)
        for b in cols[i + 1:]
    ]
    long = binned.select(F.inline(F.array(*structs))).filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("a", "b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_counts(df: DataFrame, cols: list[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, with mergeable HLL sketches.

    ``lg_k`` = 14 gives about 0.8% relative standard error; small cardinalities
    are counted exactly while the sketch is still in its list/set mode.
    """
    cols = cols or df.columns
    aggs = []
    for f in df.schema.fields:
        if f.name not in cols:
            continue
        c = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
            c = c.cast("string")
        if not isinstance(f.dataType, (T.IntegerType, T.LongType, T.BinaryType)):
            c = F.concat(F.lit("="), c)  # sketches leave out empty strings
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(f.name))
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("bigint").alias("n_distinct")) for c in cols
    ])))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of integer and floating columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def column_kinds(df: DataFrame) -> list[tuple[int, str, str, str]]:
    """(ordinal, name, type name, kind) per column: numeric, categorical (strings) or other."""
    out = []
    for i, f in enumerate(df.schema.fields):
        if isinstance(f.dataType, T.NumericType):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "categorical"
        else:
            kind = "other"
        out.append((i, f.name, f.dataType.simpleString(), kind))
    return out
