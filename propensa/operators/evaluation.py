"""Evaluation of scored rows: confusion counts, metrics, ROC curve and area.

Operators take plain label, prediction and score columns, so they work for any
model and for stored scoring runs alike.  Everything is grouped by caller-given
group columns (for example model and data set) and computed in one pass where
possible; ROC work first collapses rows to one per distinct score, then uses
range-bucketed running sums, so no task ever orders a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.operators.ordered import running_sums, with_previous


def confusion_counts(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group, class 1 positive, from one conditional aggregate."""
    lab, pred = F.col(label), F.col(prediction)
    return df.groupBy(*group).agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def metrics_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    """Accuracy, precision, recall and F1; a zero denominator gives NULL."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return counts.select(
        *group,
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def classification_metrics(df: DataFrame, group: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    return metrics_from_counts(confusion_counts(df, group, label, prediction), group)


def confusion_matrix(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction",
                     classes: tuple[float, ...] = (0.0, 1.0)) -> DataFrame:
    """Long confusion matrix: group, actual, predicted, n, with zero cells.

    The cells are conditional counts of one aggregate, then unpivoted, so every
    class pair is present without a join to a class grid.
    """
    lab, pred = F.col(label), F.col(prediction)
    cells = [(a, p) for a in classes for p in classes]
    agg = df.groupBy(*group).agg(
        *[F.count_if((lab == a) & (pred == p)).alias(f"n_{i}") for i, (a, p) in enumerate(cells)]
    )
    structs = [
        F.struct(F.lit(a).cast("double").alias("actual"), F.lit(p).cast("double").alias("predicted"),
                 F.col(f"n_{i}").alias("n"))
        for i, (a, p) in enumerate(cells)
    ]
    return agg.select(*group, F.inline(F.array(*structs)))


def accuracy(df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, for any number of classes."""
    hit = F.when(F.col(label) == F.col(prediction), F.lit(1.0)).otherwise(F.lit(0.0))
    return df.groupBy(*group).agg(F.avg(hit).alias("accuracy"))


def score_counts(df: DataFrame, group: list[str], score: Column, label: Column) -> DataFrame:
    """Positives ``p`` and negatives ``n`` per group and distinct score.

    NULL scores count as neither, but their row keeps a group that has no others.
    """
    return (
        df.select(*group, score.alias("score"), label.alias("__label"))
        .groupBy(*group, "score")
        .agg(
            F.count_if(F.col("score").isNotNull() & (F.col("__label") == 1)).alias("p"),
            F.count_if(F.col("score").isNotNull() & (F.col("__label") != 1)).alias("n"),
        )
    )


def _class_totals(counts: DataFrame, group: list[str]) -> DataFrame:
    return counts.groupBy(*group).agg(F.sum("p").alias("__pos"), F.sum("n").alias("__neg"))


def roc_curve(df: DataFrame, group: list[str], score: Column, label: Column) -> DataFrame:
    """ROC points per group: threshold, fpr, tpr.

    One point at threshold +Infinity (0, 0) and one per distinct score t, with
    rows scoring >= t counted positive.  Rates are NULL when a class is absent.
    """
    counts = score_counts(df, group, score, label)
    totals = _class_totals(counts, group)
    cum = running_sums(counts, group, "score", ["p", "n"], descending=True)
    cum = cum.join(totals, group, "inner")
    points = cum.filter(F.col("score").isNotNull()).select(
        *group,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_n").cast("double"), F.col("__neg").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_p").cast("double"), F.col("__pos").cast("double")).alias("tpr"),
    )
    origin = totals.select(
        *group,
        F.lit(float("inf")).alias("threshold"),
        F.try_divide(F.lit(0.0), F.col("__neg").cast("double")).alias("fpr"),
        F.try_divide(F.lit(0.0), F.col("__pos").cast("double")).alias("tpr"),
    )
    return origin.unionByName(points)


def curve_area(curve: DataFrame, group: list[str], x: str = "fpr", y: str = "tpr") -> DataFrame:
    """Trapezoid area under each group's curve, points ordered by (x, y).

    NULL when any point of the group has a NULL coordinate.
    """
    complete = curve.groupBy(*group).agg(F.bool_and(F.col(x).isNotNull() & F.col(y).isNotNull()).alias("__ok"))
    pts = curve.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*group, x, y)
    pts = with_previous(pts, group, [x, y], [x, y])
    trap = (F.col(x) - F.col(f"prev_{x}")) * (F.col(y) + F.col(f"prev_{y}")) / F.lit(2.0)
    areas = pts.groupBy(*group).agg(F.coalesce(F.sum(trap), F.lit(0.0)).alias("area"))
    out = complete.join(areas, group, "left")
    return out.select(*group, F.when(F.col("__ok"), F.col("area")).alias("area"))


def roc_auc(df: DataFrame, group: list[str], score: Column, label: Column) -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    AUC = sum over distinct scores of n_s * (positives above s + p_s / 2) / (P * N),
    from running sums over the distinct-score table.  NULL when a class is absent.
    """
    counts = score_counts(df, group, score, label)
    return _auc_from_counts(counts, group)


def _auc_from_counts(counts: DataFrame, group: list[str], n_ranges: int | None = None) -> DataFrame:
    kwargs = {} if n_ranges is None else {"n_ranges": n_ranges}
    cum = running_sums(counts, group, "score", ["p"], descending=True, **kwargs)
    term = F.col("n").cast("double") * (F.col("cum_p").cast("double") - F.col("p").cast("double") / F.lit(2.0))
    agg = cum.groupBy(*group).agg(
        F.sum(term).alias("__s"),
        F.sum("p").cast("double").alias("__pos"),
        F.sum("n").cast("double").alias("__neg"),
    )
    pos, neg = F.col("__pos"), F.col("__neg")
    return agg.select(*group, F.when((pos > 0) & (neg > 0), F.col("__s") / (pos * neg)).alias("auc"))


def roc_auc_binned(df: DataFrame, group: list[str], score: Column, label: Column, num_bins: int = 1000) -> DataFrame:
    """Approximate AUC with each group's scores cut into at most ``num_bins``
    equal-frequency bins (rows of one bin count as tied), like a thinned curve.

    The bins are approximate quantiles of the group's scores; the AUC pass then
    runs over at most ``num_bins`` rows per group.
    """
    counts = score_counts(df, group, score, label)
    probs = [i / num_bins for i in range(1, num_bins)]
    bounds = (
        df.select(*group, score.alias("score"))
        .groupBy(*group)
        .agg(F.array_distinct(F.percentile_approx("score", probs, 20 * num_bins)).alias("__b"))
    )
    binned = counts.join(bounds, group, "inner")
    binned = binned.withColumn("score", F.size(F.filter("__b", lambda b: b < F.col("score"))).cast("double"))
    binned = binned.groupBy(*group, "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    return _auc_from_counts(binned, group, n_ranges=4)


def score_histogram(df: DataFrame, group: list[str], score: Column, label: Column, bins: int = 10) -> DataFrame:
    """Rows per group, label and score bin = min(bins, 1 + floor(bins * score)); empty cells omitted."""
    b = F.when(score.isNotNull(), F.least(F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * score).cast("int")))
    return (
        df.select(*group, label.alias("label"), b.alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy(*group, "label", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def calibration(df: DataFrame, group: list[str], score: Column, label: Column, bins: int = 10) -> DataFrame:
    """Mean score against the observed rate of class 1 per group and score bin, empty bins included.

    Bins are those of ``score_histogram``.  A group's bins, a handful of rows,
    are laid out from one grouped scan.
    """
    b = F.least(F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * F.col("score")).cast("int"))
    rows = df.select(*group, score.alias("score"), (label == 1).cast("double").alias("hit"))
    binned = rows.groupBy(*group, F.when(F.col("score").isNotNull(), b).alias("bin")).agg(
        F.count("score").alias("n"), F.avg("score").alias("mean_score"), F.avg("hit").alias("observed_rate"))
    entry = F.when(F.col("bin").isNotNull(), F.struct("bin", F.struct("n", "mean_score", "observed_rate")))
    cells = binned.groupBy(*group).agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    out = cells.select(*group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "cells")
    cell = F.try_element_at("cells", F.col("bin"))
    return out.select(*group, "bin", F.coalesce(cell["n"], F.lit(0)).cast("bigint").alias("n"),
                      cell["mean_score"].alias("mean_score"), cell["observed_rate"].alias("observed_rate"))


def class_score(probability: Column, label: Column, cls: int = 1) -> tuple[Column, Column]:
    """(score, is_class): the class's probability (0-based slot) and a matching 0/1 indicator."""
    score = F.try_element_at(probability, F.lit(cls + 1))
    is_class = F.when(label == F.lit(float(cls)), F.lit(1)).otherwise(F.lit(0))
    return score, is_class


def compare_models(acc: DataFrame, auc: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy and AUC side by side, one row per key."""
    return acc.join(auc, keys, "full")


def best_row(table: DataFrame, metric: str, name_col: str = "model") -> DataFrame:
    """The single row with the highest ``metric``; ties go to the name first in ascending order."""
    return table.orderBy(F.desc_nulls_last(metric), F.asc(name_col)).limit(1)


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their rank 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so a group holding many rows ships at most ``k`` of them per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_part(df: DataFrame, group: str, score: str, key: str, parts: int = 10) -> DataFrame:
    """The best-scored rows of each group: one of ``parts``, rounded up, ties by ascending ``key`` (unique).

    The score at which to cut comes from running sums over distinct scores.
    Only rows tied at the cut are then ordered by key, also in ranges, so no task
    sorts a whole group.
    """
    cum = running_sums(df.groupBy(group, score).agg(F.count("*").alias("n")), [group], score, ["n"])
    sizes = df.groupBy(group).agg(F.ceil(F.count("*") / parts).alias("__top"))
    cut = cum.join(sizes, group).filter((F.col("cum_n") >= F.col("__top")) & (F.col("cum_n") - F.col("n") < F.col("__top")))
    cut = cut.select(group, F.col(score).alias("__cut"), (F.col("__top") - F.col("cum_n") + F.col("n")).alias("__short"))
    placed = df.join(cut, group)
    tied = placed.filter(F.col(score) == F.col("__cut")).withColumn("__one", F.lit(1))
    kept = running_sums(tied, [group], key, ["__one"], descending=False).filter(F.col("cum___one") <= F.col("__short"))
    return placed.filter(F.col(score) > F.col("__cut")).select(df.columns).unionByName(kept.select(df.columns))
