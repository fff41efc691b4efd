"""Operators on small hand-built inputs with hand-computed answers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from propensa.functions.columns import labelled_outcome
from propensa.operators import evaluation as E
from propensa.operators import frames, profile


def test_missing_counts_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "unknown")], "x double, k string")
    got = {r.feature: (r.n_nan, r.n_null) for r in profile.missing_counts(df).collect()}
    assert got == {"x": (1, 1), "k": (0, 1)}


def test_describe_and_quartiles(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 7)], "i int")
    row = profile.summary_quartiles(df, ["i"], exact=True).first()
    assert row["count"] == 6 and row["mean"] == 3.5
    assert abs(row["stddev"] - 1.870829) < 1e-6
    assert (row["p25"], row["p50"], row["p75"]) == (2.0, 3.0, 5.0)
    approx = profile.summary_quartiles(df, ["i"], exact=False).first()
    assert (approx["p25"], approx["p50"], approx["p75"]) == (2.0, 3.0, 5.0)
    desc = {r.summary: r.i for r in profile.describe_numeric(df, ["i"]).collect()}
    assert desc["min"] == 1.0 and desc["max"] == 6.0 and desc["count"] == 6.0


def test_null_level_is_not_the_text_null(spark):
    df = spark.createDataFrame([(None, "no"), ("null", "yes")], "k string, y string")
    vc = {(r.value, r.n) for r in profile.value_counts(df, ["k"]).collect()}
    assert vc == {(None, 1), ("null", 1)}
    ct = {(r.value, r.n_neg, r.n_pos) for r in
          profile.crosstab_all(df, ["k"], labelled_outcome("y"), "no", "yes").collect()}
    assert ct == {(None, 1, 0), ("null", 0, 1)}


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1, 6, 5), (2, 4, 5), (3, 2, 5)], "a int, b int, c int")
    m = {(r.a, r.b): r.r for r in
         profile.correlation_matrix(df, [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))]).collect()}
    assert abs(m[("a", "b")] + 1.0) < 1e-12 and m[("a", "a")] == 1.0
    assert m[("a", "c")] is None and m[("c", "c")] is None
    assert len(m) == 9
    pairs = profile.correlation_pairs(
        profile.correlation_matrix(df, [("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))]), ["a", "b", "c"])
    assert {(r.a, r.b) for r in pairs.collect()} == {("b", "a"), ("c", "a"), ("c", "b")}


def test_bin_edges(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 7)] + [(None,)], "i int")
    got = [r.n for r in profile.histogram(df, ["i"], bins=5).orderBy("bin").collect()]
    assert got == [1, 1, 1, 1, 2]
    const = spark.createDataFrame([(4,), (4,)], "i int")
    assert [r.n for r in profile.histogram(const, ["i"], bins=3).orderBy("bin").collect()] == [2, 0, 0]


def test_pair_density_counts(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (None, 5)], "a int, b int")
    got = {(r.bin_a, r.bin_b): r.n for r in profile.pair_density(df, ["a", "b"], bins=2).collect()}
    assert got == {(1, 1): 1, (2, 2): 2}


def test_lopsided_errors(spark):
    rows = [(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 4
    df = spark.createDataFrame(rows, "label double, prediction double").withColumn("g", F.lit("m"))
    c = E.confusion_counts(df, ["g"]).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (3, 1, 2, 4)
    m = E.classification_metrics(df, ["g"]).first()
    assert abs(m.accuracy - 0.7) < 1e-12 and abs(m.precision - 0.8) < 1e-12
    assert abs(m.recall - 2 / 3) < 1e-12 and abs(m.f1 - 0.727273) < 1e-6
    cells = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(df, ["g"]).collect()}
    assert cells == {(0.0, 0.0): 3, (0.0, 1.0): 1, (1.0, 0.0): 2, (1.0, 1.0): 4}


def test_no_predicted_positives(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0)], "label double, prediction double").withColumn("g", F.lit(1))
    m = E.classification_metrics(df, ["g"]).first()
    assert m.precision is None and m.f1 is None and m.recall == 0.0


def test_tied_scores_roc_and_auc(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)], "score double, label double")
    df = df.withColumn("g", F.lit("m"))
    pts = sorted((r.fpr, r.tpr) for r in E.roc_curve(df, ["g"], F.col("score"), F.col("label")).collect())
    assert pts == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert E.roc_auc(df, ["g"], F.col("score"), F.col("label")).first().auc == 0.875
    curve = E.roc_curve(df, ["g"], F.col("score"), F.col("label"))
    assert E.curve_area(curve, ["g"]).first().area == 0.875
    assert abs(E.roc_auc_binned(df, ["g"], F.col("score"), F.col("label")).first().auc - 0.875) < 1e-12


def test_one_class_auc_is_null(spark):
    df = spark.createDataFrame([(0.9, 1.0), (0.2, 1.0)], "score double, label double").withColumn("g", F.lit(1))
    assert E.roc_auc(df, ["g"], F.col("score"), F.col("label")).first().auc is None
    curve = E.roc_curve(df, ["g"], F.col("score"), F.col("label"))
    assert all(r.fpr is None for r in curve.collect())
    assert E.curve_area(curve, ["g"]).first().area is None


def test_auc_against_pairwise_count(spark):
    # made-up scores with many ties, spread over many ranges
    rows = [((i * 37) % 101 / 100.0, float((i * 7) % 3 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "score double, label double").withColumn("g", F.lit(1))
    pos = [s for s, lab in rows if lab == 1.0]
    neg = [s for s, lab in rows if lab == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    want = wins / (len(pos) * len(neg))
    got = E.roc_auc(df, ["g"], F.col("score"), F.col("label")).first().auc
    assert abs(got - want) < 1e-12
    area = E.curve_area(E.roc_curve(df, ["g"], F.col("score"), F.col("label")), ["g"]).first().area
    assert abs(area - want) < 1e-12


def test_frames_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", 1.0)], "k int, s string, x double")
    assert frames.select_by_type(df, "numeric").columns == ["k", "x"]
    assert frames.select_by_type(df, "categorical").columns == ["s"]
    with pytest.raises(ValueError):
        frames.rename_column(df, "missing", "other")
    with pytest.raises(ValueError):
        frames.select_columns(df, ["k", "nope"])
    assert frames.filter_expr(df, "k = 1 AND s <> 'b'").count() == 1
    assert frames.drop_columns(df, ["x"]).columns == ["k", "s"]
    assert frames.union_all(df, df).count() == 4
    top = frames.first_rows(df, 1, [F.desc("k")]).first()
    assert top.k == 2
    dec = {r.k: r.answer for r in frames.decode_prediction(df.withColumn("p", F.col("x") - 1), "p").collect()}
    assert dec == {1: "yes", 2: "no"}
    score, is_class = E.class_score(F.array(F.lit(0.25), F.lit(0.75)), F.lit(1.0), 1)
    r = df.select(score.alias("s"), is_class.alias("c")).first()
    assert (r.s, r.c) == (0.75, 1)


def test_latest_version_collapses_copies(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 5, "c")]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    got = sorted(tuple(r) for r in frames.latest_version(df, "k", "v").collect())
    assert got == [(1, 2, "b"), (2, 5, "c")]


def test_top_k_per_group(spark):
    rows = [(g, i, float(i % 7)) for g in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, id int, score double")
    out = E.rank_within(df, ["g"], [F.desc("score"), F.asc("id")], 5).collect()
    for g in range(3):
        mine = sorted((r.rank, r.id) for r in out if r.g == g)
        want = sorted([(i, s) for _, i, s in rows if _ == g], key=lambda t: (-t[1], t[0]))[:5]
        assert [i for _, i in mine] == [i for i, _ in want]


def test_distinct_counts_small_are_exact(spark):
    rows = [(i % 37, f"v{i % 91}") for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = {r.feature: r.n_distinct for r in profile.approx_distinct_counts(df).collect()}
    assert got == {"a": 37, "b": 91}
    big = spark.range(0, 50_000).select((F.col("id") * 7).alias("x"))
    est = profile.approx_distinct_counts(big).first().n_distinct
    assert math.isclose(est, 50_000, rel_tol=0.05)


def test_label_index_with_named_positive(spark):
    from propensa.operators.features import label_index

    df = spark.createDataFrame([("yes",), ("yes",), ("no",)], "y string")
    named = {r.y: r.label for r in label_index(df, "y", positive="yes", negative="no").collect()}
    assert named == {"yes": 1.0, "no": 0.0}
    by_freq = {r.y: r.label for r in label_index(df, "y").collect()}
    assert by_freq == {"yes": 0.0, "no": 1.0}
    assert frames.row_count(df).first().n == 3


def test_exact_quantiles(spark):
    # made-up values with ties and a long tail
    rows = [((i * 7919) % 1000 if i % 5 else 3,) for i in range(5000)]
    got = profile.exact_quantiles(spark.createDataFrame(rows, "v int"), ["v"], [0.25, 0.5, 0.75]).first()
    values = sorted(r[0] for r in rows)
    assert [got.p25, got.p50, got.p75] == [float(values[math.ceil(p * len(values)) - 1]) for p in (0.25, 0.5, 0.75)]


def test_group_with_null_scores_only_keeps_its_row(spark):
    df = spark.createDataFrame([("a", 0.1, 0), ("a", 0.9, 1), ("b", None, 1), ("b", None, 0)], "g string, s double, y int")
    args = df, ["g"], F.col("s"), F.col("y")
    for auc in (E.roc_auc(*args), E.roc_auc_binned(*args),
                E.curve_area(E.roc_curve(*args), ["g"])):
        assert {r[0]: r[1] for r in auc.collect()} == {"a": 1.0, "b": None}


def test_distinct_counts_include_the_empty_string(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "s string")
    assert [tuple(r) for r in profile.approx_distinct_counts(df).collect()] == [("s", 3)]


def test_appended_contacts_are_seen_in_the_same_session(spark, sf0001, tmp_path):
    from propensa.plans.common import model_rows_table

    stored = spark.read.parquet(f"{sf0001}/contacts.parquet")
    stored.filter("contact_id % 2 = 0").write.parquet(str(tmp_path / "contacts.parquet"))
    before = model_rows_table(spark, str(tmp_path)).count()
    stored.filter("contact_id % 2 = 1").write.mode("append").parquet(str(tmp_path / "contacts.parquet"))
    assert model_rows_table(spark, str(tmp_path)).count() == model_rows_table(spark, sf0001).count() > before
