"""Sampling, rebalancing and splitting: bounds, independence and layout-independence."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from propensa.functions.hashing import poisson_cdf
from propensa.operators import sampling
from propensa.plans import contacts_state as C
from propensa.plans import sampling_jobs as J
from propensa.plans.common import outcome_col
from tests.oracle import assert_same


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_poisson_cdf_is_a_distribution():
    cdf = poisson_cdf(7.0)
    assert all(b >= a for a, b in zip(cdf, cdf[1:]))
    assert abs(cdf[-1] - 1.0) < 1e-12
    assert abs(cdf[0] - math.exp(-7.0)) < 1e-15


def test_copy_ordinal_numbers_identical_rows(spark):
    rows = [(1, "a")] * 10 + [(2, "b")] * 3 + [(3, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    out = sampling.with_copy_ordinal(df, chunk=4).collect()
    got = sorted((r.k, r.v, r["__copy"]) for r in out)
    want = sorted([(1, "a", i) for i in range(1, 11)] + [(2, "b", i) for i in range(1, 4)] + [(3, None, 1)])
    assert got == want


def test_identical_rows_are_drawn_independently(spark):
    df = spark.createDataFrame([(7, "same")] * 2000, "k int, v string")
    kept = sampling.sample_bernoulli(df, 0.5, seed=3).count()
    assert 850 < kept < 1150
    drawn = sampling.sample_with_replacement(df, 2.0, seed=3).count()
    assert abs(drawn - 4000) < 5 * math.sqrt(4000)


def test_samples_do_not_depend_on_partitioning(spark, sf001):
    df = spark.read.parquet(f"{sf001}/contacts.parquet").select("contact_id", "loaded_at", "y", "campaign_id")
    a = sampling.sample_with_replacement(df, 3.0, seed=1)
    b = sampling.sample_with_replacement(df.repartition(7), 3.0, seed=1)
    assert _multiset(a) == _multiset(b)
    c = sampling.sample_bernoulli(df.repartition(3, "y"), 0.1, seed=1)
    d = sampling.sample_bernoulli(df, 0.1, seed=1)
    assert _multiset(c) == _multiset(d)


def test_sample_with_replacement_bounds(spark, sf001):
    n = spark.read.parquet(f"{sf001}/contacts.parquet").count()
    out = J.sample_with_replacement(spark, sf001)
    total = out.count()
    assert abs(total - 3.0 * n) <= 5 * math.sqrt(3.0 * n)
    per = {r.campaign_id: r.n for r in out.groupBy("campaign_id").agg(F.count("*").alias("n")).collect()}
    src = {r.campaign_id: r.n for r in spark.read.parquet(f"{sf001}/contacts.parquet")
           .groupBy("campaign_id").agg(F.count("*").alias("n")).collect()}
    for cid, m in src.items():
        assert abs(per.get(cid, 0) - 3.0 * m) <= 5 * math.sqrt(3.0 * m)


def test_sample_bernoulli_bounds_and_subset(spark, sf001):
    src = spark.read.parquet(f"{sf001}/contacts.parquet")
    n = src.count()
    out = J.sample_bernoulli(spark, sf001)
    k = out.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(n * 0.09)
    assert out.exceptAll(src).count() == 0
    assert out.columns == src.columns


def test_oversample_minority(spark, sf001):
    src = spark.read.parquet(f"{sf001}/contacts.parquet")
    lab = src.filter(outcome_col().isNotNull())
    n_no = lab.filter(outcome_col() == "no").count()
    n_yes = lab.filter(outcome_col() == "yes").count()
    ratio = n_no // n_yes
    out = J.oversample_minority(spark, sf001)
    got_no = out.filter(outcome_col() == "no")
    assert _multiset(got_no) == _multiset(lab.filter(outcome_col() == "no"))
    k = out.filter(outcome_col() == "yes").count()
    assert abs(k - ratio * n_yes) <= 5 * math.sqrt(ratio * n_yes)
    assert out.filter(outcome_col().isNull()).count() == 0


def test_undersample_majority(spark, sf001):
    src = spark.read.parquet(f"{sf001}/contacts.parquet")
    lab = src.filter(outcome_col().isNotNull())
    n_no = lab.filter(outcome_col() == "no").count()
    n_yes = lab.filter(outcome_col() == "yes").count()
    p = 1.0 / (n_no // n_yes)
    out = J.undersample_majority(spark, sf001)
    assert _multiset(out.filter(outcome_col() == "yes")) == _multiset(lab.filter(outcome_col() == "yes"))
    k = out.filter(outcome_col() == "no").count()
    assert abs(k - n_no * p) <= 5 * math.sqrt(n_no * p * (1 - p))


def test_imbalance_needs_both_classes(spark):
    df = spark.createDataFrame([("no",)] * 5, "y string")
    try:
        sampling.imbalance(df, outcome_col())
    except ValueError as e:
        assert "both classes" in str(e)
    else:
        raise AssertionError("expected an error")
    lazy = sampling.imbalance_table(df, outcome_col())
    try:
        lazy.collect()
    except Exception as e:
        assert "both classes" in str(e)
    else:
        raise AssertionError("expected an error")


def test_ratio_is_rounded_down(spark):
    df = spark.createDataFrame([("no",)] * 15 + [("YES ",)] * 2, "y string")
    row = sampling.imbalance_table(df, outcome_col()).first()
    assert (row.major, row.minor, row.n_major, row.n_minor, row.ratio) == ("no", "yes", 15, 2, 7)


def test_train_test_split(spark, sf001):
    src = spark.read.parquet(f"{sf001}/contacts.parquet")
    out = J.train_test_split(spark, sf001)
    assert out.count() == src.count()
    both = out.groupBy("contact_id").agg(F.countDistinct("split").alias("k")).filter("k > 1").count()
    assert both == 0
    m = src.select("contact_id").distinct().count()
    t = out.filter("split = 'test'").select("contact_id").distinct().count()
    assert abs(t - 0.3 * m) <= 5 * math.sqrt(0.21 * m)
    again = sampling.train_test_split(src.repartition(5), ["contact_id"], (0.7, 0.3), 742)
    assert _multiset(again) == _multiset(out)


def test_split_then_oversample(spark, sf001):
    out = J.split_then_oversample(spark, sf001)
    both = out.groupBy("contact_id").agg(F.countDistinct("split").alias("k")).filter("k > 1").count()
    assert both == 0
    src = spark.read.parquet(f"{sf001}/contacts.parquet").filter(outcome_col().isNotNull())
    test_ids = out.filter("split = 'test'").select("contact_id").distinct()
    expected_test = src.join(test_ids, "contact_id", "left_semi")
    assert _multiset(out.filter("split = 'test'").drop("split")) == _multiset(expected_test)
    train = out.filter("split = 'train'")
    assert train.filter(outcome_col() == "yes").count() > train.filter(outcome_col() == "no").count() * 0.5


def test_contacts_current_matches_sql(spark, sf001):
    assert_same(C.contacts_current(spark, sf001), C.CONTACTS_CURRENT_SQL, sf001)


def test_contacts_current_is_idempotent(spark, odd_dir):
    first = C.contacts_current(spark, odd_dir)
    rows = _multiset(first)
    again = C.current_contacts(first)
    assert _multiset(again) == rows


def test_campaign_response_rates(spark, sf001, odd_dir):
    assert_same(C.campaign_response_rates(spark, sf001), C.CAMPAIGN_RESPONSE_RATES_SQL, sf001)
    assert_same(C.campaign_response_rates(spark, odd_dir), C.CAMPAIGN_RESPONSE_RATES_SQL, odd_dir)


def test_segment_response_rates(spark, sf001, odd_dir):
    assert_same(C.segment_response_rates(spark, sf001), C.SEGMENT_RESPONSE_RATES_SQL, sf001)
    assert_same(C.segment_response_rates(spark, odd_dir), C.SEGMENT_RESPONSE_RATES_SQL, odd_dir)


def test_large_rate_is_drawn_in_parts(spark):
    df = spark.range(0, 400).withColumnRenamed("id", "k")
    out = sampling.sample_with_replacement(df, 150.0, seed=5, key=["k"])
    n = out.count()
    assert abs(n - 150.0 * 400) <= 5 * math.sqrt(150.0 * 400)
    per = [r["count"] for r in out.groupBy("k").count().collect()]
    mean = sum(per) / 400
    var = sum((x - mean) ** 2 for x in per) / 399
    assert abs(var / mean - 1.0) < 0.3
    again = sampling.sample_with_replacement(df.repartition(3), 150.0, seed=5, key=["k"])
    assert _multiset(again.groupBy("k").count()) == _multiset(out.groupBy("k").count())


def test_only_rows_with_copies_are_shuffled(spark):
    df = spark.range(1000).selectExpr("id % 990 AS k", "repeat('wide', 50) AS text")
    out = sampling.with_copy_ordinal(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    stay = plan[plan.index("LeftAnti") :]
    assert "Exchange" not in stay[: stay.index("Range (")]
    assert out.count() == 1000 and out.filter("__copy = 2").count() == 10
    # with more repeated rows than all tasks may get, the result is the same
    assert _multiset(sampling.with_copy_ordinal(df, known=3)) == _multiset(out)
