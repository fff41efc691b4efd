"""Profiling jobs against their DuckDB statements at scale 0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propensa.operators import profile, sampling
from propensa.plans import profiling as P
from propensa.plans.common import outcome_col
from tests.oracle import assert_same

CASES = [
    ("value_counts", P.value_counts, P.VALUE_COUNTS_SQL),
    ("distinct_values", P.distinct_values, P.DISTINCT_VALUES_SQL),
    ("group_counts_by_outcome", P.group_counts_by_outcome, P.GROUP_COUNTS_BY_OUTCOME_SQL),
    ("outcome_share", P.outcome_share, P.OUTCOME_SHARE_SQL),
    ("month_share", P.month_share, P.MONTH_SHARE_SQL),
    ("missing_value_audit", P.missing_value_audit, P.MISSING_VALUE_AUDIT_SQL),
    ("describe_numeric", P.describe_numeric, P.DESCRIBE_NUMERIC_SQL),
    ("describe_categorical", P.describe_categorical, P.DESCRIBE_CATEGORICAL_SQL),
    ("summary_quartiles", P.summary_quartiles, P.SUMMARY_QUARTILES_SQL),
    ("numeric_profile", P.numeric_profile, P.NUMERIC_PROFILE_SQL),
    ("crosstab_poutcome_outcome", P.crosstab_poutcome_outcome, P.CROSSTAB_POUTCOME_OUTCOME_SQL),
    ("crosstab_all_categorical", P.crosstab_all_categorical, P.CROSSTAB_ALL_CATEGORICAL_SQL),
    ("correlation_matrix", P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    ("correlation_pairs", P.correlation_pairs, P.CORRELATION_PAIRS_SQL),
    ("histogram_numeric", P.histogram_numeric, P.HISTOGRAM_NUMERIC_SQL),
    ("pair_density", P.pair_density, P.PAIR_DENSITY_SQL),
    ("first_rows", P.first_rows, P.FIRST_ROWS_SQL),
    ("classes_by_frequency", P.classes_by_frequency, P.CLASSES_BY_FREQUENCY_SQL),
    ("imbalance_ratio", P.imbalance_ratio, P.IMBALANCE_RATIO_SQL),
    ("contacts_of_class", P.contacts_of_class, P.CONTACTS_OF_CLASS_SQL),
    ("encode_outcome", P.encode_outcome, P.ENCODE_OUTCOME_SQL),
    ("select_model_features", P.select_model_features, P.SELECT_MODEL_FEATURES_SQL),
    ("row_counts", P.row_counts, P.ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_profile_report_sections(spark, sf001):
    rows = P.profile_contacts(spark, sf001).collect()
    sections = {r.section for r in rows}
    assert sections == {"summary", "frequency", "crosstab", "correlation", "histogram", "downsample"}
    n = spark.read.parquet(f"{sf001}/contacts.parquet").count()
    freq = {}
    for r in rows:
        if r.section == "frequency":
            freq[r.feature] = freq.get(r.feature, 0) + r.value
    assert set(freq) == set(P.VALUE_COUNT_COLUMNS) and all(v == n for v in freq.values())
    assert len([r for r in rows if r.section == "correlation"]) == 28
    down = {r.item: r.value for r in rows if r.section == "downsample"}
    minority = {r.outcome: r.n for r in P.outcome_share(spark, sf001).collect()}
    assert down["yes"] == minority["yes"]
    assert 0 < down["no"] < minority["no"]


def test_profile_report_repeats_the_single_reports(spark, odd_dir):
    report = P.profile_contacts(spark, odd_dir)
    got = {(r.section, r.feature, r.item): r.value for r in report.collect()}
    # one scan was made for the ranges; two are left, one for all cells and one for the down-sample
    assert report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan parquet") == 2
    want = {("summary", r.feature, s): float(r[s]) for r in P.numeric_profile(spark, odd_dir).collect() if r.feature in P.NUMERIC_ATTRIBUTES
            for s in ("count", "mean", "stddev", "min", "max")}
    want |= {("frequency", r.feature, "<null>" if r.value is None else r.value): r.n for r in P.value_counts(spark, odd_dir).collect()}
    want |= {("histogram", r.feature, str(r.bin)): r.n for r in P.histogram_numeric(spark, odd_dir).collect()}
    want |= {("correlation", r.a, r.b): r.r for r in P.correlation_pairs(spark, odd_dir).collect()}
    for r in P.crosstab_all_categorical(spark, odd_dir).collect():
        value = "<null>" if r.value is None else r.value
        want |= {("crosstab", r.feature, f"{value}:no"): r.n_neg, ("crosstab", r.feature, f"{value}:yes"): r.n_pos}
    kept = sampling.undersample_majority(P.contacts(spark, odd_dir), outcome_col(), seed=1)
    want |= {("downsample", "outcome", r.outcome): r["count"] for r in kept.groupBy(outcome_col().alias("outcome")).count().collect()}
    assert got == {k: pytest.approx(v) if v is not None else None for k, v in want.items()}


def test_histogram_of_a_column_without_values(spark):
    rows = profile.histogram(spark.createDataFrame([(None,), (None,)], "x int"), ["x"]).collect()
    assert sorted(tuple(r) for r in rows) == [("x", b, None, None, 0) for b in range(1, 11)]


def test_approximate_reports(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = P.contacts(spark, folder)
        exact = {r.feature: r for r in P.summary_quartiles(spark, folder).collect()}
        for r in P.summary_quartiles_approx(spark, folder).collect():
            assert r["count"] == exact[r.feature]["count"] and r["min"] == exact[r.feature]["min"]
            below = rows.agg(F.avg((F.col(r.feature) <= r["p50"]).cast("int")), F.avg((F.col(r.feature) < r["p50"]).cast("int"))).first()
            assert below[1] - 0.01 <= 0.5 <= below[0] + 0.01
        distinct = rows.agg(*[F.count_distinct(F.col(c)).alias(c) for c in rows.columns]).first()
        found = P.distinct_counts_approx(spark, folder).collect()
        assert len(found) == len(rows.columns) and all(abs(r[1] - distinct[r[0]]) <= 0.05 * distinct[r[0]] for r in found)
        called = {r[0]: r[1] for r in rows.groupBy("campaign_id").agg(F.count_distinct("customer_id")).collect()}
        assert all(abs(r[1] - called[r[0]]) <= 0.05 * called[r[0]] for r in P.distinct_customers_approx(spark, folder).collect())
        kinds = {r["name"]: r["kind"] for r in P.columns_by_type(spark, folder).collect()}
        assert (kinds["age"], kinds["job"], kinds["loaded_at"]) == ("numeric", "categorical", "other") and len(kinds) == len(rows.columns)
