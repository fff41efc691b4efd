"""Feature-encoding jobs against DuckDB, and the chain's behaviour on small inputs."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer

from propensa.operators import features as FT
from propensa.plans import features_jobs as J
from tests.oracle import assert_same

CASES = [
    ("string_index", J.string_index, J.STRING_INDEX_SQL),
    ("label_index", J.label_index, J.LABEL_INDEX_SQL),
    ("one_hot", J.one_hot, J.ONE_HOT_SQL),
    ("assemble_features", J.assemble_features, J.ASSEMBLE_FEATURES_SQL),
    ("minmax_scale", J.minmax_scale, J.MINMAX_SCALE_SQL),
    ("fit_apply_features", J.fit_apply_features, J.FIT_APPLY_FEATURES_SQL),
    ("encode_unseen_levels", J.encode_unseen_levels, J.ENCODE_UNSEEN_LEVELS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_index_ties_and_last_level(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3), ("c", 4)], "k string, x int")
    chain = FT.fit_feature_chain(df, ["k"], ["x"])
    assert chain.levels["k"] == ["c", "a", "b"]
    assert chain.slot_names == ["k=c", "k=a", "x"]
    rows = {r.k: list(r.features_raw) for r in chain.transform(df).collect()}
    assert rows["b"] == [0.0, 0.0, 1.0]
    assert rows["c"] == [1.0, 0.0, 3.0] or rows["c"] == [1.0, 0.0, 4.0]
    lvl = {(r.value, r.idx) for r in FT.level_index(df, ["k"]).collect()}
    assert lvl == {("c", 0), ("a", 1), ("b", 2)}
    sim = StringIndexer(inputCol="k", outputCol="i").fit(df)
    assert list(sim.labels) == chain.levels["k"]


def test_unseen_level_activates_no_slot(spark):
    train = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "k string, v int")
    chain = FT.fit_feature_chain(train, ["k"], ["v"])
    new = spark.createDataFrame([("z", 2), (None, 2)], "k string, v int")
    out = [list(r.features_raw) for r in chain.transform(new).collect()]
    assert out == [[0.0, 2.0], [0.0, 2.0]]


def test_scaling_keeps_range_from_fit_rows(spark):
    fit = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    chain = FT.fit_feature_chain(fit, [], ["a", "b"])
    new = spark.createDataFrame([(4, 5)], "a int, b int")
    assert list(chain.transform(new).first().features) == [1.5, 0.5]
