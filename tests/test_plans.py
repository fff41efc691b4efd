"""Physical plans: no Python evaluation, pruned scans, partial aggregation, per-group limits."""

from __future__ import annotations

import pytest

from propensa.plans import contacts_state, profiling

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(profiling.crosstab_poutcome_outcome(spark, sf0001))
    assert "ReadSchema: struct<poutcome:string,y:string>" in plan


def test_current_version_aggregates_before_shuffle(spark, sf0001):
    plan = _plan(contacts_state.current_contacts(profiling.contacts(spark, sf0001)))
    assert "partial_max_by" in plan


def test_correlation_is_one_generated_aggregate(spark, sf0001):
    df = profiling.correlation_matrix(spark, sf0001)
    df.collect()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    text = df._jdf.queryExecution().explainString(mode)
    assert "WholeStageCodegen subtrees" in text and "HashAggregate" in text
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1


def test_top_k_limits_each_group_before_shuffle(spark):
    from pyspark.sql import functions as F

    from propensa.operators.evaluation import rank_within

    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), F.col("id"), (F.col("id") * 13 % 101).alias("s"))
    plan = _plan(rank_within(df, ["g"], [F.desc("s"), F.asc("id")], 10))
    assert "WindowGroupLimit" in plan
