"""Streaming jobs: final results equal the batch jobs, and restarts neither lose nor repeat."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from propensa.streaming import outcome_stream
from tests.oracle import assert_same


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _land(df, landing, part):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(landing, f"arrival={part:03d}"))


def test_outcome_counts_stream_with_restart(spark, sf001):
    contacts = spark.read.parquet(f"{sf001}/contacts.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    out_root = tempfile.mkdtemp(prefix="counts-stream-")
    early = contacts.filter(F.col("loaded_at") < F.lit("2009-06-01").cast("timestamp_ntz"))
    late = contacts.filter(F.col("loaded_at") >= F.lit("2009-06-01").cast("timestamp_ntz"))
    _land(early, landing, 0)
    outcome_stream.run_available(outcome_stream.start_outcome_counts(spark, landing, contacts.schema, out_root))
    _land(late, landing, 1)
    outcome_stream.run_available(outcome_stream.start_outcome_counts(spark, landing, contacts.schema, out_root))
    assert_same(outcome_stream.latest_counts(spark, out_root), outcome_stream.OUTCOME_COUNTS_SQL, sf001)


def test_outcome_counts_job(spark, odd_dir):
    assert_same(outcome_stream.stream_outcome_counts(spark, odd_dir), outcome_stream.OUTCOME_COUNTS_SQL, odd_dir)


def test_replayed_batch_is_read_once(spark):
    from propensa.streaming.common import read_committed, write_batch

    root = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(first, root, 0)
    write_batch(first, root, 0)
    write_batch(spark.createDataFrame([(3, "c")], "k int, v string"), root, 1)
    # an attempt whose commit record was never written is ignored
    spark.createDataFrame([(9, "z")], "k int, v string").write.parquet(f"{root}/batch_id=2/attempt=aorphan")
    got = sorted(tuple(r) for r in read_committed(spark, root).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in read_committed(spark, root, latest_only=True).collect()) == [(3, "c")]
