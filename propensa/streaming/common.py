"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import glob as _glob
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: folders as they are; a single stored file as a
    glob that matches exactly it (file streams list folders or glob patterns)."""
    if os.path.isdir(path) or _glob.has_magic(path):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, tail[:-1] + f"[{tail[-1]}]")


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(path))


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then stop it."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch exactly once, deleting nothing.

    The rows go to a new folder ``path/batch_id=<n>/attempt=<id>``; only then
    is ``(batch_id, attempt)`` appended to ``path/_commits``.  A batch replayed
    after a restart writes another attempt with the same rows; readers keep one
    committed attempt per batch, so a batch is never lost (it is replayed until
    committed) and never counted twice.
    """
    attempt = f"a{time.strftime('%Y%m%dT%H%M%S')}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    spark = df.sparkSession
    commit = spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
    commit.write.mode("append").parquet(f"{path}/_commits")


def committed_attempts(spark: SparkSession, path: str) -> DataFrame:
    """One committed attempt per micro-batch: batch_id, attempt."""
    commits = spark.read.parquet(f"{path}/_commits")
    return commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def read_committed(spark: SparkSession, path: str, latest_only: bool = False, before: int | None = None) -> DataFrame:
    """Rows of the committed attempts (of the latest batch only, or of batches ``before`` one, when asked)."""
    data = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn(
        "attempt", F.col("attempt").cast("string"))
    chosen = committed_attempts(spark, path)
    if before is not None:
        chosen = chosen.filter(F.col("batch_id") < before)
    if latest_only:
        last = chosen.agg(F.max("batch_id").alias("batch_id"))
        chosen = chosen.join(last, "batch_id", "left_semi")
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
