"""Running count of call records per month and outcome as records arrive.

A stateful streaming aggregate without a watermark: late records (loaded long
after the call) still count, and the state holds one row per (month, outcome),
so it stays small however many records arrive.  Each micro-batch writes the
complete current counts as a committed attempt; the latest committed batch is
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.columns import clean, labelled_outcome
from propensa.sources.tables import read_table, table_path
from propensa.sources.workspace import fresh_path
from propensa.streaming.common import read_committed, read_parquet_stream, run_available, write_batch


def start_outcome_counts(spark: SparkSession, source: str, schema, out_root: str, max_files: int | None = None,
                         available_now: bool = True):
    records = read_parquet_stream(spark, source, schema, max_files)
    counts = records.groupBy(clean("month").alias("month"), labelled_outcome("y").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_root}/counts", batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts published by the latest micro-batch."""
    return read_committed(spark, f"{out_root}/counts", latest_only=True).select("month", "outcome", "n")


def stream_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored call records through the running count until caught up."""
    schema = read_table(spark, tables_dir, "contacts").schema
    out_root = fresh_path(spark, "streams", "outcome_counts")
    run_available(start_outcome_counts(spark, table_path(tables_dir, "contacts"), schema, out_root))
    return latest_counts(spark, out_root)


OUTCOME_COUNTS_SQL = """
SELECT lower(trim(month)) AS month,
       CASE WHEN lower(trim(y)) IN ('yes', 'no') THEN lower(trim(y)) END AS outcome,
       count(*) AS n
FROM contacts GROUP BY 1, 2
"""
