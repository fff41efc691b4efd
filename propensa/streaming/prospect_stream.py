"""Continuous scoring of listed prospects with a model fitted beforehand.

The delivered pipeline (encoding chain and classifier) is loaded once from the
shared work area and applied to each micro-batch of new prospects; nothing is
refitted.  Scores go to a Parquet file sink, which commits each micro-batch
exactly once, so a restart neither loses nor repeats a prospect.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from propensa.operators.models import model_name
from propensa.plans.modeling import delivered_model_path, score_prospects
from propensa.sources.tables import read_table, table_path
from propensa.sources.workspace import fresh_path
from propensa.streaming.common import read_parquet_stream, run_available


def start_prospect_scoring(spark: SparkSession, source: str, schema, model_path: str, out_root: str,
                           max_files: int | None = None, available_now: bool = True):
    pipeline = PipelineModel.load(model_path)
    name = model_name(pipeline.stages[-1])
    prospects = read_parquet_stream(spark, source, schema, max_files)
    scored = score_prospects(prospects, name, pipeline)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_root}/scores")
              .option("checkpointLocation", f"{out_root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scores(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/scores")


def stream_score_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the listed prospects through the delivered model until caught up."""
    model_path = delivered_model_path(spark, tables_dir)
    schema = read_table(spark, tables_dir, "prospects").schema
    out_root = fresh_path(spark, "streams", "prospect_scores")
    run_available(start_prospect_scoring(spark, table_path(tables_dir, "prospects"), schema, model_path, out_root))
    return read_scores(spark, out_root)
