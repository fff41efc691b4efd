"""Readers for the campaign tables stored as one Parquet data set per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables of the bank campaign data set, in the order reports list them.
CAMPAIGN_TABLES = ["contacts", "contact_feed", "prospects", "model_scores", "campaigns"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
