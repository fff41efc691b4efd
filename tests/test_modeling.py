"""Training, delivery and scoring: held-out quality, model consistency and exports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from propensa.operators import evaluation as E
from propensa.operators import frames


def _auc(df):
    return E.roc_auc(df.withColumn("g", F.lit(1)), ["g"], F.col("score"), F.col("label")).first().auc


def test_dealt_rows_do_not_depend_on_how_they_were_stored(spark):
    rows = spark.range(1000).withColumn("v", F.col("id") % 7)
    one, other = (frames.dealt_evenly(x, "id", 100).rdd.glom().collect() for x in (rows.repartition(3), rows.orderBy(F.desc("id"))))
    assert one == other and sorted(r.id for part in one for r in part) == list(range(1000))
