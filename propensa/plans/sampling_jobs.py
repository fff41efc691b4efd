"""Sampling, rebalancing and splitting jobs over the call records.

All draws are keyed, so a job returns the same rows for the same input and
seed on any cluster layout.  Whole-record draws (samples, rebalancing) treat
every stored row as its own unit, copies included, and give copies
independent draws; splits are keyed by contact_id so every version and copy of
a contact lands on one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import sampling
from propensa.plans.common import contacts, labelled, outcome_col

SPLIT_SEED = 742
REBALANCE_SEED = 1


def sample_with_replacement(spark: SparkSession, tables_dir: str, rate: float = 3.0, seed: int = 1) -> DataFrame:
    """Each record k times, k ~ Poisson(rate) drawn per record."""
    return sampling.sample_with_replacement(contacts(spark, tables_dir), rate, seed)


def sample_bernoulli(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Each record kept once with probability ``fraction``."""
    return sampling.sample_bernoulli(contacts(spark, tables_dir), fraction, seed)


def oversample_minority(spark: SparkSession, tables_dir: str, seed: int = REBALANCE_SEED) -> DataFrame:
    """Labelled records: the majority once, each minority record Poisson(ratio) times."""
    return sampling.oversample_minority(contacts(spark, tables_dir), outcome_col(), seed)


def undersample_majority(spark: SparkSession, tables_dir: str, seed: int = REBALANCE_SEED) -> DataFrame:
    """Labelled records: the minority once, each majority record kept with probability 1 / ratio."""
    return sampling.undersample_majority(contacts(spark, tables_dir), outcome_col(), seed)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Every record with split 'train' (weight 0.7) or 'test' (0.3), decided per contact_id."""
    return sampling.train_test_split(contacts(spark, tables_dir), ["contact_id"], (0.7, 0.3), seed)


def split_then_oversample(spark: SparkSession, tables_dir: str, split_seed: int = SPLIT_SEED,
                          rebalance_seed: int = REBALANCE_SEED) -> DataFrame:
    """Split labelled records by contact first, then rebalance only the training side.

    Test records appear once, unchanged; training records are oversampled with
    the class ratio of the training side.  No contact is on both sides, so no
    test record has a copy in training.
    """
    lab = labelled(contacts(spark, tables_dir))
    split = sampling.train_test_split(lab, ["contact_id"], (0.7, 0.3), split_seed)
    test = split.filter(F.col("split") == "test")
    train = split.filter(F.col("split") == "train").drop("split")
    balanced = sampling.oversample_minority(train, outcome_col(), rebalance_seed).withColumn("split", F.lit("train"))
    return balanced.unionByName(test)
