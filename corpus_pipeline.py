"""From raw documents to subword pieces for training, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet:

1. documents of poor quality go,
2. of each group of near copies one document stays,
3. credentials are cut out of the texts,
4. small sources are repeated until the mix has its target weights,
5. texts become pieces of a SentencePiece vocabulary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import secrets
from propensa.llm.jaccard_join import one_of_each
from propensa.llm.mixing import mixed
from propensa.llm.piece_lattice import encode_pieces
from propensa.llm.quality import GOOD, fit_quality
from propensa.llm.text_rows import saved
from propensa.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.column()(F.col("text")) >= GOOD)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose word shingles overlap by three quarters or more."""
    return one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts."""
    text = F.col("text")
    found = docs.select("*", secrets.base_spans(text).alias("_base_spans"))
    found = found.select("*", secrets.random_spans(text, F.col("_base_spans")).alias("_random_spans"))
    spans = F.array_sort(F.concat("_base_spans", "_random_spans"))
    return found.withColumn("text", secrets.without_spans(text, spans)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources more than once."""
    return mixed(docs).select("row.*")


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids by which the vocabulary's own encoder writes each text, and its best segmentations with their scores."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", good_documents),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
