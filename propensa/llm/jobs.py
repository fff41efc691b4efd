"""One job per corpus operator over the tables of a folder, each with a row per document or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import secrets
from propensa.llm.hilbert_search import nearest
from propensa.llm.jaccard_join import similar_documents
from propensa.llm.mixing import mixed
from propensa.llm.piece_lattice import encode_pieces
from propensa.llm.quality import GOOD, fit_quality
from propensa.llm.recompression import remove_repeated_words
from propensa.llm.suffix_dedup import remove_repeats
from propensa.llm.token_files import read_token_files, write_token_files
from propensa.llm.warc import read_warc, write_warc
from propensa.llm.weighted_sampling import edited_fingerprints
from propensa.sources.tables import read_table


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without 100-byte strings that occurred earlier: sizes and digest of what is left."""
    out = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without 35-word windows that occur more than once: sizes and digest of what is left."""
    out = remove_repeated_words(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.withColumn("base", secrets.base_spans(F.col("text")))
    found = found.withColumn("more", secrets.random_spans(F.col("text"), F.col("base")))
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(p.kind) for p in secrets.BASE_PATTERNS],
                        F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
                        secrets.written(F.array_sort(F.concat("base", "more"))).alias("spans"))


def fingerprints_compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and how like it is to an edited version and to the next document."""
    out = edited_fingerprints(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                      "edited_fingerprint", "near_edited", "near_next")


def token_files_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to compact files and read back: place, number and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, by a classifier that never saw the labels of a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column()(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def sources_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix in which small sources are repeated, with their place in it."""
    out = mixed(read_table(spark, tables_dir, "documents"))
    return out.select("row.doc_id", "row.source", "pass", "place")


def pieces_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword ids of each document, its best segmentations with their scores, and the digest of the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = encode_pieces(read_table(spark, tables_dir, "documents"), model, decoded=True)
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                      "ids", "best_ids", "scores", F.sha2("text", 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles of each document, and the group of near copies that it belongs to."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    # keys are ids where those are unique; elsewhere the group is named by its first row's id
    ids = found.select(F.col("row_key").alias("root"), F.col("doc_id").alias("component_id"))
    return found.join(ids, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to WARC archives and read back: payload sizes and digests, and which page holds a payload."""
    path = write_warc(read_table(spark, tables_dir, "pages"))
    return read_warc(spark, path, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
