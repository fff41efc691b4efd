"""Continuous ingest of delivered files.

Lines of delivered files arrive as Parquet files in a landing folder.  Each
micro-batch is parsed by the batch parser with the headers of its own files
plus the headers of earlier batches for the files it contains (kept in a small
table, read with a semi-join on the batch's file names).  Lines that arrive
before their file's header wait in a table of their own and are parsed in the
batch that brings the header, so lines may arrive in any order.  Good rows and
quarantined lines are written per batch; the final table equals the batch ingest.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensa.sources.feed import FEED_FIELDS, feed_headers, feed_lines, output_name, parse_feed
from propensa.sources.tables import table_path
from propensa.sources.workspace import fresh_path
from propensa.streaming.common import read_committed, read_parquet_stream, run_available, write_batch

FEED_SCHEMA = "file_name string, line_no int, line string, received_at timestamp_ntz"

GOOD_COLUMNS = ["file_name", "line_no"] + [output_name(f) for f, _ in FEED_FIELDS]


def _of_earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: StructType | str) -> DataFrame:
    """What batches before this one wrote, so that a replayed batch sees what it saw the first time."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return read_committed(spark, path, before=batch_id)


def start_feed_ingest(spark: SparkSession, source: str, out_root: str, max_files: int | None = None,
                      available_now: bool = True):
    """Start the ingest stream from ``source`` into ``out_root`` (good/, quarantine/,
    headers/, waiting/ and the checkpoint _checkpoint/)."""
    lines = read_parquet_stream(spark, source, FEED_SCHEMA, max_files).select("file_name", "line_no", "line", "received_at")
    good_path, bad_path = f"{out_root}/good", f"{out_root}/quarantine"
    head_path, wait_path = f"{out_root}/headers", f"{out_root}/waiting"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_headers = feed_headers(feed_lines(batch))
        known = _of_earlier_batches(spark, head_path, batch_id, batch_headers.schema).join(
            batch.select("file_name").distinct(), "file_name", "left_semi")
        new = batch_headers.join(known, "file_name", "left_anti")
        headers = known.unionByName(new)
        waited = _of_earlier_batches(spark, wait_path, batch_id, FEED_SCHEMA).join(new, "file_name", "left_semi")
        ready = batch.join(headers, "file_name", "left_semi").unionByName(waited)
        parsed = parse_feed(ready, headers=headers)
        parsed.lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed.good, good_path, batch_id)
            write_batch(parsed.rejected, bad_path, batch_id)
        finally:
            parsed.lines.unpersist()
        write_batch(batch.join(headers, "file_name", "left_anti"), wait_path, batch_id)
        write_batch(new, head_path, batch_id)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Good rows written so far: file_name, line_no and the typed fields."""
    return read_committed(spark, f"{out_root}/good").select(*GOOD_COLUMNS)


def stream_ingest_contact_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored deliveries through the ingest until caught up; return the good rows."""
    out_root = fresh_path(spark, "streams", "feed_ingest")
    run_available(start_feed_ingest(spark, table_path(tables_dir, "contact_feed"), out_root))
    return read_ingested(spark, out_root)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    """Bad lines so far, and those that still wait for their header."""
    headers = read_committed(spark, f"{out_root}/headers")
    waiting = read_committed(spark, f"{out_root}/waiting").join(headers, "file_name", "left_anti")
    bad = read_committed(spark, f"{out_root}/quarantine").select("file_name", "line_no", "text", "reason")
    return bad.unionByName(parse_feed(waiting, headers=headers).rejected)
