"""Rows of text as the corpus operators see them: unique keys, bounded slices, saved tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.sources.workspace import fresh_path

# Text that one numpy pass works on; its temporaries take about 70 times as much memory.
SLICE_BYTES = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keyed_texts(docs: DataFrame, whole: bool = False) -> DataFrame:
    """``row_key`` (unique, in document order), ``doc_id`` and ``text`` (null: empty) of ``docs``.

    Other columns are left out, so their names cannot clash; with ``whole``
    they are all kept inside a column ``row``.  The key is ``doc_id`` itself
    where that is unique and never null.  Otherwise rows are put in the order
    (doc_id with nulls first, text) and numbered; each stays a document of its
    own.
    """
    row = [F.struct("*").alias("row")] if whole else []
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *row)
    unclear = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return texts.withColumn("row_key", F.col("doc_id").cast("long"))
    ordered = texts.orderBy("doc_id", "text").withColumn("row_key", F.monotonically_increasing_id())
    return saved(ordered, "keyed_texts")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds at most ``max_bytes`` per slice, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(byte_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    return np.diff(_offsets(column))


def _offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a column without nulls, and where each row starts (and the last one ends)."""
    offsets = _offsets(column)
    data = column.buffers()[2]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[offsets[0] : offsets[-1]], offsets - offsets[0]
