"""Removal of long byte strings that already occurred earlier in a corpus.

Bucket-pointer refinement over the suffixes of all texts, down to the depth
that matters: two suffixes that agree on their first ``width`` bytes are equal.

1. Suffixes are put into buckets by a short string near their start
   (``window_runs``).  Buckets with one member, or whose members agree over
   their whole surroundings, are settled at once.
2. What stays open is refined.  Suffixes start in buckets of their first eight
   bytes.  Each bucket is then sorted on the bucket identifiers found 8, 16, 32,
   ... bytes further on, and the refined identifiers serve the next round.
   Buckets of one suffix are settled and left alone.

Refinement takes neighbouring buckets in blocks of bounded size.  The first and
last bucket of a block may go on in another, so their windows are compared
across blocks by fingerprint instead: a bucket may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.text_rows import SLICE_BYTES, byte_lengths, keyed_texts, saved, slices, text_bytes
from propensa.llm.window_runs import RUN_COLUMNS, covered, grams, leftmost_smallest, listed, marked_runs, run_rows, runs_of, stir

WIDTH = 100

_BYTE_CODES = stir(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def remove_repeats(docs: DataFrame, width: int = WIDTH, block_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each document without the bytes covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or further left in the
    same one; overlaps count.  Strings are judged on the input and never cross
    documents.  Returns ``doc_id``, ``n_bytes``, ``spans`` (removed ranges,
    maximal and ascending) and ``kept`` (the other bytes, joined).

    A null text counts as empty.  Rows that repeat a ``doc_id`` or have none
    stay documents of their own, in the order (doc_id, text).  ``block_bytes``
    bounds the text that one step holds in memory.
    """
    if width < 16:
        raise ValueError("width must be 16 bytes or more")
    texts = keyed_texts(docs)
    by_key = texts.repartition("row_key")
    found = texts.select("row_key", "text").mapInArrow(lambda batches: _runs(batches, width, block_bytes), RUN_COLUMNS)
    marks = saved(marked_runs(found), "byte_runs")

    wanted = marks.filter("open").groupBy("row_key").agg(F.collect_list(F.struct("pos", "n", "bucket")).alias("runs"))
    surroundings = by_key.join(wanted.hint("shuffle_hash"), "row_key").select("row_key", "text", "runs").mapInArrow(
        lambda batches: _surroundings(batches, width), "row_key long, pos long, n int, bucket long, bytes binary")
    dealt = surroundings.repartitionByRange("bucket", "row_key", "pos").sortWithinPartitions("bucket", "row_key", "pos")
    compared = dealt.mapInArrow(lambda batches: _refined(batches, width, block_bytes),
                                "row_key long, pos long, n int, bucket long, identity long")
    order = Window.partitionBy("bucket", "identity").orderBy("row_key", "pos")
    across = compared.filter("identity IS NOT NULL").withColumn("nth", F.row_number().over(order)).filter("nth > 1")

    repeats = (marks.filter("earlier").select("row_key", "pos", "n")
               .unionByName(compared.filter("identity IS NULL").select("row_key", "pos", "n"))
               .unionByName(across.select("row_key", "pos", "n")))
    removed = repeats.groupBy("row_key").agg(F.collect_list(F.struct("pos", "n")).alias("runs"))
    return by_key.join(removed.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "runs").mapInArrow(
        lambda batches: _without(batches, width),
        "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def _runs(batches: Iterator[pa.RecordBatch], width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    short = max(8, width // 5)
    for part in slices(batches, max_bytes=block_bytes):
        keys = part.column("row_key").to_numpy()
        data, offsets = text_bytes(part.column("text"))
        # a text longer than a slice is read in pieces that overlap by all but one byte of a window
        for low in range(0, max(1, len(data) - width + 1), block_bytes):
            symbols, identity = grams(_BYTE_CODES[data[low : low + block_bytes + width - 1]], [short, width])
            picked = leftmost_smallest(symbols, width - short + 1)
            at = np.arange(low, low + len(identity))
            owner = np.searchsorted(offsets, at, side="right") - 1
            inside = np.flatnonzero(at + width <= offsets[owner + 1])
            picked = picked[inside]
            # windows that lie inside different documents never pick the same place
            first, n, span = runs_of(picked, identity[inside])
            at, owner = at[inside[first]], owner[inside[first]]
            yield run_rows(keys[owner], at - offsets[owner], n, symbols[picked[first]].view(np.int64), span)


def _surroundings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each open run cover."""
    for part in slices(batches):
        rows, pos, n, bucket = listed(part.column("runs"), "pos", "n", "bucket")
        data, offsets = text_bytes(part.column("text"))
        lengths = n.astype(np.int64) + width - 1
        ends = np.cumsum(lengths)
        for low in range(0, len(rows), 10_000):
            one = slice(low, low + 10_000)
            base = ends[low] - lengths[low]
            source = np.repeat(offsets[rows[one]] + pos[one] - (ends[one] - lengths[one] - base), lengths[one])
            source += np.arange(len(source))
            cut = np.append(0, ends[one] - base).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, pa.py_buffer(cut), pa.py_buffer(data[source])])
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key").take(pa.array(rows[one])), pa.array(pos[one]), pa.array(n[one]),
                 pa.array(bucket[one]), held], ["row_key", "pos", "n", "bucket", "bytes"])


def suffix_buckets(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Bucket identifiers of the suffixes at ``starts``: equal where their first ``width`` bytes are."""
    eight = data.astype(np.uint64)
    for n in (1, 2, 4):
        eight = (eight[:-n] << np.uint64(8 * n)) | eight[n:]
    _, ids, sizes = np.unique(eight, return_inverse=True, return_counts=True)
    ids, shared, depth = ids.astype(np.int64), np.flatnonzero(sizes[ids] > 1), 8
    while depth < width:
        later = min(depth, width - depth)
        if depth + later == width:  # the last round matters for the windows themselves only
            shared = starts[np.isin(starts, shared, assume_unique=True)]
        shared = shared[shared + later < len(ids)]
        _, finer, sizes = np.unique((ids[shared] << 32) | ids[shared + later], return_inverse=True, return_counts=True)
        # identifiers in use are below the new ones, so settled buckets keep theirs
        refined = ids.copy()
        refined[shared] = finer + ids.max(initial=0) + 1
        ids, shared, depth = refined, shared[sizes[finer] > 1], depth + later
    return ids[starts]


def _refined(batches: Iterator[pa.RecordBatch], width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of buckets that lie inside one block (no identity), and the distinct windows
    of the buckets at its ends with their identity."""
    for block in slices(batches, "bytes", block_bytes):
        keys, pos, n, bucket = (block.column(x).to_numpy() for x in ("row_key", "pos", "n", "bucket"))
        data, offsets = text_bytes(block.column("bytes"))
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        starts = offsets[row] + within
        ids = suffix_buckets(data, starts, width)
        # rows are in document order inside a bucket, and equal windows share their bucket
        order = np.argsort(ids, kind="stable")
        repeated = np.zeros(len(ids), bool)
        repeated[order[1:]] = ids[order[1:]] == ids[order[:-1]]
        edge = ((bucket == bucket[0]) | (bucket == bucket[-1]))[row] & ~repeated
        codes = grams(_BYTE_CODES[data], [width])[0]
        for chosen, identity in ((repeated, None), (edge, codes)):
            at = np.flatnonzero(chosen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row[at]]), pa.array(pos[row[at]] + within[at]), pa.array(np.ones(len(at), np.int32)),
                 pa.array(bucket[row[at]]),
                 pa.nulls(len(at), pa.int64()) if identity is None else pa.array(identity[starts[at]].view(np.int64))],
                ["row_key", "pos", "n", "bucket", "identity"])


def _without(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for part in slices(batches, max_bytes=8 * SLICE_BYTES):
        rows, pos, n = listed(part.column("runs"), "pos", "n")
        data, offsets = text_bytes(part.column("text"))
        start = offsets[rows] + pos
        gone = covered(len(data), start, start + n + width - 1)
        # documents follow each other without a gap, so a range also ends where its document does
        edges = gone.copy()
        edges[1:] = gone[1:] & ~gone[:-1]
        first = offsets[:-1][byte_lengths(part.column("text")) > 0]
        edges[first] = gone[first]
        begins = np.flatnonzero(edges)
        stops = np.append(gone[1:] & ~edges[1:], False) if len(gone) else gone
        ends = np.flatnonzero(gone & ~stops) + 1
        owner = np.searchsorted(offsets, begins, side="right") - 1
        per_row = np.append(0, np.cumsum(np.bincount(owner, minlength=part.num_rows))).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(begins - offsets[owner]), pa.array(ends - offsets[owner])],
                                           ["start", "end"])
        left = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)),
             pa.ListArray.from_arrays(pa.array(per_row), spans).cast(kind), kept],
            ["doc_id", "n_bytes", "spans", "kept"])
