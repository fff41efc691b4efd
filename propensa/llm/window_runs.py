"""Which fixed-length windows of a corpus occur more than once, found without shuffling each window.

Every window picks one of the symbols inside it by a rule that looks only at
the window's own content, so equal windows pick equal symbols.  Neighbouring
windows mostly pick the same one; such a *run* of windows is one row:

* ``bucket``: the symbol picked, ``span``: fingerprint of all that the run covers,
* ``row_key``, ``pos``, ``n``: document, start of the first window, number of windows,
* ``before``, ``after``: an equal run was found before or after it in the same batch.

A very common line would send many equal runs to one bucket.  So of the equal
runs of a batch only the first goes there; the others are known to repeat and
get a bucket of their own.

Runs are compared inside their bucket.  Runs with equal spans hold equal
windows throughout.  Only the first run of each distinct span in a bucket with
several spans stays open: its windows are compared one by one by the caller.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_COLUMNS = "row_key long, pos long, n int, bucket long, span long, before boolean, after boolean"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd multipliers that spread bits
_STIR = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_PLACE = np.uint64((1 << 24) - 1)


def stir(x: np.ndarray) -> np.ndarray:
    """64-bit values spread over the whole range, in place where possible."""
    x = x ^ (x >> _HALF)
    x *= _STIR
    x ^= x >> _HALF
    return x


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprint of two neighbouring pieces from their own fingerprints."""
    x = left * _SPREAD
    x += right
    return stir(x)


def leftmost_smallest(symbols: np.ndarray, width: int) -> np.ndarray:
    """Where each ``width`` neighbouring symbols have their smallest, the leftmost of equal ones.

    Only the upper 40 bits are compared; the lower 24 hold the position.
    """
    placed = (symbols & ~_PLACE) | np.arange(len(symbols), dtype=np.uint64)
    return (sliding_minimum(placed, width) & _PLACE).view(np.int64)


def runs_of(picked: np.ndarray, identity: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that picked the symbol at the same place: first window, length and span.

    Equal windows pick at the same distance from their start, so no run holds
    two equal windows.  A run is shorter than a window: its first and last one
    cover all of it.
    """
    new = np.ones(len(picked), bool)
    new[1:] = picked[1:] != picked[:-1]
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(picked)))
    span = joined(joined(identity[first], identity[first + n - 1]), n.astype(np.uint64))
    return first, n, span.view(np.int64)


def run_rows(keys: np.ndarray, pos: np.ndarray, n: np.ndarray, bucket: np.ndarray,
             span: np.ndarray) -> pa.RecordBatch:
    """Rows of a batch of runs, equal ones parted after the first in document order."""
    order = np.lexsort((pos, keys, bucket, span))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (span[order[1:]] == span[order[:-1]]) & (bucket[order[1:]] == bucket[order[:-1]])
    before, after = np.empty(len(order), bool), np.empty(len(order), bool)
    before[order], after[order] = same[:-1], same[1:]
    own = joined(keys.astype(np.int64).view(np.uint64), pos.astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(pos), pa.array(n.astype(np.int32)), pa.array(np.where(before, own, bucket)),
         pa.array(span), pa.array(before), pa.array(after)],
        ["row_key", "pos", "n", "bucket", "span", "before", "after"])


def marked_runs(runs: DataFrame) -> DataFrame:
    """Runs that repeat or may repeat: ``earlier`` and ``elsewhere`` say whether the same span
    occurs before or anywhere else, ``open`` whether windows must be compared one by one.

    One shuffle deals runs by bucket.  Tasks sort and stream them, so a bucket
    of any size takes bounded memory.
    """
    order = Window.partitionBy("bucket").orderBy("span", "row_key", "pos")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = runs.select(
        "*",
        F.coalesce(F.lag("span").over(order) == F.col("span"), F.lit(False)).alias("previous"),
        F.coalesce(F.lead("span").over(order) == F.col("span"), F.lit(False)).alias("next"),
        (F.first("span").over(whole) != F.last("span").over(whole)).alias("several"),
    )
    return seen.select(
        "row_key", "pos", "n", "bucket",
        (F.col("before") | F.col("previous")).alias("earlier"),
        (F.col("before") | F.col("after") | F.col("previous") | F.col("next")).alias("elsewhere"),
        (~F.col("previous") & F.col("several")).alias("open"),
    ).filter("elsewhere OR open")


def grams(symbols: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """Fingerprints of every stretch of each length, by doubling; ``lengths`` ascend."""
    out, h, n = [], symbols, 1
    for length in lengths:
        while 2 * n <= length:
            h = joined(h[:-n], h[n:]) if len(h) > n else h[:0]
            n *= 2
        rest = length - n
        out.append((joined(h[:-rest], h[rest:]) if len(h) > rest else h[:0]) if rest else h)
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    m, n = values, 1
    while 2 * n <= width:
        m = np.minimum(m[:-n], m[n:]) if len(m) > n else m[:0]
        n *= 2
    rest = width - n
    return (np.minimum(m[:-rest], m[rest:]) if len(m) > rest else m[:0]) if rest else m


def covered(n_items: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n_items`` lie in any of the half-open ranges."""
    edge = np.bincount(starts, minlength=n_items + 1) - np.bincount(ends, minlength=n_items + 1)
    return np.cumsum(edge[:n_items]) > 0


def listed(column: pa.Array, *names: str) -> tuple[np.ndarray, ...]:
    """Row of each element of a column of lists of structs, and the elements' fields."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    items = column.flatten()
    return rows, *(items.field(items.type.get_field_index(x)).to_numpy() for x in names)
