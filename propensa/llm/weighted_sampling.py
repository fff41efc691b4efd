"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighing as many bytes as it takes up in the
text.  For every sample, a word draws two Gamma(2, 1) values and a uniform one,
the same in each document, and its weight turns them into a rank; the smallest
rank is kept.  Two documents keep the same word at the same level with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over that of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensa.llm.in_order import dealt_in_order
from propensa.llm.text_rows import slices
from propensa.llm.window_runs import joined, stir
from propensa.llm.words import Words

SAMPLES = 128
PIECE = 8  # bytes after which a word is cut, so that texts without gaps have terms as well

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TURNS = stir(np.arange(1, SAMPLES + 1, dtype=np.uint64) * _SPREAD) | np.uint64(1)

# Words that are ranked together, so that their numbers stay in the processor's cache.
_TOGETHER = 1 << 13


def _uniform(bits: np.ndarray, width: int) -> np.ndarray:
    """Whole numbers below 2**width as numbers above 0 and up to 1."""
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(0.5**width)


def _draws(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two Gamma(2, 1) values, of the second one the logarithm, and a uniform one from the hash of a word in a sample."""
    more = stir(mixed * _SPREAD)
    low, high = mixed.astype(np.uint32), (mixed >> np.uint64(32)).astype(np.uint32)
    r = -np.log(_uniform(high >> np.uint32(8), 24) * _uniform(low >> np.uint32(8), 24))
    c = -np.log(_uniform((more >> np.uint64(40)).astype(np.uint32), 24)
                * _uniform((more >> np.uint64(16)).astype(np.uint32) & np.uint32(0xFFFFFF), 24))
    b = _uniform(((high & np.uint32(0xFF)) << np.uint32(16)) | (more.astype(np.uint32) & np.uint32(0xFFFF)), 24)
    least = np.float32(0.5**24)  # what rounding to 0 stands for
    return np.maximum(r, least), np.log(np.maximum(c, least)), b


def _ranks(code: np.ndarray, weight: np.ndarray, turn: np.uint64) -> np.ndarray:
    """For words of some (logarithmic) weight their rank in a sample, and in the lower half a mark of word and level."""
    mixed = stir(code * turn)
    r, log_c, b = _draws(mixed)
    level = np.floor(weight / r + b)
    rank = (log_c - r * (level - b + 1)).view(np.int32)
    rank ^= (rank >> 31) & 0x7FFFFFFF  # float order as integer order
    mark = (mixed >> np.uint64(16)).astype(np.uint32) + level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)
    return (rank.astype(np.int64) << 32) | mark


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``SAMPLES`` 16-bit values for each of the texts that lie one after the other, and which have words."""
    words = Words(data, offsets, PIECE)
    owner = words.owner()
    order = np.lexsort((words.code, owner))
    code, owner, size = words.code[order], owner[order], (words.end - words.start)[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    out, some = np.zeros((len(offsets) - 1, SAMPLES), np.uint16), np.diff(words.bounds) > 0
    if not len(first):
        return out, some
    size, code, owner = np.add.reduceat(size, first), code[first], owner[first]
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))

    # a word that weighs the same in several texts has the same rank there
    order = np.lexsort((size, code))
    new = np.append(True, (np.diff(code[order]) != 0) | (np.diff(size[order]) != 0))
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    code, weight = code[order][new], np.log(size[order][new]).astype(np.float32)
    ranks = np.empty(len(code), np.int64)
    for k, turn in enumerate(_TURNS):
        for i in range(0, len(code), _TOGETHER):
            ranks[i : i + _TOGETHER] = _ranks(code[i : i + _TOGETHER], weight[i : i + _TOGETHER], turn)
        least = np.minimum.reduceat(ranks[which], starts)
        out[some, k] = (stir(least.view(np.uint64) & np.uint64(0xFFFFFFFF)) >> np.uint64(48)).astype(np.uint16)
    return out, some


def likeness(a: np.ndarray, has_a: np.ndarray, b: np.ndarray, has_b: np.ndarray) -> np.ndarray:
    """Share of equal samples; texts without words are like each other only."""
    return np.where(has_a & has_b, (a == b).mean(axis=1), (has_a == has_b).astype(float))


def _of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.cumsum([0, *map(len, texts)])
    return fingerprints(np.frombuffer(b"".join(texts), np.uint8), offsets)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited version of it, and how like they are.

    The edited version has the last half of the code points (rounded down)
    replaced by as many from the start of the next document in ascending
    ``doc_id``, or by all of it; the first document comes after the last.
    Returns ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``,
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next``.

    A null text counts as empty.  Rows with equal or no ids are ordered by text.
    """
    return dealt_in_order(docs).mapInArrow(
        _compared, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # the last row so far waits for the one after it
    for batch in slices(batches):
        part = batch.select(["part", "guest", "doc_id", "text"])
        if held is not None:
            part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
        held = part.slice(part.num_rows - 1)
        texts, guest = part.column("text").to_pylist(), part.column("guest").to_numpy(zero_copy_only=False)
        at = np.flatnonzero(~guest[:-1])  # what follows a row of a range is the next one or a guest
        if not len(at):
            continue
        edited = []
        for i in at.tolist():
            half = len(texts[i]) // 2
            edited.append(texts[i][: len(texts[i]) - half] + texts[i + 1][:half])
        prints, some = _of([x.encode() for x in texts])
        changed, some_changed = _of([x.encode() for x in edited])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(at)).cast(pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
             pa.array(edited, pa.string()), pa.array([prints[i].tobytes().hex() for i in at]),
             pa.array([x.tobytes().hex() for x in changed]),
             pa.array(likeness(prints[at], some[at], changed, some_changed)),
             pa.array(likeness(prints[at], some[at], prints[at + 1], some[at + 1]))],
            ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
