"""Removal of long word sequences that occur more than once in a corpus, by recompression.

A text is a sequence of symbols, at first its words.  Each round renames it:
runs of one symbol become a symbol, then pairs whose left and right parts fall
into opposite halves of the alphabet.  A name is a fingerprint of the content,
so it is the same in every text and task without a shared dictionary, and
inside equal passages the same symbols arise wherever the passages lie.

Each symbol keeps the zone of words that decided how it arose.  A window of
words whose inside holds the whole zone of a symbol therefore has that symbol
wherever it occurs.  Windows are grouped by the smallest stretch of a few such
symbols (``window_runs``) and verified there by what they contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.text_rows import SLICE_BYTES, keyed_texts, saved, slices, text_bytes
from propensa.llm.window_runs import (
    RUN_COLUMNS,
    covered,
    grams,
    joined,
    listed,
    marked_runs,
    run_rows,
    runs_of,
    stir,
)
from propensa.llm.words import Words

WIDTH = 35
ROUNDS = 2

# Neighbouring symbols that name a bucket together; single ones are so common that most buckets hold unlike windows.
TOGETHER = 3

_PLACE = np.uint64((1 << 24) - 1)


def remove_repeated_words(docs: DataFrame, width: int = WIDTH, block_bytes: int = SLICE_BYTES) -> DataFrame:
    """Each document without the words covered by a window that also starts anywhere else.

    A window is ``width`` consecutive words of one document; words are
    stretches without ASCII white space.  Windows are judged on the input.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other
    words joined by one space (UTF-8 bytes).

    A null text has no words.  Rows that repeat a ``doc_id`` or have none stay
    documents of their own, so both copies of a repeated row lose their windows.
    """
    texts = keyed_texts(docs)
    by_key = texts.repartition("row_key")
    found = texts.select("row_key", "text").mapInArrow(lambda batches: _runs(batches, width, block_bytes), RUN_COLUMNS)
    marks = saved(marked_runs(found), "word_runs")

    wanted = marks.filter("open").groupBy("row_key").agg(F.collect_list(F.struct("pos", "n", "bucket")).alias("runs"))
    windows = by_key.join(wanted.hint("shuffle_hash"), "row_key").select("row_key", "text", "runs").mapInArrow(
        lambda batches: _open_windows(batches, width, block_bytes), "row_key long, pos long, bucket long, identity long")
    order = Window.partitionBy("bucket", "identity").orderBy("row_key", "pos")
    twice = windows.withColumn("other", F.coalesce(F.lag("pos").over(order), F.lead("pos").over(order)))

    repeats = marks.filter("elsewhere").select("row_key", "pos", "n").unionByName(
        twice.filter("other IS NOT NULL").select("row_key", "pos", F.lit(1).alias("n")))
    removed = repeats.groupBy("row_key").agg(F.collect_list(F.struct("pos", "n")).alias("runs"))
    return by_key.join(removed.hint("shuffle_hash"), "row_key", "left").select("doc_id", "text", "runs").mapInArrow(
        lambda batches: _without(batches, width, block_bytes), "doc_id long, n_words long, n_removed long, kept binary")


class Symbols:
    """Names of a sequence of words after some rounds, each with the zone of words that decided it."""

    def __init__(self, names: np.ndarray, bounds: np.ndarray) -> None:
        at = np.arange(len(names))
        self.names, self.low, self.high = names, at, at + 1
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.bounds = bounds

    def _merge(self, first: np.ndarray, names: np.ndarray) -> None:
        """Join the symbols from each ``first`` up to the next; neighbours had a say in it."""
        last = np.append(first[1:], len(self.names)) - 1
        text = self.text[first]
        low, high = self.bounds[text] - 1, self.bounds[text + 1] + 1  # beyond the text where no neighbour is
        inner = np.flatnonzero(text[1:] == text[:-1])
        low[inner + 1] = self.low[first[inner + 1] - 1]
        high[inner] = self.high[last[inner] + 1]
        self.names, self.low, self.high, self.text = names, low, high, text

    def name_runs(self) -> None:
        new = np.ones(len(self.names), bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(new))).astype(np.uint64)
        self._merge(first, np.where(n > 1, joined(self.names[first], n), self.names[first]))

    def name_pairs(self, turn: int) -> None:
        right = (stir(self.names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        second = np.zeros(len(right), bool)
        second[1:] = right[1:] & ~right[:-1] & (self.text[1:] == self.text[:-1])
        first = np.flatnonzero(~second)
        pair = np.append(second[1:], False)[first]
        self._merge(first, np.where(pair, joined(self.names[first], self.names[np.minimum(first + 1, len(right) - 1)]),
                                    self.names[first]))


def _picked(words: Words, at: np.ndarray, identity: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For the windows that start at ``at``: the place and the name of the stretch of symbols that each picks.

    A window with fewer whole zones than a stretch has picks a single symbol;
    one without any, as inside a long run of one word, names itself.
    """
    symbols = Symbols(words.code, words.bounds)
    for turn in range(ROUNDS):
        symbols.name_runs()
        symbols.name_pairs(turn)
    low = np.searchsorted(symbols.low, at, side="left")
    size = np.maximum(np.searchsorted(symbols.high, at + width, side="right") - low, 0)
    place, name = -1 - at, identity.copy()
    long = size >= TOGETHER
    for i, (length, chosen) in enumerate([(TOGETHER, long), (1, ~long & (size > 0))]):
        names, chosen = grams(symbols.names, [length])[0], np.flatnonzero(chosen)
        least = _smallest(names, low[chosen], size[chosen] - length + 1, width)
        place[chosen] = least + i * len(symbols.names)  # a stretch and a single symbol are never the same place
        name[chosen] = names[least]
    return place, name


def _smallest(names: np.ndarray, low: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of the ``size`` (1 to ``width``) names from each ``low`` is, the leftmost of equal ones."""
    lowest = [(stir(names) & ~_PLACE) | np.arange(len(names), dtype=np.uint64)]
    while 2 ** len(lowest) <= width:  # of 1, 2, 4, ... neighbouring names
        ahead = lowest[-1][2 ** (len(lowest) - 1) :]
        lowest.append(np.append(np.minimum(lowest[-1][: len(ahead)], ahead), lowest[-1][len(ahead) :]))
    found = np.zeros(len(low), np.int64)
    for level, table in enumerate(lowest):
        some = np.flatnonzero((size >= 2**level) & (size < 2 ** (level + 1)))
        least = np.minimum(table[low[some]], table[low[some] + size[some] - 2**level]) & _PLACE
        found[some] = least.view(np.int64)
    return found


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows inside one text: first word, text and fingerprint."""
    identity = grams(words.code, [width])[0]
    at, text = np.arange(len(identity)), words.owner()[: len(identity)]
    inside = np.flatnonzero(at + width <= words.bounds[text + 1])
    return at[inside], text[inside], identity[inside]


def _runs(batches: Iterator[pa.RecordBatch], width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, max_bytes=block_bytes):
        words = Words(*text_bytes(part.column("text")))
        at, text, identity = _windows(words, width)
        place, name = _picked(words, at, identity, width)
        first, n, span = runs_of(place, identity)
        text = text[first]
        yield run_rows(part.column("row_key").to_numpy()[text], at[first] - words.bounds[text], n,
                       name[first].view(np.int64), span)


def _open_windows(batches: Iterator[pa.RecordBatch], width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, max_bytes=block_bytes):
        rows, pos, n, bucket = listed(part.column("runs"), "pos", "n", "bucket")
        words = Words(*text_bytes(part.column("text")))
        run = np.repeat(np.arange(len(n)), n)
        pos = pos[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        identity = grams(words.code, [width])[0][words.bounds[rows[run]] + pos]
        yield pa.RecordBatch.from_arrays(
            [part.column("row_key").take(pa.array(rows[run])), pa.array(pos), pa.array(bucket[run]),
             pa.array(identity.view(np.int64))], ["row_key", "pos", "bucket", "identity"])


def _without(batches: Iterator[pa.RecordBatch], width: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, max_bytes=block_bytes):
        rows, pos, n = listed(part.column("runs"), "pos", "n")
        data, offsets = text_bytes(part.column("text"))
        words = Words(data, offsets)
        start = words.bounds[rows] + pos
        gone = covered(len(words.code), start, start + n + width - 1)
        kept = np.flatnonzero(~gone)
        owner = words.owner()
        # each kept word brings the gap after it as a space, but for the last one of a text
        stay = covered(len(data), words.start[kept], words.end[kept])
        owned = owner[kept]
        follows = np.append(owned[1:] == owned[:-1], False) if len(kept) else np.zeros(0, bool)
        space = words.end[kept[follows]]
        stay[space] = True
        spaced = data.copy()
        spaced[space] = 32
        left = np.append(0, np.cumsum(stay))[offsets].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(words.bounds)),
             pa.array(np.bincount(owner[gone], minlength=part.num_rows)),
             pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(spaced[stay])])],
            ["doc_id", "n_words", "n_removed", "kept"])
