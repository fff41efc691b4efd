"""Words of many texts at once: where they lie and a 64-bit code for each."""

from __future__ import annotations

import numpy as np

from propensa.llm.window_runs import stir

_LETTER = stir(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_TURN = 4096  # places in a word before their factors repeat, then combined with the turn
_PLACE = stir(np.arange(1, _TURN + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


class Words:
    """Words (stretches without ASCII white space) of texts that lie one after the other.

    ``start`` and ``end`` are places in ``data``, ``code`` identifies a word by
    its bytes, ``bounds`` says at which word each text starts.  Words of more
    than ``longest`` bytes, if that is set, are cut into pieces of that length.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, longest: int = 0) -> None:
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        word = ~gap
        begins = word.copy()
        begins[1:] &= gap[:-1] | edge[1:-1]
        stops = word.copy()
        stops[:-1] &= gap[1:] | edge[1:-1]
        if longest:
            first = np.flatnonzero(begins)
            place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))
            begins |= word & (place % longest == 0)
            stops[:-1] |= begins[1:] & word[:-1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        length = self.end - self.start
        place = np.arange(len(data))
        if len(length):  # what lies before the first word is a gap
            place[self.start[0] :] -= np.repeat(self.start, np.diff(np.append(self.start, len(data))))
        share = _LETTER[data] * (_PLACE[place % _TURN] + (place // _TURN).astype(np.uint64) * np.uint64(2))
        share[gap] = 0
        total = np.add.reduceat(share, self.start) if len(length) else np.zeros(0, np.uint64)
        self.code = stir(total + length.astype(np.uint64))

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
