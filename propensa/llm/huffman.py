"""Canonical, length-limited Huffman codes for token ids, written and read with numpy.

Codes are at most ``LIMIT`` bits long, so one look-up in a table of all
``LIMIT``-bit strings decodes an id.  Every ``STRIDE`` ids the bit offset is
noted; decoding starts at all of these checkpoints at once.
"""

from __future__ import annotations

import numpy as np

LIMIT = 20
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits for each id so that the total over ``counts`` is least; 0 for an id that never occurs.

    Package-merge: in every round neighbours of the merged list of ids and
    packages are paired; going back, each round gives one bit to the ids it used.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 2**limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    ids = used[np.argsort(counts[used], kind="stable")]
    weights = counts[ids].astype(np.float64)
    packages, single = np.zeros(0), []
    for _ in range(limit):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        single.append(order < len(ids))
        both = both[order]
        packages = both[0 : len(both) // 2 * 2 : 2] + both[1::2]
    chosen = 2 * len(ids) - 2
    for is_id in reversed(single):
        n = int(is_id[:chosen].sum())
        lengths[ids[:n]] += 1
        chosen = 2 * (chosen - n)
    return lengths


def codes_of(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: ascending with (length, id)."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        share = np.uint64(1) << (top - lengths[order]).astype(np.uint64)
        begin = np.append(np.uint64(0), np.cumsum(share)[:-1])
        codes[order] = begin >> (top - lengths[order]).astype(np.uint64)
    return codes


def encoded(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids`` and the bit offset of every ``STRIDE``-th one."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    word, room = at >> 6, 64 - (at & 63) - size
    code = codes[ids]
    high = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
    out = np.zeros((int(word[-1]) if len(word) else 0) + 3, np.uint64)
    if len(ids):
        out[: word[-1] + 1] = np.bitwise_or.reduceat(high, np.searchsorted(word, np.arange(word[-1] + 1)))
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
    return out.astype(">u8").tobytes(), at[::STRIDE]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and length for each string of as many bits as the longest code has."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=1))
    share = 1 << (top - lengths[order].astype(np.int64))
    ids = np.zeros(1 << top, np.uint32)
    ids[: share.sum()] = np.repeat(order, share)
    return ids, lengths[ids]


def decoded(bits: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of one block."""
    ids, sizes = table
    words = np.frombuffer(bits, ">u8").astype(np.uint64)
    below = np.uint64(64 - (len(ids).bit_length() - 1))
    at = checkpoints.astype(np.uint64)
    out = np.zeros((len(at), STRIDE), np.uint32)
    for step in range(min(STRIDE, n)):
        word, skip = (at >> np.uint64(6)).view(np.int64), at & np.uint64(63)
        word = np.minimum(word, len(words) - 2)  # streams that have ended run on until all have
        seen = ((words[word] << skip) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - skip))) >> below
        out[:, step] = ids[seen]
        at = at + sizes[seen]
    return out.reshape(-1)[:n]
