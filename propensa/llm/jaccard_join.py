"""Documents whose word shingles overlap by a Jaccard similarity of at least a threshold, without loss.

Two sets with similarity t differ in at most D = (1-t)/(1+t) * (size + size)
shingles.  The universe of shingles is partitioned by hash into more than D
segments, their number set by the band of sizes that the larger set falls in.
By the pigeonhole principle similar sets agree in a whole segment, so only sets
with an equal segment are compared.

Segments are chosen by cost.  Empty ones would bring together unrelated sets.  A
set leaves them out if it has more than D others; then every partner meets it in
one of those.  A set that has too few indexes, besides, segments of twice the
length with their one-deletion neighbourhoods: of half as many segments, one
differs by one shingle at most.

A passage that many texts have makes segments that all of them share.  There are
half as many segments again as needed, so each set can do without its most
frequent ones: sets that differ in d segments meet among the d + 1 rarest of each.

Sets that meet are compared by a sketch, the parity of their shingles in each of
512 cells, and then by a wide one that has at least two cells for each shingle.
Two sets differ in at least as many shingles as their sketches do in bits, so
they rule out pairs but never a link.  What is left is verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.components import components
from propensa.llm.text_rows import keyed_texts, saved, slices, text_bytes
from propensa.llm.window_runs import grams, joined, stir
from propensa.llm.words import Words

SHINGLE_WORDS = 5
PERCENT = 75

# Lower ends of the bands of set sizes; each is at most 16/9 of the one before or so.
BAND_GROWTH = 16 / 9

CELLS = 512  # of a sketch

# Signatures that a set remembers, so that a pair comes up about once instead of at each one that it shares.
EARLIER = 8

# Pairs that may be sent to every task; more are joined by a shuffle.
SMALL_SIDE = 1_000_000


def _lower(data: np.ndarray) -> np.ndarray:
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


class ShingleSets:
    """The distinct shingles of each text of a batch, as ascending 64-bit codes.

    ``code`` and ``text`` list them all, ``bounds`` says where each text starts
    and ``name`` identifies a whole set.
    """

    def __init__(self, column: pa.Array, length: int) -> None:
        data, offsets = text_bytes(column)
        words = Words(_lower(data), offsets)
        count = np.diff(words.bounds)
        codes, texts = [], []
        for n in range(1, length + 1):  # a text of fewer words is one shingle as a whole
            every = grams(words.code, [n])[0] if n > 1 else words.code
            first = np.flatnonzero((count == n) if n < length else (count >= n))
            many = count[first] - n + 1
            text = np.repeat(first, many)
            at = words.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
            codes.append(joined(every[at], np.full(len(at), n, np.uint64)))
            texts.append(text)
        code, text = np.concatenate(codes), np.concatenate(texts)
        order = np.lexsort((code, text))
        code, text = code[order], text[order]
        new = np.ones(len(code), bool)
        new[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
        self.code, self.text = code[new], text[new]
        self.size = np.bincount(self.text, minlength=len(column))
        self.bounds = np.append(0, np.cumsum(self.size))
        total = np.append(np.uint64(0), np.cumsum(stir(self.code)))
        self.name = stir(total[self.bounds[1:]] - total[self.bounds[:-1]] + self.size.astype(np.uint64)).view(np.int64)


def bands(largest: int) -> np.ndarray:
    """Smallest size of each band, up to beyond ``largest``."""
    lows = [1]
    while lows[-1] <= 2 * largest:
        lows.append(int(np.ceil(lows[-1] * BAND_GROWTH)))
    return np.array(lows)


def signatures(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each text's set, the text of each signature, and its ``spare``.

    That is twice the number of signatures that the set can do without in this
    band, plus 1 in the band above its own.
    """
    lows = bands(int(sets.size.max(initial=1)))
    differ = lambda total: (100 - percent) * total // (100 + percent)
    own = np.searchsorted(lows, sets.size, side="right") - 1
    out, texts, spares = [], [], []
    mark = stir(sets.code + np.uint64(7))
    for up in (0, 1):  # a set also meets larger ones of the next band
        band = own + up
        largest = lows[np.minimum(band + 1, len(lows) - 1)] - 1
        partner = np.minimum(largest, 100 * sets.size // percent)
        take = (sets.size > 0) & (partner >= lows[np.minimum(band, len(lows) - 1)])
        allowed = differ(sets.size + partner)
        most = differ(2 * largest)
        exact = most + 2 + most // 2
        few = np.zeros(len(take), bool)
        for near in (False, True):
            use = few if near else take
            parts = np.where(use, most // 2 + 1 if near else exact, 0)
            base = np.append(0, np.cumsum(parts))
            item = np.flatnonzero(use[sets.text])
            text, code = sets.text[item], mark[item]
            slot = base[text] + (stir(sets.code[item] + np.uint64(near)) >> np.uint64(20)).view(np.int64) % parts[text]
            held = np.zeros(base[-1], np.uint64)
            np.add.at(held, slot, code)
            owner = np.repeat(np.arange(len(parts)), parts)
            place = (np.arange(base[-1]) - base[owner] + (band[owner] << 32) + (int(near) << 31)).astype(np.uint64)
            if near:
                out += [joined(held, place), joined(held[slot] - code, place[slot])]
                texts += [owner, text]
                spares += [np.full(len(owner) + len(text), up)]
            else:
                rare = np.bincount(slot, minlength=base[-1]) > 0
                used = np.bincount(owner[rare], minlength=len(take))
                few = take & (used <= allowed)
                # one more stays, in case two signatures of a set are equal by chance
                spares.append((2 * np.maximum(used - allowed - 2, 0) + up)[owner[rare]])
                out.append(joined(held, place)[rare])
                texts.append(owner[rare])
    return np.concatenate(out), np.concatenate(texts), np.concatenate(spares)


def _of_sets(texts: DataFrame, rows, length: int, schema: str) -> DataFrame:
    """``rows(keys, sets)`` for the shingle sets of each slice of ``texts``."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield rows(part.column("row_key").to_numpy(), ShingleSets(part.column("text"), length))

    return texts.select("row_key", "text").mapInArrow(made, schema)


def _sketches(keys: np.ndarray, sets: ShingleSets) -> pa.RecordBatch:
    mark = stir(sets.code + np.uint64(3))
    cell = (mark >> np.uint64(55)).view(np.int64)
    odd = (np.bincount(sets.text * CELLS + cell, minlength=len(keys) * CELLS) & 1).astype(np.uint8)
    words = np.packbits(odd).view(np.int64)
    cuts = np.arange(len(keys) + 1, dtype=np.int32) * (CELLS // 64)
    cells = np.maximum(CELLS, 2 ** np.ceil(np.log2(np.maximum(2 * sets.size, 1))).astype(np.int64))
    base = np.append(0, np.cumsum(cells))
    cell = base[sets.text] + (mark.view(np.int64) & (cells - 1)[sets.text])
    wide = np.packbits((np.bincount(cell, minlength=base[-1]) & 1).astype(np.uint8))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(sets.size), pa.array(sets.name), pa.ListArray.from_arrays(pa.array(cuts), pa.array(words)),
         pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(wide)])],
        ["row_key", "size", "name", "bits", "wide"])


def _codes(keys: np.ndarray, sets: ShingleSets) -> pa.RecordBatch:
    cuts = (8 * sets.bounds).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.Array.from_buffers(
        pa.binary(), len(keys), [None, pa.py_buffer(cuts), pa.py_buffer(sets.code)])], ["row_key", "codes"])


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of signatures that different sets share, one for each set.

    Rows come in order of signature and name.  The first and the last row of a
    signature that may go on in the next batch are looked at again with it.
    """
    held, seen = None, 0
    for batch in batches:
        rows = [batch.column(i).to_numpy() for i in range(4)]
        if held:
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        signature, name, size, spare = rows
        if not len(name):
            continue
        new = np.ones(len(name), bool)
        new[1:] = signature[1:] != signature[:-1]
        head = np.maximum.accumulate(np.where(new, np.arange(len(name)), 0))
        other = ~new
        other[1:] &= name[1:] != name[:-1]
        other[:seen] = False
        firsts = np.unique(head[other])
        out = np.concatenate([firsts[firsts > 0] if seen == 2 else firsts, np.flatnonzero(other)])
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in rows], ["signature", "name", "size", "spare"])
        last = [head[-1]] if name[head[-1]] == name[-1] else [head[-1], len(name) - 1]
        held, seen = [x[last] for x in rows], len(last)


def _close(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose wide sketches differ in no more bits than linked sets differ in shingles."""
    for batch in batches:
        keep = []
        total = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
        for a, b, most in zip(batch.column("a_wide"), batch.column("b_wide"), (100 - percent) * total // (100 + percent), strict=True):
            a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
            while len(b) > len(a):  # cells of the upper half fall together with those of the lower one
                b = b[: len(b) // 2] ^ b[len(b) // 2 :]
            keep.append(int(np.bitwise_count(a ^ b).sum()) <= most)
        yield batch.select(["a", "b", "a_row_key", "b_row_key"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that link; the sets of a pair come one after the other."""
    held = None
    for batch in batches:
        found = []
        for a, b, codes in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("codes"), strict=True):
            codes = np.frombuffer(codes.as_buffer(), np.uint64)
            if held is None:
                held = codes
                continue
            at = np.minimum(np.searchsorted(codes, held), len(codes) - 1)
            both = int((codes[at] == held).sum())
            if 100 * both >= percent * (len(codes) + len(held) - both):
                found.append((a, b))
            held = None
        if held is not None:
            held = held.copy()  # lets go of the batch
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def similar_documents(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE_WORDS) -> DataFrame:
    """``row_key``, ``doc_id``, ``size`` of the shingle set, and ``root``: the smallest key among the
    documents that a document is connected with by links, itself included.

    Two documents link if their sets of ``length``-word shingles have a Jaccard
    similarity of ``percent`` or more.  A-Z count as lower case; a shorter text
    is one shingle.  Documents without words, or with a null text, have an empty
    set and no links.  Rows that repeat a ``doc_id`` or have none stay documents
    of their own; keys are in the order of (doc_id, text).
    """
    texts = keyed_texts(docs)
    sketches = saved(_of_sets(texts, _sketches, length, "row_key long, size long, name long, bits array<long>, wide binary"), "sketches")
    # equal sets need no search: the first one stands for all
    sets = sketches.filter("size > 0").groupBy("name", "size").agg(F.min("row_key").alias("first"))
    copies = sketches.select("row_key", "name", "size").join(sets, ["name", "size"]).filter("row_key <> first").select(
        F.col("row_key").alias("a"), F.col("first").alias("b"))

    def signed(keys: np.ndarray, sets: ShingleSets) -> pa.RecordBatch:
        signature, text, spare = signatures(sets, percent)
        first = np.unique(sets.name, return_index=True)[1]  # of equal sets in a slice one is enough
        use = np.isin(text, first)
        # 48 bits tell signatures apart well enough and take less room
        return pa.RecordBatch.from_arrays([pa.array((signature[use] >> np.uint64(16)).view(np.int64)),
                                           pa.array(sets.name[text[use]]), pa.array(sets.size[text[use]].astype(np.int32)),
                                           pa.array(spare[use].astype(np.int32))], ["signature", "name", "size", "spare"])

    # sorted rows are read as a stream, so that a signature may have any number of them
    met = saved(_of_sets(texts, signed, length, "signature long, name long, size int, spare int").repartition("signature").sortWithinPartitions(
        "signature", "name").mapInArrow(_meeting, "signature long, name long, size int, spare int"), "met")

    def near(a: str, b: str) -> Column:
        """Similar sets have similar sizes."""
        return percent * F.greatest(a, b) <= 100 * F.least(a, b)

    def alike(a: str, b: str) -> Column:
        """Columns ``size`` and ``bits`` with these prefixes leave a link possible."""
        apart = reduce(Column.__add__, [F.bit_count(F.col(f"{a}bits")[i].bitwiseXOR(F.col(f"{b}bits")[i])) for i in range(CELLS // 64)])
        allowed = F.floor((100 - percent) * (F.col(f"{a}size") + F.col(f"{b}size")) / (100 + percent))
        return (F.abs(F.col(f"{a}size") - F.col(f"{b}size")) <= allowed) & (apart <= allowed)

    one = sketches.filter("size > 0").dropDuplicates(["name"]).select("name", "row_key", "size", "bits")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs of names ``a`` < ``b`` that link."""
        side = lambda x: one.select(*[F.col(c).alias(f"{x}_{c}" if c != "name" else x) for c in one.columns])
        close = pairs.join(side("a"), "a").filter("a_size > 0").join(side("b"), "b").filter(alike("a_", "b_")).drop("a_bits", "b_bits")
        wide = lambda x: sketches.select(F.col("row_key").alias(f"{x}_row_key"), F.col("wide").alias(f"{x}_wide"))
        close = saved(close.join(wide("a"), "a_row_key").join(wide("b"), "b_row_key").select(
            "a", "b", "a_row_key", "b_row_key", "a_size", "b_size", "a_wide", "b_wide").mapInArrow(
            lambda batches: _close(batches, percent), "a long, b long, a_row_key long, b_row_key long"), "close")
        sides = close.select("a", "b", F.explode(F.array("a_row_key", "b_row_key")).alias("row_key"))
        wanted = sides.select("row_key").distinct()
        few = close.count() <= SMALL_SIDE
        needed = texts.join(F.broadcast(wanted) if few else wanted, "row_key", "left_semi")
        codes = _of_sets(needed, _codes, length, "row_key long, codes binary")
        return codes.join(F.broadcast(sides) if few else sides, "row_key").select("a", "b", "codes").repartition(
            "a", "b").sortWithinPartitions("a", "b").mapInArrow(lambda batches: _linked(batches, percent), "a long, b long")

    sharing = met.groupBy("signature").agg(F.count("*").alias("sharing"))
    common = Window.partitionBy("name", "spare").orderBy(F.desc("sharing"), "signature")
    rare = saved(met.join(sharing, "signature").withColumn("weight", F.sum("sharing").over(Window.partitionBy("name"))).withColumn(
        "place", F.row_number().over(common)).filter("place > shiftright(spare, 1)").select("signature", "name", "size", "weight"), "rare")

    # a first round against one set of each group joins most of what belongs together: the one that has
    # most in common with all others, such as the original of many edited copies ...
    hubs = rare.groupBy("signature").agg(F.max(F.struct("weight", "name", "size")).alias("hub"))
    spokes = rare.join(hubs, "signature").filter((F.col("name") != F.col("hub.name")) & near("size", "hub.size"))
    first = saved(links(spokes.select(F.least("name", "hub.name").alias("a"), F.greatest("name", "hub.name").alias("b")).distinct()), "first_links")
    roots = components(first)
    part = rare.select("signature", "name", "size").join(roots.withColumnsRenamed({"node": "name"}), "name", "left").select(
        "signature", "name", "size", F.coalesce("root", "name").alias("root"))
    mixed = part.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    part = part.join(mixed.select("signature"), "signature", "left_semi")
    earlier = F.collect_list("signature").over(Window.partitionBy("name").orderBy("signature").rowsBetween(-EARLIER, -1))
    part = part.withColumn("earlier", earlier).join(one.select("name", "bits"), "name")
    # ... so that only pairs between different components are left for the second; the join itself compares
    # sketches, so the many pairs of a frequent passage or of loosely related copies never become rows.  Sets that
    # share one of the signatures just before this one have met there
    other = part.withColumnsRenamed({"name": "b", "root": "b_root", "size": "b_size", "bits": "b_bits", "earlier": "b_earlier"})
    rest = part.withColumnsRenamed({"name": "a"}).join(other, "signature").filter(
        (F.col("a") < F.col("b")) & (F.col("root") != F.col("b_root")) & alike("", "b_") & ~F.arrays_overlap("earlier", "b_earlier")).select(
        "a", "b").distinct()
    found = first.unionByName(links(rest))

    keys = one.select("name", "row_key")
    named = found.join(keys.withColumnsRenamed({"name": "a", "row_key": "x"}), "a").join(
        keys.withColumnsRenamed({"name": "b", "row_key": "y"}), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    final = components(named.unionByName(copies))
    return sketches.select("row_key", "size").join(final.withColumnRenamed("node", "row_key"), "row_key", "left").join(
        texts.select("row_key", "doc_id"), "row_key").select("row_key", "doc_id", "size", F.coalesce("root", "row_key").alias("root"))


def one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the first document of each group of near copies."""
    keyed = keyed_texts(docs, whole=True)
    found = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), percent)
    return keyed.join(found.filter("row_key = root").select("row_key"), "row_key", "left_semi").select("row.*")
