"""Token ids of a corpus in compact files: one long sequence in document order, Huffman-coded in blocks.

A data set of token files has two folders:

* ``code``: one row, the code length of each id (bits, 0 for an unused one),
* ``blocks/part=N``: rows of consecutive documents, in ascending order of
  ``first``, the place of the block's first id in the whole sequence.

Each block is decoded on its own.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensa.llm import huffman
from propensa.llm.in_order import dealt_in_order
from propensa.llm.text_rows import slices
from propensa.sources.workspace import fresh_path

# Words whose ids a worker remembers of either kind, about 200 bytes each; the oldest go when they are more.
REMEMBERED = 150_000

# Text that is tokenized at once.
TOKENIZED_BYTES = 2 << 20

# Words that the tokenizer gets at once; what it returns takes far more memory than their ids.
TOGETHER = 1000

# How some tokenizers part a text: letters never share a piece with punctuation after them.
LETTERS_APART = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


class WordEncoder:
    """Ids of texts for tokenizers that drop white space, so that a word's ids don't depend on its neighbours."""

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core; the tokenizer's own threads would only compete
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        # which ids end a piece of text, if the vocabulary has such an id for every byte
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
            self.ends[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.joint = self._joint()
        # words that came up again, and others; most of those never will
        self.known: dict[str, bytes] = {}
        self.once: dict[str, bytes] = {}

    def _joint(self) -> str | None:
        """A pattern for a letter and the punctuation after it, if white space between them changes no id.

        Apostrophes may belong to the letters after them, and special tokens must stay whole.
        """
        if json.loads(self.tokenizer.to_str())["pre_tokenizer"] != LETTERS_APART:
            return None
        special = {c for token in self.tokenizer.get_added_tokens_decoder().values() for c in token.content}
        marks = "".join(re.escape(c) for c in string.punctuation if c != "'" and c not in special)
        return f"([A-Za-zÀ-ÖØ-öø-ÿ])([{marks}])"

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Words of letters go to the tokenizer as one text, which takes half the
        time.  Each has at least one id that ends a piece, so if there are as
        many of those as words, each word ends at one.
        """
        plain = [w for w in words if w.isalpha()]
        ids = self._encoded([" ".join(plain)])[0]
        ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
        if len(ends) == len(plain):
            data = ids.tobytes()
            self.once.update(zip(plain, (data[low:high] for low, high in zip([0, *ends], ends)), strict=True))
            words = [w for w in words if not w.isalpha()]
        self.once.update(zip(words, (x.tobytes() for x in self._encoded(words)), strict=True))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if self.joint:  # far fewer words are new without the punctuation after them
            texts = pc.replace_substring_regex(texts, self.joint, r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        distinct, code = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        known = list(map(self.known.get, distinct))
        others = [i for i, data in enumerate(known) if data is None]
        new = []
        for i in others:
            word = distinct[i]
            if word in self.once:
                self.known[word] = known[i] = self.once.pop(word)
            else:
                new.append(word)
        for low in range(0, len(new), TOGETHER):
            self._learn(new[low : low + TOGETHER])
        for i in others:
            if known[i] is None:
                known[i] = self.once[distinct[i]]
        for words in (self.known, self.once):
            for word in list(islice(words, max(0, len(words) - REMEMBERED))):
                del words[word]

        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        many, start = size[code], (np.cumsum(size) - size)[code]
        ends = np.append(0, np.cumsum(many))
        at = np.repeat(start - ends[:-1], many) + np.arange(ends[-1])
        return np.frombuffer(b"".join(known), "<u4")[at], np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str | None = None) -> str:
    """Write the ids of every text, each followed by ``end_id``, below ``path`` (by default a new
    folder below the shared checkpoint folder), and return that path.

    ``tokenizer_path`` must be readable in every task and name a tokenizer
    that drops white space.  Documents are in the order (doc_id with nulls
    first, text); a null text has the end id only.
    """
    spark = docs.sparkSession
    path = path or fresh_path(spark, "corpus", "token_files")
    ids = f"{path}-ids"
    ordered = dealt_in_order(docs).filter("NOT guest").drop("guest")
    ordered.mapInArrow(lambda batches: _tokenized(batches, tokenizer_path, end_id),
                       "part int, before long, docs array<long>, sizes array<int>, ids binary, used array<int>, times array<int>").write.option(
        "compression", "zstd").parquet(ids)
    blocks = spark.read.parquet(ids)

    counts = np.zeros(0, np.int64)
    for row in blocks.select("used", "times").mapInArrow(_counted, "id long, n long").groupBy("id").sum("n").toLocalIterator():
        if row[0] >= len(counts):  # as many rows as the vocabulary has ids
            counts = np.append(counts, np.zeros(row[0] + 1 - len(counts), np.int64))
        counts[row[0]] = row[1]
    lengths = huffman.code_lengths(counts)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).select(  # a row a range
        "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("start"))
    placed = blocks.join(F.broadcast(parts), "part").select(
        "part", (F.col("start") + F.col("before")).alias("first"), "docs", "sizes", "ids")
    coded = placed.mapInArrow(lambda batches: _coded(batches, lengths),
                              "part int, first long, docs array<long>, sizes array<int>, bits binary, checkpoints array<long>")
    coded.sortWithinPartitions("part", "first").write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks")
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit integers)."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], np.uint8)
    kept = "first long, docs array<long>, sizes array<int>, bits binary, checkpoints array<long>"
    return spark.read.schema(kept).parquet(f"{path}/blocks").select("first", "docs", "sizes", "bits", "checkpoints").mapInArrow(
        lambda batches: _read(batches, lengths), "doc_id long, start long, ids binary")


def _tokenized(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_path)
    at, before = None, 0
    for part in slices(batches, max_bytes=TOKENIZED_BYTES):
        parts = part.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if parts[low] != at:
                at, before = parts[low], 0
            rows = part.slice(low, high - low)
            ids, sizes = encoder.ids(rows.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            sizes += 1
            times = np.bincount(ids)
            used = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([at], pa.int32()), pa.array([before]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int32())), pa.array([ids.tobytes()], pa.binary()),
                 pa.array([used], pa.list_(pa.int32())), pa.array([times[used]], pa.list_(pa.int32()))],
                ["part", "before", "docs", "sizes", "ids", "used", "times"])
            before += int(sizes.sum())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _encoder.cache_clear()  # this worker may have tokenized before
    total = np.zeros(0, np.int64)
    for batch in batches:
        used, times = (batch.column(name).flatten().to_numpy() for name in ("used", "times"))
        more = np.zeros(max(len(total), used.max(initial=-1) + 1), np.int64)
        more[: len(total)] = total
        np.add.at(more, used, times)
        total = more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _coded(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    codes = huffman.codes_of(lengths)
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            bits, checkpoints = huffman.encoded(np.frombuffer(row.column("ids")[0].as_buffer(), "<u4"), codes, lengths)
            yield pa.RecordBatch.from_arrays(
                [*(row.column(x) for x in ("part", "first", "docs", "sizes")), pa.array([bits], pa.binary()),
                 pa.array([checkpoints], pa.list_(pa.int64()))], ["part", "first", "docs", "sizes", "bits", "checkpoints"])


def _read(batches: Iterator[pa.RecordBatch], lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = huffman.decoding_table(lengths)
    for batch in batches:
        for i in range(batch.num_rows):
            sizes = batch.column("sizes")[i].values.to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            ids = huffman.decoded(batch.column("bits")[i].as_buffer(), batch.column("checkpoints")[i].values.to_numpy(),
                                  int(ends[-1]), table)
            cut = np.append(0, 4 * ends).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("docs")[i].values, pa.array(batch.column("first")[i].as_py() + ends - sizes),
                 pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cut), pa.py_buffer(ids.astype("<u4"))])],
                ["doc_id", "start", "ids"])
