"""Token files: exact round trips, codes against the plain Huffman cost, ids against the tokenizer."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from propensa.llm import huffman
from propensa.llm.token_files import WordEncoder, read_token_files, write_token_files


def plain_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


@pytest.mark.parametrize("n", [1, 2, 3, 300, 5000])
def test_codes_are_best_and_round_trip(n):
    rng = np.random.default_rng(n)
    counts = (rng.pareto(1, n) * 10).astype(np.int64) + rng.integers(0, 2, n)
    counts[0] += 1
    lengths = huffman.code_lengths(counts)
    if (counts > 0).sum() > 1:
        assert (counts * lengths).sum() == plain_cost(counts)
        assert sum(2.0 ** -int(x) for x in lengths if x) == 1
    ids = rng.choice(np.flatnonzero(counts), 3000)
    for part in (ids, ids[:1], ids[:256], ids[:257]):
        bits, marks = huffman.encoded(part, huffman.codes_of(lengths), lengths)
        assert (huffman.decoded(bits, marks, len(part), huffman.decoding_table(lengths)) == part).all()


def test_lengths_keep_the_limit():
    lengths = huffman.code_lengths(np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55]), limit=5)
    assert lengths.max() == 5 and sum(2.0 ** -int(x) for x in lengths) == 1


def test_files_hold_the_tokenizers_ids_in_document_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    parts = ["The", "don't", " ", "  ", "\n", "\t", "\xa0", "́", "É", "Σ", "ΑΣ", "123", "x1", "***", "中文", "😀", "\x85", " ", "<|endoftext|>"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for i in range(150)] + [(None, "a"), (7, None), (7, "b b")]
    docs = spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id long, text string, part int, first int").repartition(3)
    got = read_token_files(spark, write_token_files(docs, path, 2)).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for r, (doc_id, text) in zip(got, ordered, strict=True):
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, want)
        start += len(want)


def test_many_new_words_go_to_the_tokenizer_a_few_at_a_time():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, sizes = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(sum(len(x.split()) for x in texts))
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    rng = random.Random(5)
    # made-up words; the last letters change their number of pieces when they are lower-cased
    words = ["".join(rng.choices("abcdefgh", k=9)) + rng.choice(["", "", ".", "'s", "7", "\x01", "İ" * (i > 4000)]) for i in range(5000)]
    ids, counts = encoder.ids(pa.array([" ".join(words[:2500]), "", " ".join(words[2500:])]))
    want = [tokenizer.encode(" ".join(x), add_special_tokens=False).ids for x in (words[:2500], [], words[2500:])]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(x) for x in want]
    assert max(sizes) <= 1000


def test_a_known_word_is_not_new_with_punctuation_after_it():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made-up words, among them special tokens, apostrophes, and marks that join with letters or punctuation
    words = ["Qwob", "quéö", "x's", "O'Neil", "<|endoftext|>", "a<|endoftext|>b", "e\u0301", "ΑΣ", "7", "=\u0338", "İ"]
    ends = ["", ",", "!!", ".b", "'s,", "...c", "'", ".'re", "=\u0338", "-7", "|>", "_x", "\\", "]"]
    texts = [w + a + b for w in words for a in ends for b in ends]
    ids, counts = encoder.ids(pa.array(texts))
    want = [encoder.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(x) for x in want]

    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.ids(pa.array(["Qwob, ! wobq."]))
    learned = []
    encoder._learn = learned.extend
    encoder.ids(pa.array(["wobq, Qwob! Qwob."]))
    assert learned == []


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert read_token_files(spark, write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, 2)).count() == 0
