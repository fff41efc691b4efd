"""Segmentations against a search of all ways to cut a text, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from propensa.llm.piece_lattice import SPACE, PieceModel, decoder, encode_pieces
from propensa.sources.tables import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL)


def every_score(model, text):
    """Scores of all segmentations of a short text, best first."""
    scores = [[0.0]]
    for end in range(1, len(text) + 1):
        scores.append([s + score for start, score in model.edges(text, end) for s in scores[start]])
    return sorted(scores[-1], reverse=True)


def test_n_best_equal_search_of_all(model):
    rng = random.Random(7)
    for _ in range(60):
        text = "".join(rng.choice("the  inga é😀s") for _ in range(rng.randint(1, 11)))
        whole = SPACE + text.replace(" ", SPACE)
        want = every_score(model, whole)[:4]
        assert model.encode_all([text], 4)[0][2] == pytest.approx(want)
        assert [s for s, _ in model.n_best(whole, 4)] == pytest.approx(want)


def every_way(model, text):
    """Scores of all segmentations of a short text by their ids."""
    ways = [{(): 0.0}]
    for end in range(1, len(text) + 1):
        ways.append({(*ids, *model.ids(text[start:end])): s + score for start, score in model.edges(text, end)
                     for ids, s in ways[start].items()})
    return ways[-1]


def test_ids_of_n_best_equal_search_of_all(spark, model):
    rng = random.Random(11)
    texts = ["".join(rng.choice("the  inga é😀s") for _ in range(rng.randint(1, 11))) for _ in range(60)] + ["in in in", "the the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_pieces(docs, MODEL).collect():
        every = every_way(model, SPACE + texts[row.doc_id].replace(" ", SPACE))
        got = [tuple(np.frombuffer(ids, "<u4").tolist()) for ids in row.best_ids]
        assert len(set(got)) == len(got) == min(4, len(every))
        assert row.scores == pytest.approx([every[ids] for ids in got])
        assert row.scores == pytest.approx(sorted(every.values(), reverse=True)[:4])


def test_units_side_by_side_equal_single_ones(model):
    rng = random.Random(8)
    units = {SPACE * rng.randint(0, 3) + "".join(rng.choice("theingasqu-1é中") for _ in range(rng.randint(1, 60))) for _ in range(3000)}
    assert dict(model.segment_all(list(units))) == {u: model.segment(u) for u in units}


def test_round_trip(spark):
    rows = [(1, None), (2, ""), (3, " "), (4, "  a  b\n\tc é😀 中文 "), (5, f"{SPACE} own {SPACE}{SPACE}"), (None, "x\x00y"), (5, "again"), (6, "q" * 9000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    encoded = encode_pieces(docs, MODEL, decoded=True)
    got = encoded.collect()
    every = encoded.select("doc_id", F.explode("best_ids").alias("ids"))
    best = every.select("doc_id", decoder(MODEL)(F.col("ids")).alias("text")).distinct().collect()
    assert {(r.doc_id or 0, r.text) for r in best} == {(i or 0, t or "") for i, t in rows}
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t or "") for i, t in rows)
    assert all(len(r.ids) % 4 == 0 and r.scores == sorted(r.scores, reverse=True) for r in got)
    assert np.frombuffer([r for r in got if r.doc_id == 2][0].ids, "<u4").tolist() == []


def test_ids_equal_the_models_own_encoder(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").filter("text IS NOT NULL").select("doc_id", "text")
    odd = ["  two  spaces ", "a\n\n b\tc", "x=1234.5e-6;", "q" * 300, "中文 é😀 é", "<s> </s> <0x0A>", "\x00", " " * 70, "don't(\"stop\")"]
    texts = [r.text for r in docs.collect()] + odd
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoder = SentencePieceProcessor(model_file=MODEL)
    for row in encode_pieces(rows, MODEL).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == encoder.encode(texts[row.doc_id]), row.doc_id


def test_forgetting_units_changes_nothing(model, monkeypatch):
    texts = ["".join(random.Random(i).choice("the inga.-1é\n") for _ in range(80)) for i in range(40)]
    want = [model.encode_all([t])[0] for t in texts]
    monkeypatch.setattr("propensa.llm.piece_lattice.REMEMBERED", 30)
    assert [model.encode_all([t])[0] for t in texts] == want == model.encode_all(texts)
