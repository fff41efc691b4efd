"""The pipeline over a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_decide(spark, tmp_path):
    rng = random.Random(9)
    say = lambda n: " ".join("".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."
    good = [say(60) for _ in range(300)]
    bad = [say(60).replace(" ", "$$$ ") for _ in range(80)]
    texts = good + bad + [good[0], good[0], good[1] + " end", good[2] + " password=made1up2for3tests"]
    rows = [(i, t, "en", "big" if i % 5 else "small", len(t)) for i, t in enumerate(texts)] + [(None, None, None, None, None)] * 2
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 300), 0) for i in range(380)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} - {None} for name, rows in kept.items()}
    assert not ids["quality"] & set(range(300, 380)) and len(ids["quality"]) >= 300
    assert ids["near copies"] == ids["quality"] - {380, 381, 382, 383}
    assert not any("made1up2for3tests" in (r.text or "") for r in kept["secrets"])
    assert ids["mixing"] == ids["secrets"] == ids["near copies"]
    assert len(kept["mixing"]) > len(kept["secrets"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["mixing"])
