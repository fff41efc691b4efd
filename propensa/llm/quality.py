"""Quality scores for texts: a kernel classifier over document statistics.

Random Fourier features turn the statistics into a space where a plain ridge
regression acts like one with a Gaussian kernel.  Its normal equations are sums
over rows, so every partition adds up its own and the Spark driver solves one
small system.  Isotonic regression on rows kept apart then turns the raw scores
into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.text_rows import SLICE_BYTES, slices, text_bytes
from propensa.llm.words import Words

# Labelled documents that a fit reads at most, chosen by a hash of their id.
FIT_ROWS = 40_000
FEATURES = 256
KERNEL_WIDTH = 6.0
RIDGE = 1e-3
GOOD = 0.7  # documents score well enough from here on
CALIBRATION_SHARE = 4  # one labelled row in so many only calibrates

_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|", b"#$%&*+<=>@\\^_`{}~/", b"'\"()[]-", b"\n",
          b" \t\r\x0b\x0c", bytes(range(128, 256))]


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text: length, kinds of characters, repetition.  Empty texts have zeros."""
    data, offsets = text_bytes(column)
    words = Words(data, offsets)
    n, size = np.diff(words.bounds), np.diff(offsets)
    per_text = lambda marks, at: np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[at])
    share = lambda part, whole: part / np.maximum(whole, 1)
    out = [np.log1p(n), np.log1p(size), np.log1p(share(per_text(words.end - words.start, words.bounds), n))]
    for kind in _KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        out.append(np.sqrt(share(per_text(table[data], offsets), size)))
    owner = words.owner()
    same = np.zeros(len(owner), bool)
    same[1:] = (words.code[1:] == words.code[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words.code, owner))
    new = np.ones(len(owner), bool)
    new[1:] = (words.code[order][1:] != words.code[order][:-1]) | (owner[1:] != owner[:-1])
    last = data[words.end - 1]
    odd = ((last < 48) | ((last > 57) & (last < 65)) | ((last > 90) & (last < 97)) | ((last > 122) & (last < 128))) & ~np.isin(
        last, list(b".,;:'\")-"))
    out += [share(per_text(x, words.bounds), n) for x in (same, new, odd)]
    return np.stack(out, axis=1).astype(np.float64)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``steps`` and ``shares`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def raw(self, values: np.ndarray) -> np.ndarray:
        return fourier((values - self.mean) / self.scale) @ self.weights

    def scores(self, column: pa.Array) -> np.ndarray:
        """From 0 to 1, higher for likelier good texts; nulls count as empty."""
        if column.null_count:
            column = column.fill_null("")
        found = [np.interp(self.raw(statistics(part.column(0))), self.steps, self.shares)
                 for part in slices([pa.RecordBatch.from_arrays([column], ["text"])])]
        return np.concatenate([np.zeros(0), *found])

    def column(self) -> Callable[[Column], Column]:
        """The scores as a function of a text column."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return quality


def fourier(values: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, and a constant one."""
    draw = np.random.default_rng(8)
    turn = draw.normal(size=(values.shape[1], FEATURES)) / KERNEL_WIDTH
    waves = np.cos(values @ turn + draw.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(values), 1))])


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``fit_rows`` labels are read, those with the smallest hashes.
    Without labels of both kinds every document scores 1, so none is rejected.
    """
    chosen = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", F.col("quality").cast("double").alias("label")).distinct()
    # at most fit_rows small rows, so they can go to every task
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    kept = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    rows = texts.select("text", "label", kept.alias("kept")).mapInArrow(
        _described, "values array<double>, label double, kept boolean").persist()
    try:
        fitted, calibrating = rows.filter("NOT kept"), rows.filter("kept")
        sums = fitted.select(*[F.avg(F.col("values")[i]).alias(f"m{i}") for i in range(len(_KINDS) + 6)],
                             *[F.stddev_pop(F.col("values")[i]).alias(f"s{i}") for i in range(len(_KINDS) + 6)],
                             F.min("label").alias("least"), F.max("label").alias("most")).first()
        width = len(_KINDS) + 6
        if sums["least"] is None or sums["least"] == sums["most"] or calibrating.isEmpty():
            return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.ones(1))
        mean, scale = np.array(sums[:width]), np.maximum(sums[width : 2 * width], 1e-6)
        gram, aim = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        # the rows are few, so are their partitions: one matrix from each
        parts = fitted.coalesce(8).mapInArrow(lambda batches: _normal_equations(batches, mean, scale), "gram binary, aim binary")
        for part in parts.toLocalIterator():
            gram += np.frombuffer(part["gram"]).reshape(gram.shape)
            aim += np.frombuffer(part["aim"])
        total = gram[-1, -1]
        weights = np.linalg.solve(gram + RIDGE * total / FEATURES * np.eye(len(aim)), aim)
        raw = QualityModel(mean, scale, weights, np.zeros(1), np.ones(1))
        scored = calibrating.mapInArrow(lambda batches: _raw(batches, raw), "features double, label double")
        curve = IsotonicRegression(featuresCol="features", labelCol="label").fit(scored)
        return QualityModel(mean, scale, weights, curve.boundaries.toArray(), curve.predictions.toArray())
    finally:
        rows.unpersist()


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, max_bytes=SLICE_BYTES):
        values = statistics(part.column("text"))
        cuts = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.ravel())), part.column("label"), part.column("kept")],
            ["values", "label", "kept"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _normal_equations(batches: Iterator[pa.RecordBatch], mean: np.ndarray, scale: np.ndarray) -> Iterator[pa.RecordBatch]:
    gram, aim = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
    for batch in batches:
        if batch.num_rows:
            waves = fourier((_matrix(batch.column("values")) - mean) / scale)
            gram += waves.T @ waves
            aim += waves.T @ batch.column("label").to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()]), pa.array([aim.tobytes()])], ["gram", "aim"])


def _raw(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column("values")))), batch.column("label")],
                                             ["features", "label"])
