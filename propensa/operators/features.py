"""Feature encoding with stock Spark ML stages.

The chain turns raw records into one min-max scaled feature vector:

1. normalise each categorical value (trim, lower-case, NULL -> ``unknown``);
2. ``StringIndexer`` (one multi-column stage): levels by descending frequency,
   ties alphabetical; a level never seen in fitting gets index k;
3. clamp index k to k - 1, the least frequent level, so that
4. ``OneHotEncoder(dropLast=True)`` gives k - 1 indicator slots per feature and
   both the least frequent and any unseen level activate no slot;
5. ``VectorAssembler``: indicator blocks, then the numeric columns;
6. ``MinMaxScaler`` over every slot (a constant slot scales to 0.5).

Everything is fitted on the rows given to ``fit_feature_chain`` and applied
unchanged elsewhere.  The fitted chain is a ``PipelineModel`` of stock stages,
so it saves, loads and scores inside the JVM with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RAW = "features_raw"
SCALED = "features"


def _lvl(c: str) -> str:
    return f"{c}__lvl"


def _idx(c: str) -> str:
    return f"{c}__idx"


def _cat(c: str) -> str:
    return f"{c}__cat"


def _vec(c: str) -> str:
    return f"{c}__vec"


def normaliser(categorical: list[str], missing: str = "unknown") -> SQLTransformer:
    cols = ", ".join(f"coalesce(lower(trim(`{c}`)), '{missing}') AS `{_lvl(c)}`" for c in categorical)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


@dataclass
class FeatureChain:
    """A fitted encoding chain with the names of its slots."""

    model: PipelineModel
    categorical: list[str]
    numeric: list[str]

    @property
    def levels(self) -> dict[str, list[str]]:
        """Learned levels of each categorical feature, in index order."""
        indexers = [s for s in self.model.stages if isinstance(s, StringIndexerModel)]
        return dict(zip(self.categorical, [list(labels) for s in indexers for labels in s.labelsArray]))

    @property
    def slot_names(self) -> list[str]:
        """``feature=level`` for each indicator slot, then the numeric column names."""
        names = []
        for c in self.categorical:
            names += [f"{c}={lvl}" for lvl in self.levels[c][:-1]]
        return names + list(self.numeric)

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds ``features_raw`` and ``features`` (scaled); helper columns are dropped,
        the per-feature indexes ``<feature>__idx`` are kept."""
        out = self.model.transform(df)
        helpers = [h(c) for c in self.categorical for h in (_lvl, _cat, _vec)]
        return out.drop(*helpers)


def fit_levels(rows: DataFrame, categorical: list[str], weight: str | None = None) -> FeatureChain:
    """Only the chain's first part, from values to the indexes ``<feature>__idx``, fitted in one scan.

    With a ``weight`` column, a row counts that many times for a level's frequency.
    """
    norm = normaliser(categorical)
    if weight:
        labels = {c: [] for c in categorical}
        for row in level_index(rows, categorical, weight=weight).orderBy("feature", "idx").collect():  # a row a level
            labels[row["feature"]].append(row["value"])
        indexers = [StringIndexerModel.from_labels(labels[c], _lvl(c), _idx(c), handleInvalid="keep") for c in categorical]
    else:
        indexers = [StringIndexer(
            inputCols=[_lvl(c) for c in categorical],
            outputCols=[_idx(c) for c in categorical],
            stringOrderType="frequencyDesc",
            handleInvalid="keep",
        ).fit(norm.transform(rows))]
    return FeatureChain(model=PipelineModel(stages=[norm, *indexers]), categorical=list(categorical), numeric=[])


def fit_feature_chain(rows: DataFrame, categorical: list[str], numeric: list[str], scaled: bool = True,
                      weight: str | None = None) -> FeatureChain:
    """Fit the encoding chain on ``rows``, without its last stage unless ``scaled``.

    Two small scans fit the indexer and the scaler; the
    caller should persist ``rows`` when it is expensive to recompute.
    """
    stages = []
    staged = rows
    if categorical:
        levels = fit_levels(rows, categorical, weight)
        ks = [len(x) for x in levels.levels.values()]
        clamp = SQLTransformer(
            statement="SELECT *, "
            + ", ".join(f"CAST(least(`{_idx(c)}`, {k - 1}) AS DOUBLE) AS `{_cat(c)}`" for c, k in zip(categorical, ks))
            + " FROM __THIS__"
        )
        # the encoder only learns how many levels there are, so the largest indexes are enough for it
        largest = rows.sparkSession.range(1).select(*[F.lit(float(k - 1)).alias(_cat(c)) for c, k in zip(categorical, ks)])
        encoder = OneHotEncoder(
            inputCols=[_cat(c) for c in categorical],
            outputCols=[_vec(c) for c in categorical],
            dropLast=True,
        ).fit(largest)
        staged = encoder.transform(clamp.transform(levels.model.transform(rows)))
        stages += [*levels.model.stages, clamp, encoder]
    assembler = VectorAssembler(
        inputCols=[_vec(c) for c in categorical] + list(numeric), outputCol=RAW, handleInvalid="keep"
    )
    stages.append(assembler)
    if scaled:
        stages.append(MinMaxScaler(inputCol=RAW, outputCol=SCALED).fit(assembler.transform(staged)))
    return FeatureChain(model=PipelineModel(stages=stages), categorical=list(categorical), numeric=list(numeric))


def fit_encoded(rows: DataFrame, categorical: list[str], numeric: list[str], keep: list[str],
                weight: str | None = None) -> tuple[FeatureChain, DataFrame]:
    """The chain fitted on ``rows``, and their ``keep`` columns with ``features``, persisted for the caller to release.

    Encoding costs more than anything else here, so each row is encoded once,
    for the scaler's fit and for the models.
    """
    chain = fit_feature_chain(rows, categorical, numeric, scaled=False, weight=weight)
    raw = chain.transform(rows).select(*keep, RAW).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = MinMaxScaler(inputCol=RAW, outputCol=SCALED).fit(raw)
        chain.model = PipelineModel(stages=[*chain.model.stages, scaler])
        encoded = scaler.transform(raw).select(*keep, SCALED).persist(StorageLevel.MEMORY_AND_DISK)
        encoded.count()
    finally:
        raw.unpersist()
    return chain, encoded


def label_index(df: DataFrame, col: str, positive: str | None = None, negative: str | None = None,
                out: str = "label") -> DataFrame:
    """Outcome text to a double label.

    With ``positive`` (and ``negative``) named, a ``StringIndexerModel`` built
    from those two labels maps negative to 0.0 and positive to 1.0 whatever
    their frequencies; without them a ``StringIndexer`` is fitted, most
    frequent class first.
    """
    if positive is not None:
        if negative is None:
            raise ValueError("name the negative class together with the positive class")
        model = StringIndexerModel.from_labels([negative, positive], inputCol=col, outputCol=out)
    else:
        model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df)
    return model.transform(df)


def level_index(rows: DataFrame, categorical: list[str], missing: str = "unknown", weight: str | None = None) -> DataFrame:
    """feature, value, n, idx: each feature's levels by descending count (or sum of ``weight``), ties by value.

    The same order ``StringIndexer`` uses, computed as a grouped count plus a
    ranking window over the (small) table of levels.
    """
    long = rows.select(F.lit(1).alias("weight") if weight is None else F.col(weight).alias("weight"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.coalesce(F.lower(F.trim(F.col(c))), F.lit(missing)).alias("value"))
        for c in categorical
    ])))
    counts = long.groupBy("feature", "value").agg(F.sum("weight").alias("n"))
    w = Window.partitionBy("feature").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def slots_long(df: DataFrame, vector_col: str, names: list[str], key: list[str], keep_zeros: bool) -> DataFrame:
    """One row per key and slot: key columns, slot, name, value (zeros optional)."""
    name_arr = F.array(*[F.lit(n) for n in names])
    out = df.select(*key, F.posexplode(vector_to_array(F.col(vector_col))).alias("slot", "value"))
    if not keep_zeros:
        out = out.filter(F.col("value") != 0.0)
    return out.select(
        *key, F.col("slot").cast("int").alias("slot"), F.element_at(name_arr, F.col("slot") + 1).alias("name"), "value"
    )
