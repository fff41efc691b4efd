"""Feature-encoding jobs over the model rows of the call records.

Model rows are the current version of each contact whose outcome is known and
whose age and balance are present.  Levels, slots and ranges are learned with
the stock Spark ML chain of ``propensa.operators.features``; results are shown
in long form (one row per record and slot or feature) so they can be checked
and joined like any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.columns import category
from propensa.operators import features as FT
from propensa.plans.common import (
    MODEL_CATEGORICAL,
    MODEL_NUMERIC,
    model_rows_table,
    outcome_col,
)
from propensa.sources.tables import read_table

# Model rows with contacted_at before this instant are the fitting rows of fit_apply_features.
FIT_BEFORE = "2010-01-01 00:00:00"


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_rows_table(spark, tables_dir)


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feature, value, n, idx: levels by descending frequency over model rows, ties by value."""
    return FT.level_index(_model_rows(spark, tables_dir), MODEL_CATEGORICAL).select("feature", "value", "n", "idx")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """target, n, label: 'yes' is 1.0 and 'no' 0.0 whatever their frequencies."""
    rows = _model_rows(spark, tables_dir)
    return rows.groupBy(outcome_col().alias("target")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "label", F.when(F.col("target") == "yes", F.lit(1.0)).otherwise(F.lit(0.0))
    )


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model row and feature: k - 1 slots and the active slot (NULL for the last level)."""
    rows = _model_rows(spark, tables_dir)
    chain = FT.fit_levels(rows, MODEL_CATEGORICAL)
    ks = {c: len(v) for c, v in chain.levels.items()}
    out = chain.transform(rows)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(ks[c] - 1).alias("n_slots"),
            F.when(F.col(f"{c}__idx") < ks[c] - 1, F.col(f"{c}__idx").cast("int")).alias("active_slot"),
        )
        for c in MODEL_CATEGORICAL
    ]
    return out.select("contact_id", F.inline(F.array(*structs)))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero slots of each model row's unscaled feature vector: contact_id, slot, name, value."""
    rows = _model_rows(spark, tables_dir)
    chain = FT.fit_feature_chain(rows, MODEL_CATEGORICAL, MODEL_NUMERIC, scaled=False)
    return FT.slots_long(chain.transform(rows), FT.RAW, chain.slot_names, ["contact_id"], keep_zeros=False)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot of each model row's feature vector scaled to [0, 1] over all model rows."""
    rows = _model_rows(spark, tables_dir)
    chain = FT.fit_feature_chain(rows, MODEL_CATEGORICAL, MODEL_NUMERIC)
    return FT.slots_long(chain.transform(rows), FT.SCALED, chain.slot_names, ["contact_id"], keep_zeros=True)


def fit_apply_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain fitted on model rows contacted before 2010 and applied unchanged to all model rows."""
    rows = _model_rows(spark, tables_dir)
    fit_rows = rows.filter(F.col("contacted_at") < F.lit(FIT_BEFORE).cast("timestamp_ntz"))
    chain = FT.fit_feature_chain(fit_rows, MODEL_CATEGORICAL, MODEL_NUMERIC)
    applied = chain.transform(rows).select(
        "contact_id",
        (F.col("contacted_at") < F.lit(FIT_BEFORE).cast("timestamp_ntz")).alias("fitted_on"),
        "label",
        FT.SCALED,
    )
    return FT.slots_long(applied, FT.SCALED, chain.slot_names, ["contact_id", "fitted_on", "label"], keep_zeros=True)


def encode_unseen_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prospects encoded with levels learned from contacts; an unseen level gets index k."""
    rows = _model_rows(spark, tables_dir)
    chain = FT.fit_levels(rows, MODEL_CATEGORICAL)
    ks = {c: len(v) for c, v in chain.levels.items()}
    prospects = read_table(spark, tables_dir, "prospects")
    indexed = chain.transform(prospects)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            category(c).alias("value"),
            F.col(f"{c}__idx").cast("int").alias("idx"),
            F.lit(ks[c]).alias("n_slots"),
            F.when(F.col(f"{c}__idx") < ks[c], F.col(f"{c}__idx").cast("int")).alias("active_slot"),
        )
        for c in MODEL_CATEGORICAL
    ]
    return indexed.select("prospect_id", F.inline(F.array(*structs)))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results.

_OUT = "lower(trim(y))"

_MODEL_ROWS_SQL = f"""
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contacts) WHERE rn = 1),
mr AS (SELECT * FROM cur WHERE {_OUT} IN ('yes', 'no') AND age IS NOT NULL AND balance IS NOT NULL)"""


def _long_sql(src: str, key: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {key}, '{c}' AS feature, {i} AS pos, coalesce(lower(trim({c})), 'unknown') AS value FROM {src}"
        for i, c in enumerate(MODEL_CATEGORICAL)
    )


def _levels_sql(fit: str) -> str:
    return f"""
fl AS ({_long_sql(fit, 'contact_id')}),
lv AS (SELECT feature, pos, value, count(*) AS n,
              row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS idx
       FROM fl GROUP BY feature, pos, value),
kk AS (SELECT feature, pos, count(*) AS k FROM lv GROUP BY feature, pos),
off AS (SELECT feature, pos, k,
               coalesce(sum(k - 1) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
        FROM kk),
tot AS (SELECT sum(k - 1) AS t FROM kk)"""


STRING_INDEX_SQL = f"""
WITH {_MODEL_ROWS_SQL}, {_levels_sql('mr')}
SELECT feature, value, n, CAST(idx AS INTEGER) AS idx FROM lv
"""

LABEL_INDEX_SQL = f"""
WITH {_MODEL_ROWS_SQL}
SELECT {_OUT} AS target, count(*) AS n, CASE WHEN {_OUT} = 'yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM mr GROUP BY 1
"""

ONE_HOT_SQL = f"""
WITH {_MODEL_ROWS_SQL}, {_levels_sql('mr')}
SELECT fl.contact_id, fl.feature, CAST(kk.k - 1 AS INTEGER) AS n_slots,
       CAST(CASE WHEN lv.idx < kk.k - 1 THEN lv.idx END AS INTEGER) AS active_slot
FROM fl JOIN lv USING (feature, value) JOIN kk USING (feature)
"""


def _dense_sql(fit: str, apply: str, scaled: bool) -> str:
    """Dense per-row, per-slot values (raw or scaled) of ``apply`` rows with state fitted on ``fit`` rows."""
    numeric = " UNION ALL ".join(
        f"SELECT contact_id, CAST(tot.t + {i} AS INTEGER) AS slot, '{c}' AS name, CAST({c} AS DOUBLE) AS x "
        f"FROM {{src}}, tot"
        for i, c in enumerate(MODEL_NUMERIC)
    )
    body = f"""
al AS ({_long_sql(apply, 'contact_id')}),
grid AS (SELECT lv.feature, lv.value, CAST(off.off + lv.idx AS INTEGER) AS slot, lv.feature || '=' || lv.value AS name
         FROM lv JOIN off USING (feature) WHERE lv.idx < off.k - 1),
ind AS (SELECT a.contact_id, g.slot, g.name,
               CASE WHEN a.value = g.value THEN 1.0 ELSE 0.0 END::DOUBLE AS x
        FROM al a JOIN grid g ON a.feature = g.feature),
dense AS (SELECT * FROM ind UNION ALL {numeric.format(src=apply)})"""
    if not scaled:
        return body
    fit_body = f"""
fitl AS ({_long_sql(fit, 'contact_id')}),
find AS (SELECT a.contact_id, g.slot, CASE WHEN a.value = g.value THEN 1.0 ELSE 0.0 END::DOUBLE AS x
         FROM fitl a JOIN grid g ON a.feature = g.feature),
fdense AS (SELECT contact_id, slot, x FROM find UNION ALL
           SELECT contact_id, slot, x FROM ({numeric.format(src=fit)})),
rng AS (SELECT slot, min(x) AS mn, max(x) AS mx FROM fdense GROUP BY slot),
scaled AS (SELECT d.contact_id, d.slot, d.name,
                  CASE WHEN r.mx = r.mn THEN 0.5 ELSE (d.x - r.mn) / (r.mx - r.mn) END AS value
           FROM dense d JOIN rng r USING (slot))"""
    return body + "," + fit_body


ASSEMBLE_FEATURES_SQL = f"""
WITH {_MODEL_ROWS_SQL}, {_levels_sql('mr')}, {_dense_sql('mr', 'mr', scaled=False)}
SELECT contact_id, slot, name, x AS value FROM dense WHERE x <> 0
"""

MINMAX_SCALE_SQL = f"""
WITH {_MODEL_ROWS_SQL}, {_levels_sql('mr')}, {_dense_sql('mr', 'mr', scaled=True)}
SELECT contact_id, slot, name, value FROM scaled
"""

FIT_APPLY_FEATURES_SQL = f"""
WITH {_MODEL_ROWS_SQL},
fr AS (SELECT * FROM mr WHERE contacted_at < TIMESTAMP '{FIT_BEFORE}'),
{_levels_sql('fr')}, {_dense_sql('fr', 'mr', scaled=True)}
SELECT s.contact_id, mr.contacted_at < TIMESTAMP '{FIT_BEFORE}' AS fitted_on,
       CASE WHEN {_OUT} = 'yes' THEN 1.0 ELSE 0.0 END::DOUBLE AS label, s.slot, s.name, s.value
FROM scaled s JOIN mr USING (contact_id)
"""

ENCODE_UNSEEN_LEVELS_SQL = f"""
WITH {_MODEL_ROWS_SQL}, {_levels_sql('mr')},
pl AS ({_long_sql('prospects', 'prospect_id')})
SELECT pl.prospect_id, pl.feature, pl.value, CAST(coalesce(lv.idx, kk.k) AS INTEGER) AS idx,
       CAST(kk.k AS INTEGER) AS n_slots, CAST(lv.idx AS INTEGER) AS active_slot
FROM pl JOIN kk USING (feature) LEFT JOIN lv USING (feature, value)
"""
