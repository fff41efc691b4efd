"""Evaluation jobs over stored scoring runs (``model_scores``).

Groups are (model, data set) pairs; every stored row counts, rows written twice
by a retried task included, as a report over the stored table should.  The
score of a row is P(yes), the second slot of its probability array; rows whose
array is NULL have no score but still have a label and a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import evaluation as E
from propensa.operators import frames
from propensa.plans.common import MODEL_FEATURES, contacts, current_contacts
from propensa.sources.csv_io import csv_export, csv_schema
from propensa.sources.tables import read_table
from propensa.sources.workspace import fresh_path

GROUP = ["model", "dataset"]


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def _p_yes() -> F.Column:
    return F.try_element_at(F.col("probability"), F.lit(2))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each model on each data set."""
    return E.confusion_counts(_scores(spark, tables_dir), GROUP)


CONFUSION_COUNTS_SQL = """
SELECT model, dataset,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM model_scores GROUP BY model, dataset
"""


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 with 'yes' (1.0) positive; NULL on a zero denominator."""
    return E.classification_metrics(_scores(spark, tables_dir), GROUP)


CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT model, dataset,
             CASE WHEN tp + tn + fp + fn > 0 THEN CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) END AS accuracy,
             CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall
      FROM c)
SELECT model, dataset, accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four cells (actual x predicted) per model and data set, zero cells included."""
    return E.confusion_matrix(_scores(spark, tables_dir), GROUP)


CONFUSION_MATRIX_SQL = """
SELECT g.model, g.dataset, a.actual, p.predicted,
       (SELECT count(*) FROM model_scores s
        WHERE s.model = g.model AND s.dataset = g.dataset AND s.label = a.actual AND s.prediction = p.predicted) AS n
FROM (SELECT DISTINCT model, dataset FROM model_scores) g,
     (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) a(actual),
     (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) p(predicted)
"""


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per model and data set."""
    return E.accuracy(_scores(spark, tables_dir), GROUP)


ACCURACY_BY_MODEL_SQL = """
SELECT model, dataset, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM model_scores GROUP BY model, dataset
"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per model and data set: +Infinity plus one point per distinct score."""
    return E.roc_curve(_scores(spark, tables_dir), GROUP, _p_yes(), F.col("label"))


_SCORE_COUNTS_SQL = """
SELECT model, dataset, probability[2] AS score,
       count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n
FROM model_scores WHERE probability[2] IS NOT NULL
GROUP BY model, dataset, probability[2]
"""

ROC_CURVE_SQL = f"""
WITH c AS ({_SCORE_COUNTS_SQL}),
t AS (SELECT model, dataset, sum(p) AS P, sum(n) AS N FROM c GROUP BY model, dataset),
cum AS (SELECT model, dataset, score,
               sum(p) OVER (PARTITION BY model, dataset ORDER BY score DESC) AS cp,
               sum(n) OVER (PARTITION BY model, dataset ORDER BY score DESC) AS cn
        FROM c)
SELECT t.model, t.dataset, 'Infinity'::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr
FROM t
UNION ALL
SELECT cum.model, cum.dataset, score AS threshold,
       CASE WHEN N > 0 THEN cn / N END AS fpr, CASE WHEN P > 0 THEN cp / P END AS tpr
FROM cum JOIN t USING (model, dataset)
"""


def roc_curve_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under each ROC curve, from its points."""
    curve = roc_curve(spark, tables_dir)
    return E.curve_area(curve, GROUP, "fpr", "tpr")


ROC_CURVE_AREA_SQL = f"""
WITH pts AS ({ROC_CURVE_SQL}),
ok AS (SELECT model, dataset, bool_and(fpr IS NOT NULL AND tpr IS NOT NULL) AS ok FROM pts GROUP BY model, dataset),
seg AS (SELECT model, dataset, fpr, tpr,
               lag(fpr) OVER (PARTITION BY model, dataset ORDER BY fpr, tpr) AS pf,
               lag(tpr) OVER (PARTITION BY model, dataset ORDER BY fpr, tpr) AS pt
        FROM pts WHERE fpr IS NOT NULL AND tpr IS NOT NULL)
SELECT ok.model, ok.dataset,
       CASE WHEN ok.ok THEN coalesce((SELECT sum((fpr - pf) * (tpr + pt) / 2) FROM seg
                                      WHERE seg.model = ok.model AND seg.dataset = ok.dataset), 0.0) END AS area
FROM ok
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC per model and data set, ties counting one half."""
    return E.roc_auc(_scores(spark, tables_dir), GROUP, _p_yes(), F.col("label"))


ROC_AUC_SQL = f"""
WITH c AS ({_SCORE_COUNTS_SQL}),
cum AS (SELECT *, sum(p) OVER (PARTITION BY model, dataset ORDER BY score DESC) AS cp FROM c)
SELECT model, dataset,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(n * (cp - p / 2.0)) / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) END AS auc
FROM cum GROUP BY model, dataset
"""


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC over at most 1,000 equal-frequency score bins per model and data set."""
    return E.roc_auc_binned(_scores(spark, tables_dir), GROUP, _p_yes(), F.col("label"), num_bins=1000)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per model, data set, label and score decile."""
    return E.score_histogram(_scores(spark, tables_dir), GROUP, _p_yes(), F.col("label"), bins=10)


SCORE_HISTOGRAM_SQL = """
SELECT model, dataset, label, least(10, 1 + CAST(floor(10 * probability[2]) AS INTEGER)) AS bin, count(*) AS n
FROM model_scores WHERE probability[2] IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def compare_models(spark: SparkSession, tables_dir: str, dataset: str = "test") -> DataFrame:
    """Accuracy and exact AUC of each model on one data set, side by side."""
    scores = _scores(spark, tables_dir).filter(F.col("dataset") == dataset)
    acc = E.accuracy(scores, GROUP)
    auc = E.roc_auc(scores, GROUP, _p_yes(), F.col("label"))
    return E.compare_models(acc, auc, GROUP).select("dataset", "model", "accuracy", "auc")


COMPARE_MODELS_SQL = f"""
WITH a AS ({ACCURACY_BY_MODEL_SQL}), u AS ({ROC_AUC_SQL})
SELECT a.dataset, a.model, a.accuracy, u.auc
FROM a LEFT JOIN u USING (model, dataset) WHERE a.dataset = 'test'
"""


def best_model(spark: SparkSession, tables_dir: str, dataset: str = "test", metric: str = "accuracy") -> DataFrame:
    """The model to deliver: best ``metric`` on the data set, ties to the first name."""
    return E.best_row(compare_models(spark, tables_dir, dataset), metric, "model")


BEST_MODEL_SQL = f"""
SELECT * FROM ({COMPARE_MODELS_SQL}) ORDER BY accuracy DESC NULLS LAST, model ASC LIMIT 1
"""


def decode_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """score_id, the stored prediction and the yes/no answer it stands for."""
    df = _scores(spark, tables_dir).select("score_id", "prediction")
    return frames.decode_prediction(df, "prediction", "yes", "no", out="answer")


DECODE_PREDICTION_SQL = """
SELECT score_id, prediction, CASE WHEN prediction = 1.0 THEN 'yes' ELSE 'no' END AS answer FROM model_scores
"""


def class_score(spark: SparkSession, tables_dir: str, cls: int = 1) -> DataFrame:
    """score_id, model, the class's probability and a 0/1 indicator of that class."""
    df = _scores(spark, tables_dir)
    score, is_class = E.class_score(F.col("probability"), F.col("label"), cls)
    return df.select("score_id", "model", score.alias("score"), is_class.alias("is_class"))


CLASS_SCORE_SQL = """
SELECT score_id, model, probability[2] AS score, CAST(CASE WHEN label = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_class
FROM model_scores
"""


def misclassified_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers that a stored model missed, to look at what they have in common."""
    missed = frames.filter_expr(_scores(spark, tables_dir), "label = 1 AND prediction <> label")
    return missed.select("score_id", "model", "dataset", "contact_id", _p_yes().alias("p_yes"))


MISCLASSIFIED_SCORES_SQL = """
SELECT score_id, model, dataset, contact_id, probability[2] AS p_yes
FROM model_scores WHERE label = 1 AND prediction <> label
"""


def exported_campaigns_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and inferred types of the campaigns once they are exported as CSV, to check a hand-over."""
    path = fresh_path(spark, "exports", "campaigns")
    csv_export(read_table(spark, tables_dir, "campaigns"), path)
    return csv_schema(spark, path)


def calibration_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean P(yes) against the observed subscription rate per model and data set, in ten score bins."""
    return E.calibration(_scores(spark, tables_dir), GROUP, _p_yes(), F.col("label"), bins=10)


CALIBRATION_BY_MODEL_SQL = """
WITH s AS (SELECT model, dataset, label, probability[2] AS score,
                  least(10, 1 + CAST(floor(10 * probability[2]) AS INTEGER)) AS bin FROM model_scores),
g AS (SELECT DISTINCT model, dataset FROM model_scores)
SELECT g.model, g.dataset, CAST(b.bin AS INTEGER) AS bin, count(s.score) AS n, avg(s.score) AS mean_score,
       avg(CASE WHEN s.label = 1 THEN 1.0 WHEN s.label IS NOT NULL THEN 0.0 END)::DOUBLE AS observed_rate
FROM g CROSS JOIN range(1, 11) b(bin)
LEFT JOIN s ON s.model = g.model AND s.dataset = g.dataset AND s.bin = b.bin AND s.score IS NOT NULL
GROUP BY 1, 2, 3
"""


def misclassified_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wrong prediction with the contact's current attributes, to see whom each model misjudges."""
    wrong = frames.filter_expr(_scores(spark, tables_dir), "label <> prediction").select(
        "score_id", "model", "dataset", "contact_id",
        F.when(F.col("prediction") == 1, "false positive").otherwise("false negative").alias("error"), _p_yes().alias("score"))
    current = current_contacts(contacts(spark, tables_dir).select("contact_id", "loaded_at", *MODEL_FEATURES))
    return wrong.join(current, "contact_id", "left").select(*wrong.columns, *MODEL_FEATURES)


MISCLASSIFIED_CONTACTS_SQL = f"""
WITH cur AS (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1)
SELECT s.score_id, s.model, s.dataset, s.contact_id,
       CASE WHEN s.prediction = 1 THEN 'false positive' ELSE 'false negative' END AS error, s.probability[2] AS score,
       {", ".join("cur." + c for c in MODEL_FEATURES)}
FROM model_scores s LEFT JOIN cur USING (contact_id) WHERE s.label <> s.prediction
"""
