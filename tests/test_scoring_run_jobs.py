"""Evaluation jobs over stored scoring runs against DuckDB, plus curve properties."""

from __future__ import annotations

import pytest

from propensa.plans import scoring_runs as S
from tests.oracle import assert_same

CASES = [
    ("confusion_counts", S.confusion_counts, S.CONFUSION_COUNTS_SQL),
    ("classification_metrics", S.classification_metrics, S.CLASSIFICATION_METRICS_SQL),
    ("confusion_matrix", S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    ("accuracy_by_model", S.accuracy_by_model, S.ACCURACY_BY_MODEL_SQL),
    ("roc_curve", S.roc_curve, S.ROC_CURVE_SQL),
    ("roc_curve_area", S.roc_curve_area, S.ROC_CURVE_AREA_SQL),
    ("roc_auc", S.roc_auc, S.ROC_AUC_SQL),
    ("score_histogram", S.score_histogram, S.SCORE_HISTOGRAM_SQL),
    ("compare_models", S.compare_models, S.COMPARE_MODELS_SQL),
    ("best_model", S.best_model, S.BEST_MODEL_SQL),
    ("decode_prediction", S.decode_prediction, S.DECODE_PREDICTION_SQL),
    ("class_score", S.class_score, S.CLASS_SCORE_SQL),
    ("misclassified_scores", S.misclassified_scores, S.MISCLASSIFIED_SCORES_SQL),
    ("misclassified_contacts", S.misclassified_contacts, S.MISCLASSIFIED_CONTACTS_SQL),
    ("calibration_by_model", S.calibration_by_model, S.CALIBRATION_BY_MODEL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_binned_auc_is_close_to_exact(spark, sf001):
    exact = {(r.model, r.dataset): r.auc for r in S.roc_auc(spark, sf001).collect()}
    binned = {(r.model, r.dataset): r.auc for r in S.roc_auc_binned(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert (v is None) == (binned[k] is None)
        if v is not None:
            assert abs(v - binned[k]) <= 0.002


def test_curve_area_equals_auc(spark, sf001):
    auc = {(r.model, r.dataset): r.auc for r in S.roc_auc(spark, sf001).collect()}
    area = {(r.model, r.dataset): r.area for r in S.roc_curve_area(spark, sf001).collect()}
    assert auc.keys() == area.keys()
    for k in auc:
        assert abs(auc[k] - area[k]) < 1e-9


def test_curve_is_monotone_and_ends_at_one(spark, sf001):
    rows = S.roc_curve(spark, sf001).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault((r.model, r.dataset), []).append(r)
    for pts in by_group.values():
        pts.sort(key=lambda r: -r.threshold)
        assert pts[0].fpr == 0.0 and pts[0].tpr == 0.0
        for a, b in zip(pts, pts[1:]):
            assert b.fpr >= a.fpr and b.tpr >= a.tpr
        assert abs(pts[-1].fpr - 1.0) < 1e-12 and abs(pts[-1].tpr - 1.0) < 1e-12
