"""Evaluation jobs against brute-force SQL over the scored records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from growthkit.operators import evaluate as ev
from growthkit.operators.ordered import exact_quantiles, running_totals
from growthkit.plans import evaluation, evaluation_sql

CASES = [
    (evaluation.binary_metrics, evaluation_sql.BINARY_METRICS_SQL),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (evaluation.compare_models, evaluation_sql.COMPARE_MODELS_SQL),
    (evaluation.select_best_model, evaluation_sql.SELECT_BEST_MODEL_SQL),
    (evaluation.overfit_gap, evaluation_sql.OVERFIT_GAP_SQL),
    (evaluation.metrics_long, evaluation_sql.METRICS_LONG_SQL),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation.best_f1_threshold, evaluation_sql.BEST_F1_THRESHOLD_SQL),
    (evaluation.screening_threshold, evaluation_sql.SCREENING_THRESHOLD_SQL),
    (evaluation.pick_explanation_example, evaluation_sql.PICK_EXPLANATION_EXAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(query(spark, data_dir), cols, rows, tol=1e-9)


def test_running_totals_across_buckets(spark):
    # Many buckets over few rows: offsets must still chain buckets in order.
    rows = [(g, float(v), 1) for g in ("a", "b") for v in range(200)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    out = running_totals(df, ["g"], ["v"], ["w"], buckets=16, next_cols=["v"]).collect()
    for r in out:
        assert r["cum_w"] == int(r["v"]) + 1
        assert r["next_v"] == (None if r["v"] == 199 else r["v"] + 1)
    desc = running_totals(df, ["g"], ["v"], ["w"], buckets=16, descending=True).collect()
    for r in desc:
        assert r["cum_w"] == 200 - int(r["v"])


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    values = [1.0, 2.0, 3.0, 10.0, 2.0, 7.5, None, 4.25]
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets=4).first()
    clean = np.array([v for v in values if v is not None])
    for i, p in enumerate([0.25, 0.5, 0.75]):
        assert abs(got[f"q_{i}"] - np.quantile(clean, p)) < 1e-12
    assert got["n"] == len(clean)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([("m", "test", 1, 0.3), ("m", "test", 1, 0.6)], "model_name string, split string, label int, probability double")
    assert ev.roc_auc(df, ["model_name", "split"]).first()["auc"] is None
