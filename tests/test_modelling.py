"""Split, folds, fitted preprocessing, class weights and the logistic optimum."""

from __future__ import annotations

import math
from threading import Barrier

import numpy as np

from comparing import assert_same_rows, duck
from growthkit import presets
from growthkit.plans import modelling, modelling_sql


def test_folds_balanced(spark, sf001):
    folds = modelling.stratified_folds(spark, sf001).collect()
    by = {}
    for r in folds:
        by.setdefault(r["is_stunted"], {}).setdefault(r["fold"], 0)
        by[r["is_stunted"]][r["fold"]] += 1
    for sizes in by.values():
        assert set(sizes) == set(range(5))
        assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len({r["row_id"] for r in folds}) == len(folds)


def test_imputer_scaler_weights(spark, sf001):
    train = modelling.train_rows(spark, sf001).toPandas()
    med = {r["feature"]: r["median"] for r in modelling.fit_median_imputer(spark, sf001).collect()}
    for f in presets.FEATURES:
        assert abs(med[f] - float(np.median(train[f].dropna()))) < 1e-12
    scl = {r["feature"]: (r["mean"], r["scale"]) for r in modelling.fit_standardizer(spark, sf001).collect()}
    for f in presets.FEATURES:
        x = train[f].fillna(med[f]).astype(float)
        sd = float(x.std(ddof=0)) or 1.0
        assert abs(scl[f][0] - float(x.mean())) < 1e-9 and abs(scl[f][1] - sd) < 1e-9
    w = {(r["scheme"], r["class"]): r["weight"] for r in modelling.class_weights(spark, sf001).collect()}
    n, n1 = len(train), int(train["is_stunted"].sum())
    n0 = n - n1
    assert abs(w[("balanced", 1)] - n / (2 * n1)) < 1e-12 and abs(w[("positive_ratio", 1)] - n0 / n1) < 1e-12


def test_cohort_scores_match_sql(spark, sf001):
    for job, sql in [
        (modelling.score_cohort_features, modelling_sql.SCORE_COHORT_FEATURES_SQL),
        (modelling.evaluate_cohort_scores, modelling_sql.EVALUATE_COHORT_SCORES_SQL),
        (modelling.explain_cohort_scores, modelling_sql.EXPLAIN_COHORT_SCORES_SQL),
    ]:
        cols, rows = duck(sf001, sql)
        assert_same_rows(job(spark, sf001), cols, rows, tol=1e-9)


def test_split_gate_passes(spark, sf001):
    got = {r["check"]: r["status"] for r in modelling.split_integrity_check(spark, sf001).collect()}
    assert got == {"no_row_overlap": "PASS", "same_columns": "PASS"}


def test_report_and_final_models_are_fitted_at_the_same_time(monkeypatch, spark):
    both = Barrier(2, timeout=20)
    answer = spark.createDataFrame([("random_forest", "folder")], "model_name string, saved_at string")
    monkeypatch.setattr(modelling, "train_rows", lambda *_: None)
    monkeypatch.setattr(modelling, "cross_validate_models", lambda *_: both.wait())
    monkeypatch.setattr(modelling, "_selected", lambda *_: (both.wait(), answer)[1])
    assert [tuple(r) for r in modelling.train_and_select_model(spark, "tables").collect()] == [("random_forest",)]
