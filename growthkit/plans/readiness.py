"""Deployment readiness: fifteen gates over data, split, model, threshold and explanations, and a verdict."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators import evaluate as ev
from growthkit.operators import gates
from growthkit.plans import modelling, profiling, requests, survey
from growthkit.session import stage_dir
from growthkit.sources.bundle import ScoringBundle
from growthkit.sources.modules import read_table


def readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen PASS/FAIL gates and a final ``summary`` row with the totals and the verdict.

    Data: feature gates (4) and dataset gates (3). Split: overlap and column
    order (2). Model: the trained logistic model ranks test rows better than
    chance, and its tuned threshold lies in the saved grid (2).
    Explanations: attribution coverage, local explanations and top
    features for the serving bundle (3). Bundle: the serving bundle, saved
    and reloaded, gives finite scores for every valid request (1).
    """
    parts = [
        survey.feature_table_gates(spark, data_dir),
        profiling.dataset_quality_check(spark, data_dir).filter(F.col("check") != "raw_duplicates_documented"),
        modelling.split_integrity_check(spark, data_dir),
    ]
    imputer, scaler = modelling._fitted_prep(spark, data_dir)
    fitted = modelling._fit_logistic(spark, data_dir, imputer, scaler)
    test = modelling._prepared(spark, data_dir, imputer, scaler, "test")
    scored = fitted.score(test, keep=[presets.LABEL]).select(F.lit("logistic_regression").alias("model_name"),
                                                              F.col(presets.LABEL).alias("label"), "probability")
    auc = ev.roc_auc(scored, ["model_name"]).select(F.col("auc"))
    threshold = modelling._tuned_threshold(scored.withColumnRenamed("label", presets.LABEL))
    grid = [float(t) for t in presets.SAVED_THRESHOLD_GRID]
    parts.append(
        gates.gate_rows(
            auc,
            "model",
            [
                ("model_beats_chance", F.coalesce(F.col("auc") > 0.5, F.lit(False)), F.round("auc", 4), F.lit("> 0.5"), "FAIL"),
                ("threshold_in_grid", F.lit(threshold in grid), F.lit("" if threshold is None else f"{threshold:.2f}"),
                 F.lit("0.30-0.50"), "FAIL"),
            ],
        )
    )
    parts.append(requests.explanation_coverage_check(spark, data_dir))
    table = read_table(spark, data_dir, "model_coefficients")
    path = stage_dir(spark, "readiness_bundle", data_dir)
    ScoringBundle.from_coefficients(table, requests.SERVING_MODEL).save(spark, path)
    reloaded = ScoringBundle.load(spark, path)
    scores = reloaded.score(requests.valid_requests(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("probability").isNull() | F.isnan("probability") | (F.abs("probability") == F.lit(math.inf))).alias("bad"),
    )
    parts.append(
        gates.gate_rows(
            scores, "bundle",
            [("reloaded_bundle_scores", (F.col("bad") == 0) & (F.col("n") > 0),
              F.concat(F.col("n").cast("string"), F.lit(" scored, "), F.col("bad").cast("string"), F.lit(" not finite")),
              F.lit("all finite"), "FAIL")],
        )
    )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.persist()
    totals = report.agg(
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") != "PASS").alias("failed"),
    )
    summary = totals.select(
        F.lit("summary").alias("area"),
        F.lit("verdict").alias("check"),
        F.when(F.col("failed") == 0, F.lit("READY")).otherwise(F.lit("NOT READY")).alias("status"),
        F.format_string("%d passed, %d failed", F.col("passed"), F.col("failed")).alias("value"),
        F.lit("15 passed, 0 failed").alias("expected"),
    )
    return report.unionByName(summary)
