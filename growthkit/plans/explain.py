"""Explanation jobs: tree attributions, Shapley estimates for any model, and local surrogates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from growthkit import presets
from growthkit.operators import explain as xp
from growthkit.operators import prep
from growthkit.operators import train as tr
from growthkit.plans import modelling, profiling, requests
from growthkit.session import stage_dir

FEATURES = list(presets.FEATURES)
LABEL = presets.LABEL


def tree_attributions(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """Path-dependent Shapley values (log-odds of class 1) of the boosted-tree model for every modelling row.

    The ensemble is fitted on the training rows as in the boosted-tree job;
    every row of the modelling table is explained. Per row, base value plus
    the attributions equals the model's log-odds.
    """
    imputer, _ = modelling._fitted_prep(spark, data_dir)
    train = prep.weight_column(imputer.transform(modelling.train_rows(spark, data_dir)), LABEL, "positive_ratio")
    fitted = tr.train_boosted(train, FEATURES, LABEL, "weight", rounds=rounds, seed=modelling.SEED)
    table = xp.tree_table(spark, fitted.model, stage_dir(spark, "tree_model", data_dir), output_scale=2.0)
    rows = imputer.transform(profiling.modelling_table(spark, data_dir))
    return xp.tree_shap(rows, table, FEATURES, "row_id")


def logistic(coefficients, intercept: float, center=0.0, scale=1.0) -> xp.Model:
    """P(class 1) of a linear model, as a function of a feature matrix."""
    weights = np.asarray(coefficients, float) / scale
    start = float(intercept) - float(np.sum(weights * center))
    return lambda x: 1 / (1 + np.exp(-(x @ weights + start)))


def model_agnostic_attributions(spark: SparkSession, data_dir: str, most_sets: int = 512) -> DataFrame:
    """Shapley estimates of the serving bundle's probability for every valid request.

    The model sees standardised inputs and the background is all zeros
    there; a row's estimates sum to its probability minus the background's.
    """
    b = requests.bundle(spark, data_dir)
    z = b.standardized()
    rows = requests.valid_requests(spark, data_dir).select("request_id", *[z[f].alias(f) for f in b.features])
    return xp.estimated_shapley(rows, b.features, logistic(b.coefficient, b.intercept), "request_id", most_sets)


def local_surrogate_explanations(spark: SparkSession, data_dir: str, samples: int = 5000) -> DataFrame:
    """Local surrogate explanations of the trained logistic model for every test row.

    Bins come from the training rows (quartiles for the two continuous
    features, observed values for the rest); each test row is explained with ``samples``
    perturbations.
    """
    imputer, scaler = modelling._fitted_prep(spark, data_dir)
    fitted = modelling._fit_logistic(spark, data_dir, imputer, scaler)
    model = logistic(fitted.model.coefficients.toArray(), fitted.model.intercept, np.array(scaler.means), np.array(scaler.scales))
    train = imputer.transform(modelling.train_rows(spark, data_dir))
    bins = xp.learn_bins(train, FEATURES, sorted(presets.FRACTIONAL_FEATURES))
    return xp.local_surrogates(imputer.transform(modelling.test_rows(spark, data_dir)), bins, model, "row_id", samples=samples)
