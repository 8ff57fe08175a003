"""Evaluation jobs over the table of scored records (``predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators import evaluate as ev
from growthkit.operators.compare import auc_differences
from growthkit.sources.modules import read_table

GROUP = ["model_name", "split"]
LOGISTIC = "logistic_regression"


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def _logistic_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).filter((F.col("model_name") == LOGISTIC) & (F.col("split") == "test"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 (at p > 0.5) for every model and split."""
    return ev.binary_metrics(_scored(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells and shares of the true class for every model and split."""
    return ev.confusion_matrix(_scored(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support for every model and split."""
    return ev.classification_report(_scored(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC for every model and split."""
    return ev.roc_auc(_scored(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points for every model and split."""
    return ev.roc_curve(_scored(spark, data_dir), GROUP)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set metrics per model."""
    return ev.compare_models(_scored(spark, data_dir).filter(F.col("split") == "test"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the best test F1, then recall, then AUC."""
    return ev.select_best_model(compare_models(spark, data_dir))


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, test and gap of five metrics per model."""
    return ev.overfit_gap(_scored(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model comparison as one row per model and metric."""
    return ev.metrics_long(compare_models(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the logistic model's test scores at thresholds 0.20 to 0.80."""
    return ev.threshold_sweep(_logistic_test(spark, data_dir), presets.SWEEP_THRESHOLDS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved decision threshold: best F1 over 0.30 to 0.50, lowest on a tie."""
    return ev.best_threshold(threshold_sweep(spark, data_dir), presets.SAVED_THRESHOLD_GRID)


def screening_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall-leaning threshold for screening (reported, not saved)."""
    return ev.screening_threshold(threshold_sweep(spark, data_dir))


def pick_explanation_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stunted logistic test record, or the first test record if none is stunted."""
    return ev.pick_example(_logistic_test(spark, data_dir)).select("record_id", "label", "probability")


def model_auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of models, whether the gap between their test AUCs is more than chance."""
    test = read_table(spark, data_dir, "predictions").filter("split = 'test'").dropDuplicates(["model_name", "record_id"])
    return auc_differences(test)
