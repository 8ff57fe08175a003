"""Modelling jobs: split, folds, imputer, scaler, weights, training, cross-validation, selection.

The train/test split is computed once per version of the inputs and
persisted; every training step reads that same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators import evaluate as ev
from growthkit.operators import gates
from growthkit.operators import prep
from growthkit.operators import train as tr
from growthkit.plans import profiling, survey
from growthkit.session import reuse_stage, stage_dir, write_and_reload
from growthkit.sources.bundle import ScoringBundle
from growthkit.sources.trained import Manifest, TrainedModel

FEATURES = list(presets.FEATURES)
LABEL = presets.LABEL
SEED = 42
LONGEST_FIRST = ("boosted_trees", "random_forest", "logistic_regression")
"""The model families by how many jobs follow one another in a fit. The longest chain starts first, since it ends last."""


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted 80/20 stratified split of the modelling table (row_id, label, split)."""
    return reuse_stage(
        spark, "split", survey._inputs(data_dir, survey.TARGET_INPUTS),
        lambda: prep.stratified_split(profiling.modelling_table(spark, data_dir), LABEL, "row_id", 0.2, SEED),
    )


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted modelling table, without repeated rows."""
    return reuse_stage(spark, "modelling_rows", survey._inputs(data_dir, survey.TARGET_INPUTS), lambda: profiling.modelling_table(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    table = modelling_rows(spark, data_dir)
    ids = split_table(spark, data_dir).filter(F.col("split") == which).select("row_id")
    return table.join(ids, "row_id", "left_semi")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "train")


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "test")


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row's split, 80/20 with class shares kept (seed 42)."""
    return split_table(spark, data_dir).select("row_id", LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the training rows."""
    return prep.stratified_folds(train_rows(spark, data_dir), LABEL, "row_id", 5, SEED)


def split_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test share no row and have the same ordered columns."""
    return gates.split_checks(split_table(spark, data_dir), profiling.modelling_table(spark, data_dir))


def fit_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each feature over training rows."""
    return prep.MedianImputer.fit(train_rows(spark, data_dir), FEATURES).table(spark)


def _fitted_prep(spark: SparkSession, data_dir: str):
    train = train_rows(spark, data_dir)
    imputer = prep.MedianImputer.fit(train, FEATURES)
    scaler = prep.Standardizer.fit(imputer.transform(train), FEATURES)
    return imputer, scaler


def fit_standardizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population spread of each imputed training feature."""
    return _fitted_prep(spark, data_dir)[1].table(spark)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-ratio weights of the training classes."""
    return prep.class_weights(train_rows(spark, data_dir), LABEL)


def _prepared(spark: SparkSession, data_dir: str, imputer, scaler, which: str) -> DataFrame:
    return scaler.transform(imputer.transform(_rows(spark, data_dir, which)))


def _fit_logistic(spark, data_dir, imputer, scaler):
    train = prep.weight_column(_prepared(spark, data_dir, imputer, scaler, "train"), LABEL, "balanced")
    return tr.train_logistic(train, FEATURES, LABEL, "weight")


def _bundle_from_logistic(fitted, imputer, scaler, threshold, version: str) -> ScoringBundle:
    return ScoringBundle(
        model_name=fitted.name,
        model_version=version,
        features=tuple(FEATURES),
        impute_median=tuple(imputer.medians),
        center=tuple(scaler.means),
        scale=tuple(scaler.scales),
        coefficient=tuple(float(c) for c in fitted.model.coefficients.toArray()),
        intercept=float(fitted.model.intercept),
        threshold=threshold,
    )


def _tuned_threshold(scored_test: DataFrame) -> float | None:
    sweep = ev.threshold_sweep(scored_test, presets.SWEEP_THRESHOLDS, label=LABEL)
    best = ev.best_threshold(sweep, presets.SAVED_THRESHOLD_GRID).first()
    return None if best is None else float(best["threshold"])


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression; the bundle is saved beside them."""
    imputer, scaler = _fitted_prep(spark, data_dir)
    fitted = _fit_logistic(spark, data_dir, imputer, scaler)
    test = _prepared(spark, data_dir, imputer, scaler, "test")
    threshold = _tuned_threshold(fitted.score(test, keep=[LABEL]))
    bundle = _bundle_from_logistic(fitted, imputer, scaler, threshold, "trained")
    bundle.save(spark, stage_dir(spark, "logistic_bundle", data_dir))
    return spark.createDataFrame(tr.logistic_coefficients(fitted), "feature_idx int, feature string, coefficient double")


def _scored_splits(spark, data_dir, fitted, imputer, scaler, scale: bool) -> DataFrame:
    out = None
    for which in ("train", "test"):
        rows = _prepared(spark, data_dir, imputer, scaler, which) if scale else imputer.transform(_rows(spark, data_dir, which))
        s = fitted.score(rows, keep=["row_id", LABEL]).select(
            F.lit(fitted.name).alias("model_name"), F.lit(which).alias("split"), "row_id",
            F.col(LABEL).alias("label"), "probability",
        )
        out = s if out is None else out.unionByName(s)
    return out


def train_random_forest(spark: SparkSession, data_dir: str, trees: int = 200) -> DataFrame:
    """Class-balanced random forest of 200 trees; scores of train and test rows."""
    imputer, scaler = _fitted_prep(spark, data_dir)
    train = prep.weight_column(imputer.transform(train_rows(spark, data_dir)), LABEL, "balanced")
    fitted = tr.train_forest(train, FEATURES, LABEL, "weight", trees=trees, seed=SEED)
    return _scored_splits(spark, data_dir, fitted, imputer, scaler, scale=False)


def train_boosted_trees(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """200 rounds of depth-6 boosted trees (rate 0.3, positives up-weighted); scores of train and test rows."""
    imputer, scaler = _fitted_prep(spark, data_dir)
    train = prep.weight_column(imputer.transform(train_rows(spark, data_dir)), LABEL, "positive_ratio")
    fitted = tr.train_boosted(train, FEATURES, LABEL, "weight", rounds=rounds, seed=SEED)
    return _scored_splits(spark, data_dir, fitted, imputer, scaler, scale=False)


def _fit_family(name: str, train: DataFrame, trees: int, rounds: int):
    if name == "logistic_regression":
        return tr.train_logistic(prep.weight_column(train, LABEL, "balanced"), FEATURES, LABEL, "weight")
    if name == "random_forest":
        return tr.train_forest(prep.weight_column(train, LABEL, "balanced"), FEATURES, LABEL, "weight", trees=trees, seed=SEED)
    return tr.train_boosted(prep.weight_column(train, LABEL, "positive_ratio"), FEATURES, LABEL, "weight", rounds=rounds, seed=SEED)


def cross_validate_models(spark: SparkSession, data_dir: str, trees: int = 200, rounds: int = 200, parallelism: int = 8) -> DataFrame:
    """The persisted five-fold cross-validation report of the three families; see :func:`cross_validation`."""
    return reuse_stage(spark, f"cross_validation-{trees}-{rounds}", survey._inputs(data_dir, survey.TARGET_INPUTS),
                       lambda: cross_validation(spark, data_dir, trees, rounds, parallelism))


def cross_validation(spark: SparkSession, data_dir: str, trees: int, rounds: int, parallelism: int) -> DataFrame:
    """Five-fold cross-validation of the three families on training rows.

    The imputer and scaler are refitted inside each fold on that fold's
    training part. Per model: mean and population spread of accuracy,
    recall, F1 (at p > 0.5) and ROC AUC over the folds.
    """
    train = train_rows(spark, data_dir)
    folds = stratified_folds(spark, data_dir).select("row_id", "fold")
    tagged = write_and_reload(train.join(folds, "row_id"), stage_dir(spark, "cv_folds", data_dir))

    def fold(k: int):
        fit_part = tagged.filter(F.col("fold") != k)
        imputer = prep.MedianImputer.fit(fit_part, FEATURES)
        return fit_part, tagged.filter(F.col("fold") == k), imputer, prep.Standardizer.fit(imputer.transform(fit_part), FEATURES)

    folds_ready = tr.fit_concurrently({k: (lambda k=k: fold(k)) for k in range(5)}, parallelism)
    jobs, holds = {}, {}
    for name in LONGEST_FIRST:
        for k, (fit_part, hold, imputer, scaler) in folds_ready.items():
            scale = name == "logistic_regression"
            fp = scaler.transform(imputer.transform(fit_part)) if scale else imputer.transform(fit_part)
            holds[(k, name)] = scaler.transform(imputer.transform(hold)) if scale else imputer.transform(hold)
            jobs[(k, name)] = (lambda fp=fp, name=name: _fit_family(name, fp, trees, rounds))
    fitted = tr.fit_concurrently(jobs, parallelism)
    scored = None
    for (k, name), model in fitted.items():
        s = model.score(holds[(k, name)], keep=[LABEL]).select(
            F.lit(name).alias("model_name"), F.lit(k).alias("fold"), F.col(LABEL).alias("label"), "probability"
        )
        scored = s if scored is None else scored.unionByName(s)
    scored = write_and_reload(scored, stage_dir(spark, "cv_scores", data_dir))
    per_fold = ev.binary_metrics(scored, ["model_name", "fold"]).join(
        ev.roc_auc(scored, ["model_name", "fold"]).select("model_name", "fold", "auc"), ["model_name", "fold"], "left"
    )
    aggs = []
    for m in ("accuracy", "recall", "f1", "auc"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    out = per_fold.groupBy("model_name").agg(*aggs, F.count(F.lit(1)).alias("folds"), F.count_if(F.col("auc").isNull()).alias("auc_invalid_folds"))
    return out


def _trained_pipeline(name: str, fitted: tr.FittedModel, imputer, scaler, threshold: float | None) -> TrainedModel:
    scaled = name == "logistic_regression"
    return TrainedModel.build(
        Manifest(name, f"{name}_v1", tuple(FEATURES), tuple(imputer.medians), tuple(scaler.means) if scaled else None, tuple(scaler.scales) if scaled else None, threshold),
        fitted.model,
    )


def _selection(spark: SparkSession, data_dir: str, trees: int, rounds: int) -> DataFrame:
    """Fit, compare and select; the model is saved with its preparation, and ``saved_at`` names its folder."""
    imputer, scaler = _fitted_prep(spark, data_dir)
    plain = imputer.transform(train_rows(spark, data_dir))
    fitted = tr.fit_concurrently({
        name: (lambda name=name, rows=scaler.transform(plain) if name == "logistic_regression" else plain: _fit_family(name, rows, trees, rounds))
        for name in presets.MODEL_ORDER
    })
    test = test_rows(spark, data_dir)
    scored = None
    for name in presets.MODEL_ORDER:
        part = _trained_pipeline(name, fitted[name], imputer, scaler, None).score(test, keep=["row_id", LABEL]).select(
            F.lit(name).alias("model_name"), F.lit("test").alias("split"), "row_id", F.col(LABEL).alias("label"), "probability")
        scored = part if scored is None else scored.unionByName(part)
    folder = stage_dir(spark, "selection", data_dir)
    scored = write_and_reload(scored, f"{folder}/test_scores")
    compared = ev.compare_models(scored)
    best = ev.select_best_model(compared).first()["model_name"]
    own = scored.filter(F.col("model_name") == best)
    threshold = _tuned_threshold(own.withColumnRenamed("label", LABEL))
    _trained_pipeline(best, fitted[best], imputer, scaler, threshold).save(spark, f"{folder}/model")
    reloaded = TrainedModel.load(spark, f"{folder}/model").score(test, keep=["row_id"]).withColumnRenamed("probability", "again")
    apart = own.join(reloaded, "row_id").agg(F.count("*").alias("n"), F.max(F.abs(F.col("probability") - F.col("again"))).alias("most")).first()
    if apart["n"] != own.count() or (apart["most"] or 0.0) > 1e-12:
        raise RuntimeError(f"the saved model scores {apart['n']} test rows, with differences of up to {apart['most']}")
    return compared.select(
        "model_name", "accuracy", "precision", "recall", "f1", "roc_auc",
        (F.col("model_name") == best).alias("selected"),
        F.when(F.col("model_name") == best, F.lit(threshold)).cast("double").alias("threshold"),
        F.lit(apart["n"]).cast("bigint").alias("test_rows"), F.lit(f"{folder}/model").alias("saved_at"),
    )


def _selected(spark: SparkSession, data_dir: str, trees: int, rounds: int) -> DataFrame:
    return reuse_stage(spark, f"selection-{trees}-{rounds}", survey._inputs(data_dir, survey.TARGET_INPUTS), lambda: _selection(spark, data_dir, trees, rounds))


def selected_model(spark: SparkSession, data_dir: str, trees: int = 200, rounds: int = 200) -> TrainedModel:
    """The selected model, loaded from its folder; trained first unless that was done for the same tables."""
    return TrainedModel.load(spark, _selected(spark, data_dir, trees, rounds).first()["saved_at"])


def train_and_select_model(spark: SparkSession, data_dir: str, trees: int = 200, rounds: int = 200) -> DataFrame:
    """Fit the three families on the persisted split, compare them on test rows, select one and tune its threshold.

    Persists the modelling table, the split, the cross-validation report and the
    selected model with all it needs to score raw rows. The saved model is loaded
    and must score the test rows as before.

    The report and the final models need nothing of each other, so they are made at the
    same time: fitting is a long chain of short jobs that leaves most cores idle.
    """
    train_rows(spark, data_dir)  # stores the rows and their split, which both read
    made = tr.fit_concurrently({
        "report": lambda: cross_validate_models(spark, data_dir, trees, rounds),
        "models": lambda: _selected(spark, data_dir, trees, rounds),
    })
    return made["models"].drop("saved_at")


# ---------------------------------------------------------------- fixed bundles on the cohort

def score_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table row scored by each fixed logistic bundle; written."""
    from growthkit.plans.requests import bundle as get_bundle
    from growthkit.sources.modules import read_table

    features = survey.feature_frame(spark, data_dir)
    out = None
    for name in ScoringBundle.model_names(read_table(spark, data_dir, "model_coefficients")):
        b = get_bundle(spark, data_dir, name)
        s = b.score(features).select(F.lit(name).alias("model_name"), "row_id", "probability", "prediction", LABEL)
        out = s if out is None else out.unionByName(s)
    return write_and_reload(out, stage_dir(spark, "cohort_scores", data_dir))


def evaluate_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of each bundle's tuned decisions and scores with the observed labels."""
    scored = score_cohort_features(spark, data_dir)
    m = ev.binary_metrics(scored, ["model_name"], label=LABEL, prediction=F.col("prediction"))
    auc = ev.roc_auc(scored, ["model_name"], label=LABEL).select("model_name", F.col("auc").alias("roc_auc"))
    return m.join(auc, "model_name", "left").select("model_name", "n", "accuracy", "precision", "recall", "f1", "roc_auc")


def explain_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute and per-class mean log-odds contribution per feature under the balanced bundle."""
    from pyspark.sql import Window

    from growthkit.plans.requests import SERVING_MODEL
    from growthkit.plans.requests import bundle as get_bundle

    b = get_bundle(spark, data_dir, SERVING_MODEL)
    z = b.standardized()
    features = survey.feature_frame(spark, data_dir)
    phis = {f: F.lit(float(w)) * z[f] for f, w in zip(b.features, b.coefficient)}
    y = F.col(LABEL)
    wide = features.agg(
        *[F.avg(F.abs(p)).alias(f"a{i}") for i, p in enumerate(phis.values())],
        *[F.avg(F.when(y == 1, p)).alias(f"s{i}") for i, p in enumerate(phis.values())],
        *[F.avg(F.when(y == 0, p)).alias(f"n{i}") for i, p in enumerate(phis.values())],
    )
    rows = F.array(*[
        F.struct(F.lit(i).alias("feature_idx"), F.lit(f).alias("feature"), F.col(f"a{i}").alias("mean_abs_phi"),
                 F.col(f"s{i}").alias("mean_phi_stunted"), F.col(f"n{i}").alias("mean_phi_normal"))
        for i, f in enumerate(b.features)
    ])
    long = wide.select(F.inline(rows))
    w = Window.orderBy(F.col("mean_abs_phi").desc_nulls_last(), "feature_idx")
    return long.withColumn("rank", F.row_number().over(w)).select(
        F.col("rank").cast("int"), "feature", "mean_abs_phi", "mean_phi_stunted", "mean_phi_normal"
    )
