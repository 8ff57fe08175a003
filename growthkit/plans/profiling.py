"""Profiling and dataset-quality jobs over the feature table and the survey modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators import gates
from growthkit.operators import profile as pr
from growthkit.operators.clean import dedup_exact
from growthkit.operators.compare import group_gaps
from growthkit.operators.odds import odds_ratios
from growthkit.plans import survey
from growthkit.session import stage_dir, write_and_reload
from growthkit.sources.modules import SURVEY_MODULES, Modules, read_module, read_table

VALUE_COLUMNS = [*presets.FEATURES, presets.LABEL]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table without its row id (repeated rows kept)."""
    return survey.feature_frame(spark, data_dir).drop("row_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing, distinct values and min / median / max of every feature-table column."""
    return pr.column_profile(feature_table(spark, data_dir), VALUE_COLUMNS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of every feature-table column."""
    return pr.describe(feature_table(spark, data_dir), VALUE_COLUMNS)


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the interquartile fences for each feature; nothing is removed."""
    return pr.iqr_outliers(feature_table(spark, data_dir), list(presets.FEATURES))


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per feature, overall and per class."""
    return pr.box_stats(feature_table(spark, data_dir), list(presets.FEATURES), presets.LABEL)


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """18-bin histogram of mother's age at birth over each class's own range."""
    return pr.histogram(feature_table(spark, data_dir), "mother_age_at_birth", presets.LABEL, bins=18)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of mother's height on a 200-point grid."""
    return pr.density_curve(feature_table(spark, data_dir), "mother_height_cm", grid=200)


def category_by_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts for every value of each low-cardinality feature."""
    return pr.crosstab(feature_table(spark, data_dir), list(presets.FEATURES), presets.LABEL, max_distinct=6)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous, categorical or both, for each feature."""
    return pr.column_roles(feature_table(spark, data_dir), list(presets.FEATURES))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of feature-table columns."""
    return pr.correlation_matrix(feature_table(spark, data_dir), VALUE_COLUMNS)


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 columns most correlated with the label, the label included."""
    return pr.top_correlated(feature_table(spark, data_dir), VALUE_COLUMNS, presets.LABEL, k=18)


def label_correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations among the 18 columns most correlated with the label: lower triangle with its diagonal."""
    return pr.correlation_triangle(feature_table(spark, data_dir), VALUE_COLUMNS, presets.LABEL, k=18)


def feature_distributions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and smoothed density of every continuous feature, both classes over the same 24 bins."""
    return pr.shared_distributions(feature_table(spark, data_dir), list(presets.FEATURES), presets.LABEL, bins=24, continuous_above=5)


def attrition_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the cohort children who didn't reach the feature table differ from those who did."""
    reached = survey.feature_frame(spark, data_dir).select(F.col("row_id").alias("child_src_row")).distinct().withColumn("kept", F.lit(True))
    children = survey.cohort_frame(spark, data_dir).join(reached, "child_src_row", "left").withColumn("kept", F.coalesce("kept", F.lit(False)))
    return group_gaps(children, "kept", presets.ATTRITION_COLUMNS)


def adjusted_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted odds ratio of low height for age for every feature, all others held equal.

    ``anc_unknown`` stays out: it is the group that the other places of care are compared with.
    """
    features = [f for f in presets.FEATURES if f != "anc_unknown"]
    found = odds_ratios(feature_table(spark, data_dir), features, presets.LABEL)
    rows = [(i, f, *(found[f] or (None, None, None))) for i, f in enumerate(presets.FEATURES) if f in found]
    return spark.createDataFrame(rows, "feature_idx int, feature string, odds_ratio double, low double, high double")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class."""
    return pr.value_counts(feature_table(spark, data_dir), presets.LABEL).select(
        F.col(presets.LABEL).cast("int"), F.col("count").cast("bigint"), "share"
    )


def dedup_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct feature-and-label combination, with the smallest row id and the copy count."""
    return dedup_exact(survey.feature_frame(spark, data_dir), VALUE_COLUMNS, "row_id", "copies")


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated modelling table: row id, 18 features, label."""
    return dedup_model_rows(spark, data_dir).drop("copies")


def dataset_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """No missing values, binary label, raw duplicates documented and none left after dedup."""
    raw = feature_table(spark, data_dir)
    deduped = modelling_table(spark, data_dir).drop("row_id")
    return gates.dataset_checks(raw, deduped)


def preprocessing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS / REVIEW / FAIL with evidence for each preprocessing decision."""
    raw = feature_table(spark, data_dir)
    deduped = modelling_table(spark, data_dir).drop("row_id")
    return gates.preprocessing_audit(raw, deduped)


def household_feature_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source, missing share and value counts of the seven household flags on the cohort."""
    return pr.flag_inventory(survey.cohort_frame(spark, data_dir), presets.HOUSEHOLD_INVENTORY_FLAGS)


def _per_module(spark: SparkSession, data_dir: str, build) -> DataFrame:
    out = None
    for name in SURVEY_MODULES:
        part = build(read_module(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def inventory_survey_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written inventory: type, missing share and first distinct values of every column of every module.

    A module that cannot be read (missing file, drifted schema) is reported
    in a separate table next to the inventory rather than skipped.
    """
    good, bad = [], []
    for name in SURVEY_MODULES:
        try:
            good.append(pr.module_inventory(read_module(spark, data_dir, name), name))
        except Exception as exc:  # an unreadable module is a finding, not a crash
            bad.append((name, type(exc).__name__, str(exc)))
    out = stage_dir(spark, "inventory", data_dir)
    spark.createDataFrame(bad, "module string, error string, message string").write.parquet(out + "-unreadable")
    if not good:
        raise ValueError(f"no survey module under {data_dir} can be read; see {out}-unreadable")
    result = good[0]
    for g in good[1:]:
        result = result.unionByName(g)
    return write_and_reload(result, out)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and missing counts with approximate distinct counts and medians per module column."""
    return _per_module(spark, data_dir, pr.approx_module_profile)


def search_variables_by_label(spark: SparkSession, data_dir: str, keywords=presets.WATER_SANITATION_KEYWORDS) -> DataFrame:
    """Module columns whose question label contains any keyword, with missing share and three samples.

    Labels are the questions as printed in the survey's code book (``survey_labels``); matching is a case-insensitive
    substring test, so a short keyword also finds longer words that contain it.
    """
    m = Modules(spark, data_dir)
    book = read_table(spark, data_dir, "survey_labels").select(F.col("module").alias("source_file"), "column_name", "label").distinct()
    hit = F.lit(False)
    for kw in keywords:
        hit = hit | F.lower(F.col("label")).contains(kw.lower())
    hits = book.filter(hit)
    matched = {(r[0], r[1]) for r in hits.collect()}
    parts = []
    for name in SURVEY_MODULES:
        cols = [c for (mod, c) in matched if mod == name]
        if cols:
            df = m[name].select("src_row", *cols)
            parts.append(pr.module_inventory(df, name, samples=3))
    if not parts:
        return hits.select("source_file", "column_name", "label").withColumns(
            {"dtype": F.lit(None).cast("string"), "missing_count": F.lit(None).cast("bigint"),
             "missing_pct": F.lit(None).cast("double"), "sample_values": F.lit(None).cast("string")}
        )
    inv = parts[0]
    for p in parts[1:]:
        inv = inv.unionByName(p)
    return inv.join(hits, ["source_file", "column_name"], "inner").select(
        "source_file", "column_name", "label", "dtype", "missing_count", "missing_pct", "sample_values"
    )
