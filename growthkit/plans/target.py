"""Height-for-age target: age in months, measured height, z-score and low-z label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.functions.codes import normalize_id, parse_code_below, parse_sex
from growthkit.functions.growth import adjust_for_posture, age_in_months, label_below, lms_zscore
from growthkit.operators.clean import drop_implausible, first_per_key
from growthkit.sources.modules import Modules

TARGET_COLUMNS: tuple[str, ...] = ("age_in_months", "height_cm", "haz_score", "is_stunted")
TARGET_OUTPUT: tuple[str, ...] = (
    "child_src_row",
    "household_id",
    "child_unique_id",
    "age_in_months",
    "height_cm",
    "haz_score",
    "is_stunted",
)


def child_ages(b5_cov: DataFrame, b5_time: DataFrame) -> DataFrame:
    """Age in months at the first interview, per canonical person id.

    Birth month and year come from the person's first child-book row, the
    interview date from the first interview record; people without both are
    left out.
    """
    visits = first_per_key(
        b5_time.filter(F.col("pidlink_norm").isNotNull()).select("src_row", "pidlink_norm", "ivwmth", "ivwyr"),
        ["pidlink_norm"],
    )
    births = first_per_key(
        b5_cov.filter(F.col("pidlink_norm").isNotNull()).select("src_row", "pidlink_norm", "dob_mth", "dob_yr"),
        ["pidlink_norm"],
    )
    joined = births.join(visits.drop("src_row"), "pidlink_norm", "inner")
    month = parse_code_below("dob_mth", presets.MONTH_CEILING)
    year = parse_code_below("dob_yr", presets.YEAR_CEILING)
    return joined.select(
        F.col("pidlink_norm").alias("_a_pid"),
        age_in_months(year, month, F.col("ivwyr"), F.col("ivwmth")).alias("age_in_months"),
    )


def child_heights(bus_us: DataFrame) -> DataFrame:
    """First measurement row per canonical person id, kept even when it is 999 or null."""
    first = first_per_key(
        bus_us.filter(F.col("pidlink_norm").isNotNull()).select("src_row", "pidlink_norm", "us04", "us05"),
        ["pidlink_norm"],
    )
    return first.select(
        F.col("pidlink_norm").alias("_m_pid"), F.col("us04").alias("height_cm"), F.col("us05").alias("_posture")
    )


def add_target(cohort: DataFrame, m: Modules) -> DataFrame:
    """Cohort rows with age in months, unadjusted height, z-score and label appended."""
    c = cohort.withColumn("_pid", normalize_id("child_unique_id"))
    c = c.join(child_ages(m["b5_cov"], m["b5_time"]), F.col("_pid") == F.col("_a_pid"), "left")
    c = c.join(child_heights(m["bus_us"]), F.col("_pid") == F.col("_m_pid"), "left")
    c = c.withColumn("_sex", parse_sex("child_gender")).withColumn(
        "_adj_height", adjust_for_posture("height_cm", "age_in_months", "_posture")
    )
    c = lms_zscore(c, m["growth_standard"], value="_adj_height", age="age_in_months", sex="_sex", out="haz_score")
    c = c.withColumn("is_stunted", label_below("haz_score"))
    return c.select(*cohort.columns, *TARGET_COLUMNS)


def clean_target(labelled: DataFrame) -> DataFrame:
    """Drop rows whose z-score is missing or outside the plausible range (ends kept)."""
    lo, hi = presets.PLAUSIBLE_Z
    return drop_implausible(labelled.filter(F.col("haz_score").isNotNull()), "haz_score", lo, hi)


def target_summary(labelled: DataFrame, score: str = "haz_score", label: str = "is_stunted") -> DataFrame:
    """Rows, scored and missing, positives and negatives, prevalence among scored, mean and spread."""
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(score).alias("scored"),
        F.count_if(F.col(score).isNull()).alias("missing"),
        F.count_if(F.col(label) == 1).alias("stunted"),
        F.count_if(F.col(label) == 0).alias("not_stunted"),
        F.mean(score).alias("haz_mean"),
        F.stddev_samp(score).alias("haz_sd"),
    ).select(
        "rows",
        "scored",
        "missing",
        "stunted",
        "not_stunted",
        F.coalesce(F.try_divide(F.col("stunted") * F.lit(100.0), F.col("scored")), F.lit(0.0)).alias("prevalence_pct"),
        "haz_mean",
        "haz_sd",
    )


def attrition_funnel(labelled: DataFrame, score: str = "haz_score") -> DataFrame:
    """Rows before, removed by and left after each cleaning rule, in rule order, from one scan.

    Each row is tagged with the first rule it fails; per-rule removals then
    give the running row counts.
    """
    lo, hi = presets.PLAUSIBLE_Z
    z = F.col(score)
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(z.isNull()).alias("r1"),
        F.count_if(z.isNotNull() & ((z < lo) | (z > hi))).alias("r2"),
    )
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("missing_target").alias("rule"), F.col("n").alias("rows_before"), F.col("r1").alias("removed")),
        F.struct(F.lit(2).alias("step"), F.lit("implausible_target").alias("rule"), (F.col("n") - F.col("r1")).alias("rows_before"), F.col("r2").alias("removed")),
    )
    return counts.select(F.inline(steps)).withColumn("rows_after", F.col("rows_before") - F.col("removed"))


def prevalence_by_age_sex(clean: DataFrame, label: str = "is_stunted") -> DataFrame:
    """Stunted share by child age in years and, separately, by recorded sex, in one pass."""
    grouped = clean.withColumn("_age", F.col("child_age").cast("bigint").cast("string")).groupingSets(
        [["_age"], ["child_gender"]], "_age", "child_gender"
    ).agg(
        F.count_if(F.col(label) == 1).alias("stunted"),
        F.count(F.lit(1)).alias("children"),
        F.grouping_id().alias("_gid"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 1, F.lit("age")).otherwise(F.lit("sex")).alias("dimension"),
        F.when(F.col("_gid") == 1, F.col("_age")).otherwise(F.col("child_gender")).alias("value"),
        "stunted",
        "children",
        (F.col("stunted") * F.lit(100.0) / F.col("children")).alias("prevalence_pct"),
    )
