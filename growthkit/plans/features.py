"""Model features: the 18 numeric inputs and the label, from the cleaned cohort.

Order matters and follows the survey workflow: null the "no answer" labels,
derive the mother's age at birth, encode, drop incomplete rows, fill
employment, cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.functions.codes import labelled_code
from growthkit.functions.encode import (
    age_at_event,
    below_flag,
    invert_groups,
    map_values,
    membership_flag,
    outside_flag,
    presence_flag,
)
from growthkit.operators.clean import drop_missing, null_sentinels

FEATURE_TABLE_COLUMNS: tuple[str, ...] = ("row_id", *presets.FEATURES, presets.LABEL)


def encode_features(labelled: DataFrame) -> DataFrame:
    """All 18 features and the label (plus ``row_id``), before incomplete rows are dropped."""
    text_cols = ["child_gender", "mother_education_level", "mother_employment_status", "anc_location", "delivery_insurance"]
    df = null_sentinels(labelled, text_cols)
    mab = age_at_event("mother_age", "age_in_months")
    education = map_values(labelled_code("mother_education_level"), {float(k): v for k, v in invert_groups(presets.EDUCATION_LEVELS).items()})
    working = F.when(F.col("mother_employment_status").isNull(), F.lit(0)).otherwise(
        F.coalesce(membership_flag(labelled_code("mother_employment_status"), [float(v) for v in presets.WORKING_CODES]), F.lit(0))
    )
    care = map_values(
        labelled_code("anc_location"),
        {float(k): v for k, v in invert_groups(presets.CARE_GROUPS).items()},
        presets.CARE_GROUP_DEFAULT,
    )
    cols = {
        "row_id": F.col("child_src_row"),
        "child_gender": map_values(F.col("child_gender"), presets.GENDER_CODES),
        "mother_education_level": education,
        "mother_employment_status": working,
        "mother_height_cm": F.col("mother_height_cm"),
        **{f: F.col(f) for f in presets.HOUSEHOLD_MODEL_FLAGS},
        "mother_age_at_birth": mab,
        "is_teenage_mother": below_flag(mab, presets.TEENAGE_BELOW),
        "is_high_risk_mother_age": outside_flag(mab, presets.HIGH_RISK_BELOW, presets.HIGH_RISK_ABOVE),
        "has_delivery_insurance": presence_flag("delivery_insurance"),
        **{col: (care == F.lit(group)).cast("int") for col, group in presets.CARE_COLUMNS},
        presets.LABEL: F.col(presets.LABEL),
    }
    out = df.select(*[v.alias(k) for k, v in cols.items()])
    casts = {c: F.col(c).cast("double" if c in presets.DOUBLE_FEATURES else "int") for c in presets.FEATURES}
    casts["row_id"] = F.col("row_id").cast("bigint")
    casts[presets.LABEL] = F.col(presets.LABEL).cast("int")
    return out.withColumns(casts)


def build_features(labelled: DataFrame) -> DataFrame:
    """The model-ready feature table: complete rows only, columns in model order."""
    return drop_missing(encode_features(labelled), presets.CRITICAL_FEATURES).select(*FEATURE_TABLE_COLUMNS)


def missing_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column, plus the row total, from one aggregation."""
    cols = cols or df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot("_rows", cols, "column_name", "missing_count")
    return long.select(
        "column_name",
        "missing_count",
        F.coalesce(F.round(F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("_rows")), 2), F.lit(0.0)).alias("missing_pct"),
        F.col("_rows").alias("rows"),
    )
