"""Child-growth arithmetic: age in months, posture correction and LMS z-scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.functions.codes import _col


def age_in_months(birth_y: Column | str, birth_m: Column | str, at_y: Column | str, at_m: Column | str) -> Column:
    """Whole months between two (year, month) pairs; days are ignored, may be negative."""
    return (F.lit(12) * (_col(at_y) - _col(birth_y)) + (_col(at_m) - _col(birth_m))).cast("int")


def adjust_for_posture(
    height: Column | str,
    age_months: Column | str,
    posture: Column | str,
    cutover: int = presets.POSTURE_CUTOVER_MONTHS,
    delta: float = presets.POSTURE_ADJUST_CM,
) -> Column:
    """Convert between lying length and standing height around ``cutover`` months.

    Under the cut-over a standing measurement gains ``delta`` cm; from it on a
    lying one loses ``delta``. Marks are matched case-sensitively. A null age
    or posture leaves the height unchanged.
    """
    h, a, p = _col(height), _col(age_months), _col(posture)
    return (
        F.when((a < cutover) & p.contains(presets.STANDING_MARK), h + F.lit(delta))
        .when((a >= cutover) & p.contains(presets.LYING_MARK), h - F.lit(delta))
        .otherwise(h)
    )


def lms_zscore(
    df: DataFrame,
    standard: DataFrame,
    value: str,
    age: str,
    sex: str,
    out: str = "z",
    digits: int = 4,
) -> DataFrame:
    """Attach the LMS z-score (Cole 1990) of ``value`` against a growth reference.

    ``standard`` has one row per (sex, age_months) with the Box-Cox power L,
    median M and coefficient of variation S. The score is
    ``((x / M) ** L - 1) / (L * S)``, which for L = 1 is ``(x - M) / (M * S)``,
    rounded to ``digits``. It is null when an input is null or NaN, or when the
    age falls outside the table. The reference is a fixed
    lookup of at most a few hundred rows, so it is broadcast.
    """
    ref = (
        standard.select(
            F.col("sex").alias("_lms_sex"),
            F.col("age_months").alias("_lms_age"),
            F.col("l").alias("_lms_l"),
            F.col("m").alias("_lms_m"),
            F.col("s").alias("_lms_s"),
        )
        .dropDuplicates(["_lms_sex", "_lms_age"])
    )
    joined = df.join(
        F.broadcast(ref),
        (F.col(sex) == F.col("_lms_sex")) & (F.col(age) == F.col("_lms_age")),
        "left",
    )
    x, l_, m, s = F.col(value), F.col("_lms_l"), F.col("_lms_m"), F.col("_lms_s")
    z = F.try_divide(F.pow(x / m, l_) - F.lit(1.0), l_ * s)
    z = F.when(~F.isnan(z), F.round(z, digits))
    return joined.withColumn(out, z).drop("_lms_sex", "_lms_age", "_lms_l", "_lms_m", "_lms_s")


def label_below(c: Column | str, cutoff: float = presets.LOW_HAZ_CUTOFF) -> Column:
    """1 when strictly below ``cutoff``, 0 otherwise; null stays null."""
    return (_col(c) < F.lit(cutoff)).cast("int")
