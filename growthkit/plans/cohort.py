"""Linking the survey modules into one row per young child.

The whole link is one lazy plan: every lookup side is first reduced to one
row per key (the first row in file order), so each left join keeps the child
row count by construction. Joins on person keys spread evenly, since children
without a mother get join keys of their own; the join on the
household key meets the collective household's hot key, which adaptive
execution splits (or broadcasts when the household side is measured small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.functions.codes import normalize_id, parse_code
from growthkit.functions.encode import recode_binary
from growthkit.operators.clean import first_per_key
from growthkit.operators.link import spread_nulls
from growthkit.sources.modules import Modules

COHORT_COLUMNS: tuple[str, ...] = (
    "child_src_row",
    "household_id",
    "child_id",
    "child_unique_id",
    "child_age",
    "child_gender",
    "ar11",
    "mother_pid14",
    "mother_pidlink",
    "mother_age",
    "anc_location",
    "delivery_insurance",
    "mother_education_level",
    "mother_employment_status",
    "mother_height_cm",
    "improved_water",
    "improved_sanitation",
    "home_ownership",
    "has_electricity",
    "has_refrigerator",
    "has_tv",
    "quality_floor",
    "quality_wall",
    "quality_roof",
)

AMENITY_FLAGS: tuple[str, ...] = tuple(presets.AMENITY_RULES)


def _module_flags(df: DataFrame, module: str) -> DataFrame:
    first = first_per_key(df, ["hhid14"])
    flags = {
        flag: recode_binary(raw, ones, zeros, nulls)
        for flag, (mod, raw, ones, zeros, nulls) in presets.AMENITY_RULES.items()
        if mod == module
    }
    return first.select("hhid14", *[v.alias(k) for k, v in flags.items()])


def household_amenity_flags(b2_kr: DataFrame, bk_krk: DataFrame) -> DataFrame:
    """Nine 0/1 amenity flags per household found in either household module.

    Each module contributes its household's first row; a household missing
    from a module gets nulls for that module's flags.
    """
    kr = _module_flags(b2_kr, "b2_kr")
    krk = _module_flags(bk_krk, "bk_krk")
    out = kr.join(krk, "hhid14", "full")
    return out.select("hhid14", *AMENITY_FLAGS)


def young_children(m: Modules) -> DataFrame:
    """The child records aged 0-4; the files' own statistics spare reading the rest."""
    return m.where("b5_cov", F.col("age").between(*presets.COHORT_AGE_RANGE))


def build_cohort(m: Modules) -> DataFrame:
    """One row per child record aged 0-4, with mother, pregnancy, height and household attributes."""
    children = young_children(m).select(
        F.col("src_row").alias("child_src_row"),
        F.col("hhid14").alias("household_id"),
        F.col("pid14").alias("child_id"),
        F.col("pidlink").alias("child_unique_id"),
        F.col("age").alias("child_age"),
        F.col("sex").alias("child_gender"),
    )

    roster = m["bk_ar1"]
    # Pointer to the mother's roster line: first roster row of the child.
    pointer = first_per_key(roster.select("src_row", "hhid14", "pid14", "ar11"), ["hhid14", "pid14"]).select(
        F.col("hhid14").alias("_p_hh"), F.col("pid14").alias("_p_pid"), "ar11"
    )
    # Mother: first adult-woman record on the pointed-to line.
    women = first_per_key(m["b4_cov"].select("src_row", "hhid14", "pid14", "pidlink", "age"), ["hhid14", "pid14"]).select(
        F.col("hhid14").alias("_w_hh"),
        F.col("pid14").alias("mother_pid14"),
        F.col("pidlink").alias("mother_pidlink"),
        F.col("age").alias("mother_age"),
    )
    # Schooling and activity: first roster row of the mother's canonical person id.
    schooling = first_per_key(
        roster.filter(F.col("pidlink_norm").isNotNull()).select("src_row", "pidlink_norm", "ar16", "ar15c"),
        ["pidlink_norm"],
    ).select(
        F.col("pidlink_norm").alias("_s_pid"),
        F.col("ar16").alias("mother_education_level"),
        F.col("ar15c").alias("mother_employment_status"),
    )
    # Pregnancy that produced this child: mother's record whose child line equals the child's.
    history = m["b4_ch1"].withColumn("_line", parse_code("ch07_id"))
    pregnancy = first_per_key(
        history.filter(F.col("_line").isNotNull()).select("src_row", "hhid14", "pid14", "_line", "ch19a", "ch20gb"),
        ["hhid14", "pid14", "_line"],
    ).select(
        F.col("hhid14").alias("_c_hh"),
        F.col("pid14").alias("_c_mother"),
        F.col("_line").alias("_c_line"),
        F.col("ch19a").alias("anc_location"),
        F.col("ch20gb").alias("delivery_insurance"),
    )
    # Mother's height: first measurement in the adult range.
    hlo, hhi = presets.ADULT_HEIGHT_RANGE
    heights = first_per_key(
        m["bus_us"].filter(F.col("pidlink_norm").isNotNull() & F.col("us04").between(hlo, hhi)).select(
            "src_row", "pidlink_norm", "us04"
        ),
        ["pidlink_norm"],
    ).select(F.col("pidlink_norm").alias("_h_pid"), F.col("us04").alias("mother_height_cm"))

    flags = household_amenity_flags(m["b2_kr"], m["bk_krk"]).withColumnRenamed("hhid14", "_f_hh")

    c = children.join(
        pointer,
        (F.col("household_id") == F.col("_p_hh")) & (F.col("child_id") == F.col("_p_pid")),
        "left",
    )
    c = c.join(women, (F.col("household_id") == F.col("_w_hh")) & (F.col("ar11") == F.col("mother_pid14")), "left")
    c = c.withColumn("_mother_key", spread_nulls(normalize_id("mother_pidlink"), F.col("child_src_row")))
    c = c.join(schooling, F.col("_mother_key") == F.col("_s_pid"), "left")
    c = c.join(heights, F.col("_mother_key") == F.col("_h_pid"), "left")
    c = c.join(
        pregnancy,
        (F.col("household_id") == F.col("_c_hh"))
        & (F.col("mother_pid14") == F.col("_c_mother"))
        & (F.col("child_id").cast("double") == F.col("_c_line")),
        "left",
    )
    c = c.join(flags, F.col("household_id") == F.col("_f_hh"), "left")
    return c.select(*COHORT_COLUMNS)


def match_rate(cohort: DataFrame, col: str = "mother_pidlink") -> DataFrame:
    """Rows, rows with a linked record in ``col``, rows without, and the matched share."""
    return cohort.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(col).alias("matched"),
        F.count_if(F.col(col).isNull()).alias("unmatched"),
    ).withColumn(
        "match_pct",
        F.coalesce(F.try_divide(F.col("matched") * F.lit(100.0), F.col("total")), F.lit(0.0)),
    )


def orphan_violations() -> dict[str, Column]:
    """Aggregates over a cohort: children with no mother who still carry maternal attributes, per attribute."""
    maternal = ["mother_age", "mother_education_level", "mother_employment_status", "mother_height_cm",
                "anc_location", "delivery_insurance"]
    orphan = F.col("mother_pidlink").isNull()
    return {c: F.count_if(orphan & F.col(c).isNotNull()) for c in maternal}
