"""Survey jobs: ingest, link, target and features, each a function of ``(spark, data_dir)``.

Jobs whose output later stages build on (the cohort, the labelled and
cleaned cohort, the feature table) are written to the shared checkpoint
folder and read back, which both keeps the stage for reuse and cuts the
lineage back to the raw modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators.link import check_same_count, key_duplicates
from growthkit.plans import cohort as cohort_plan
from growthkit.plans import features as feature_plan
from growthkit.plans import target as target_plan
from growthkit.session import reuse_stage, stage_dir, write_and_measure, write_and_reload
from growthkit.sources.modules import SURVEY_MODULES, Modules, quarantine_reason, read_module, table_path
from growthkit.functions.codes import normalize_id, parse_code


class OrphanAttributes(RuntimeError):
    """Children without a mother carry maternal attributes."""


# ---------------------------------------------------------------- ingest

def ingest_survey_modules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land each survey module as a typed table with canonical person ids.

    Each module's schema is checked against its declaration (a drifted file
    is rejected). Rows whose household id is not seven digits, or whose
    person id is present but not a plain number, go to a quarantine table
    with the module name and reason; all other rows, repeats included, are
    landed. Each run lands into its own new folder, inside ``out_dir`` if given, whose
    name begins with the time of the run. The newest one is current, so a rerun
    replaces an earlier landing without appending to it or deleting it. Returns the row
    counts per module.
    """
    new_run = stage_dir(spark, "landed", data_dir)
    out_dir = f"{out_dir}/{new_run.rpartition('/')[2]}" if out_dir else new_run
    counts = []
    quarantine_paths = []
    for name in SURVEY_MODULES:
        df = read_module(spark, data_dir, name)
        df = df.withColumn("_reason", quarantine_reason(df))
        landed_path, bad_path = f"{out_dir}/{name}", f"{out_dir}/_quarantine/{name}"
        df.filter(F.col("_reason").isNull()).drop("_reason").write.parquet(landed_path)
        df.filter(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("module"),
            F.col("src_row"),
            F.col("_reason").alias("reason"),
            F.to_json(F.struct(*[c for c in df.columns if c != "_reason"])).alias("record"),
        ).write.parquet(bad_path)
        quarantine_paths.append(bad_path)
        # Counting the written tables reads no columns, so the module is scanned twice in all.
        landed = spark.read.parquet(landed_path).count()
        bad = spark.read.parquet(bad_path).count()
        counts.append((name, landed + bad, bad, landed))
    report = spark.createDataFrame(counts, "module string, rows_read bigint, rows_quarantined bigint, rows_landed bigint")
    return write_and_reload(report, f"{out_dir}/_counts")


# ---------------------------------------------------------------- link

def household_amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine amenity flags per household from its first household and dwelling rows."""
    m = Modules(spark, data_dir)
    return cohort_plan.household_amenity_flags(m["b2_kr"], m["bk_krk"])


COHORT_INPUTS = ("bk_ar1", "b5_cov", "b4_cov", "b4_ch1", "bus_us", "b2_kr", "bk_krk")
TARGET_INPUTS = (*COHORT_INPUTS, "b5_time", "growth_standard")


def _inputs(data_dir: str, names) -> list[str]:
    return [table_path(data_dir, n) for n in names]


def cohort_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The child cohort, computed once per version of its input modules and reused."""
    return reuse_stage(spark, "cohort", _inputs(data_dir, COHORT_INPUTS), lambda: cohort_plan.build_cohort(Modules(spark, data_dir)))


def build_child_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link children aged 0-4 to relatives and household; checked and written.

    Fails if linking changed the number of child rows or if a child without
    a mother carries maternal attributes. Writes the cohort and its match
    rate next to it.
    """
    m = Modules(spark, data_dir)
    out = stage_dir(spark, "cohort", data_dir)
    cohort, orphans = write_and_measure(cohort_plan.build_cohort(m), out, rows=F.count(F.lit(1)), **cohort_plan.orphan_violations())
    check_same_count(cohort_plan.young_children(m).count(), orphans.pop("rows"), "child cohort")
    if any(orphans.values()):
        raise OrphanAttributes(f"maternal attributes without a mother: {orphans}")
    cohort_plan.match_rate(cohort).write.parquet(out + "-match_rate")
    return cohort


def mother_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with and without a linked mother."""
    return cohort_plan.match_rate(cohort_frame(spark, data_dir))


def link_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup, how many keys repeat and would multiply rows if joined unreduced."""
    m = Modules(spark, data_dir)
    links = [
        ("roster", m["bk_ar1"], ["hhid14", "pid14"]),
        ("woman", m["b4_cov"], ["hhid14", "pid14"]),
        ("pregnancy", m["b4_ch1"].withColumn("_line", parse_code("ch07_id")), ["hhid14", "pid14", "_line"]),
        ("height", m["bus_us"], ["pidlink_norm"]),
        ("interview", m["b5_time"], ["pidlink_norm"]),
        ("child", m["b5_cov"], ["pidlink_norm"]),
        ("household", m["b2_kr"], ["hhid14"]),
        ("dwelling", m["bk_krk"], ["hhid14"]),
    ]
    out = None
    for name, df, keys in links:
        one = key_duplicates(df, keys, name)
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- target

def labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort with the height-for-age target, computed once per input version and reused."""
    m = Modules(spark, data_dir)
    return reuse_stage(
        spark, "labelled", _inputs(data_dir, TARGET_INPUTS), lambda: target_plan.add_target(cohort_frame(spark, data_dir), m)
    )


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled cohort (all cohort columns), as a lazy plan."""
    return target_plan.clean_target(labelled_frame(spark, data_dir))


def construct_haz_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add age in months, height, z-score and label to every cohort child; checked and written."""
    m = Modules(spark, data_dir)
    cohort = build_child_cohort(spark, data_dir)
    labelled, seen = write_and_measure(target_plan.add_target(cohort, m), stage_dir(spark, "labelled", data_dir), rows=F.count(F.lit(1)))
    check_same_count(cohort.count(), seen["rows"], "labelled cohort")
    return labelled.select(*target_plan.TARGET_OUTPUT)


def clean_haz_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop children with a missing or implausible z-score; written with its attrition and prevalence reports."""
    labelled = labelled_frame(spark, data_dir)
    out = stage_dir(spark, "cleaned", data_dir)
    cleaned = write_and_reload(target_plan.clean_target(labelled), out)
    target_plan.attrition_funnel(labelled).write.parquet(out + "-attrition")
    target_plan.prevalence_by_age_sex(cleaned).write.parquet(out + "-prevalence")
    return cleaned.select(*target_plan.TARGET_OUTPUT)


def low_haz_prevalence_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned children below the cut-off, by age in years and by sex."""
    return target_plan.prevalence_by_age_sex(clean_frame(spark, data_dir))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, prevalence, mean and spread of the raw z-score target."""
    return target_plan.target_summary(labelled_frame(spark, data_dir))


def cleaning_attrition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each target-cleaning rule, in order."""
    return target_plan.attrition_funnel(labelled_frame(spark, data_dir))


def low_haz_by_household_amenity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence among cleaned children by each household flag value (null as its own group)."""
    clean = clean_frame(spark, data_dir)
    flags = list(presets.HOUSEHOLD_MODEL_FLAGS)
    long = clean.select(presets.LABEL, *flags).unpivot(presets.LABEL, flags, "flag", "value")
    return long.groupBy("flag", "value").agg(
        F.count(F.lit(1)).alias("children"),
        F.count_if(F.col(presets.LABEL) == 1).alias("stunted"),
    ).withColumn("prevalence_pct", F.col("stunted") * F.lit(100.0) / F.col("children"))


# ---------------------------------------------------------------- features

def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table (row_id, 18 features, label), computed once per input version and reused."""
    return reuse_stage(
        spark, "features", _inputs(data_dir, TARGET_INPUTS), lambda: feature_plan.build_features(clean_frame(spark, data_dir))
    )


def build_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode cleaned children into the feature table; gated and written.

    Before rows are dropped, the per-column missing report is written; the
    required-column, leakage, numeric-type and maternal-age gates are
    written beside the table.
    """
    from growthkit.operators.gates import feature_gates

    cleaned = clean_frame(spark, data_dir)
    out = stage_dir(spark, "features", data_dir)
    feature_plan.missing_report(feature_plan.encode_features(cleaned)).write.parquet(out + "-missing")
    features = write_and_reload(feature_plan.build_features(cleaned), out)
    feature_gates(labelled_frame(spark, data_dir), cleaned, features).write.parquet(out + "-gates")
    return features


def feature_table_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required inputs, leakage, numeric types and maternal-age range of the feature table."""
    from growthkit.operators.gates import feature_gates

    cleaned = clean_frame(spark, data_dir)
    return feature_gates(labelled_frame(spark, data_dir), cleaned, feature_plan.build_features(cleaned))


def lumped_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antenatal-care place counts by class: eight most frequent places, the rest as Other."""
    from growthkit.operators.profile import lump_categories

    return lump_categories(clean_frame(spark, data_dir), "anc_location", presets.LABEL, top=8)
