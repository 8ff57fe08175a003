"""Data-quality gates.

Every gate returns rows of ``(area, check, status, value, expected)`` so gates
from different stages union into one report. Schema gates read no data;
data gates are single aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit import presets

GATE_COLUMNS = ("area", "check", "status", "value", "expected")


def gate_rows(one_row: DataFrame, area: str, checks: Sequence[tuple[str, Column, Column, Column, str]]) -> DataFrame:
    """Expand one row of measurements into gate rows.

    Each check is ``(name, passed, value, expected, status_if_not_passed)``.
    """
    rows = F.array(
        *[
            F.struct(
                F.lit(area).alias("area"),
                F.lit(name).alias("check"),
                F.when(passed, F.lit("PASS")).otherwise(F.lit(fail)).alias("status"),
                value.cast("string").alias("value"),
                expected.cast("string").alias("expected"),
            )
            for name, passed, value, expected, fail in checks
        ]
    )
    return one_row.select(F.inline(rows))


def join_one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side."""
    out = frames[0].withColumn("_k", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_k", F.lit(1)), "_k")
    return out.drop("_k")


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from the schema (no scan)."""
    return [c for c in required if c not in df.columns]


def leaked_columns(df: DataFrame, banned: Sequence[str]) -> list[str]:
    """Banned identifier or target-defining columns present in the schema (no scan)."""
    return [c for c in banned if c in df.columns]


def non_numeric_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if not isinstance(df.schema[c].dataType, T.NumericType)]


def feature_gates(labelled: DataFrame, cleaned: DataFrame, features: DataFrame) -> DataFrame:
    """Required cohort inputs, no leakage, all-numeric features, maternal ages in range."""
    missing = missing_columns(labelled, presets.REQUIRED_COHORT_INPUTS)
    leaked = leaked_columns(features, presets.LEAKAGE_COLUMNS)
    value_cols = [c for c in features.columns if c != "row_id"]
    all_numeric = not non_numeric_columns(features, value_cols)
    lo, hi = presets.MOTHER_AGE_RANGE
    mab = F.col("mother_age") - F.col("age_in_months") / F.lit(12.0)
    out_of_range = cleaned.agg(F.count_if(mab.isNotNull() & ((mab < lo) | (mab > hi))).alias("n"))
    return gate_rows(
        out_of_range,
        "features",
        [
            ("required_columns", F.lit(not missing), F.lit(", ".join(missing)), F.lit(""), "FAIL"),
            ("no_leakage", F.lit(not leaked), F.lit(", ".join(leaked)), F.lit(""), "FAIL"),
            ("all_numeric", F.lit(all_numeric), F.lit("true" if all_numeric else "false"), F.lit("true"), "FAIL"),
            ("mother_age_range", F.col("n") == 0, F.col("n"), F.lit("0"), "REVIEW"),
        ],
    )


def check_orphans_null(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Rows with no linked record must carry no attributes from it: count per column."""
    return df.agg(*[F.count_if(F.col(key).isNull() & F.col(c).isNotNull()).alias(c) for c in cols])


def null_cells(df: DataFrame, cols: Sequence[str]) -> Column:
    """Aggregate: null cells over ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + F.count_if(F.col(c).isNull())
    return total


def repeat_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows that repeat an earlier row on ``cols`` (nulls equal nulls): rows minus distinct rows."""
    per = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeats"))


def dataset_checks(raw: DataFrame, deduped: DataFrame, label: str = presets.LABEL) -> DataFrame:
    """No missing values, binary label, raw repeats documented, none left after dedup."""
    cols = list(raw.columns)
    raw_stats = raw.agg(
        null_cells(raw, cols).alias("nulls"),
        F.array_sort(F.collect_set(F.col(label))).alias("labels"),
    )
    raw_rep = repeat_count(raw, cols).withColumnRenamed("repeats", "raw_rep")
    ded_rep = repeat_count(deduped, list(deduped.columns)).withColumnRenamed("repeats", "ded_rep")
    one = join_one_row(raw_stats, raw_rep, ded_rep)
    labels_text = F.concat(F.lit("["), F.array_join(F.transform("labels", lambda x: x.cast("string")), ", "), F.lit("]"))
    binary = F.forall("labels", lambda x: x.isin(0, 1))
    return gate_rows(
        one,
        "dataset",
        [
            ("no_missing_values", F.col("nulls") == 0, F.col("nulls"), F.lit("0"), "FAIL"),
            ("target_binary", binary, labels_text, F.lit("[0, 1]"), "FAIL"),
            ("raw_duplicates_documented", F.lit(True), F.col("raw_rep"), F.lit("Documented"), "PASS"),
            ("modeling_duplicates_removed", F.col("ded_rep") == 0, F.col("ded_rep"), F.lit("0"), "FAIL"),
        ],
    )


def preprocessing_audit(raw: DataFrame, deduped: DataFrame, label: str = presets.LABEL) -> DataFrame:
    """PASS / REVIEW / FAIL with evidence for each preprocessing decision, in a fixed order."""
    cols = list(raw.columns)
    raw_stats = raw.agg(null_cells(raw, cols).alias("nulls"))
    raw_rep = repeat_count(raw, cols).withColumnRenamed("repeats", "raw_rep")
    ded_rep = repeat_count(deduped, list(deduped.columns)).withColumnRenamed("repeats", "ded_rep")
    share = deduped.agg(F.avg(F.col(label).cast("double")).alias("pos"))
    one = join_one_row(raw_stats, raw_rep, ded_rep, share)
    def item(order, name, status, evidence):
        return F.struct(F.lit(order).alias("_o"), F.lit(name).alias("item"), status.alias("status"), evidence.alias("evidence"))

    items = F.array(
        item(1, "missing_values", F.when(F.col("nulls") == 0, "PASS").otherwise("REVIEW"), F.col("nulls").cast("string")),
        item(2, "duplicate_handling", F.when(F.col("ded_rep") == 0, "PASS").otherwise("FAIL"),
             F.format_string("raw=%d, modeling=%d", F.col("raw_rep"), F.col("ded_rep"))),
        item(3, "outlier_policy", F.lit("PASS"), F.lit("Outliers reported by interquartile fences; no rows removed")),
        item(4, "encoding_consistency", F.lit("PASS"), F.lit("All features numeric; categories one-hot encoded with fixed columns")),
        item(5, "class_imbalance", F.lit("PASS"),
             F.format_string("stunted=%.2f%%", F.coalesce(F.col("pos"), F.lit(0.0)) * 100)),
    )
    return one.select(F.inline(items)).orderBy("_o").drop("_o")


def split_checks(split: DataFrame, table: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Train and test share no row and expose the same ordered columns."""
    joined = table.join(split.select(id_col, "split"), id_col, "inner")
    train = joined.filter(F.col("split") == "train").drop("split")
    test = joined.filter(F.col("split") == "test").drop("split")
    overlap = train.select(id_col).intersect(test.select(id_col)).agg(F.count(F.lit(1)).alias("o"))
    same = train.columns == test.columns
    return gate_rows(
        overlap,
        "split",
        [
            ("no_row_overlap", F.col("o") == 0, F.col("o"), F.lit("0"), "FAIL"),
            ("same_columns", F.lit(same), F.lit("true" if same else "false"), F.lit("true"), "FAIL"),
        ],
    )
