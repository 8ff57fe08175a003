"""Declared schemas of the survey modules and reference tables, and their readers.

Every table is read with its declared schema after checking the file's own
schema against it, so a module whose columns or types have drifted is
rejected instead of being coerced silently. The check reads only Parquet
footers; the scan itself keeps Catalyst's column pruning and filter pushdown.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.functions.codes import nan_to_null, normalize_id


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name type, name type"`` to a nullable StructType (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SURVEY_MODULES: dict[str, T.StructType] = {
    "bk_ar1": _schema(
        "src_row bigint, hhid14 string, pid14 int, pidlink string, ar11 int, ar16 string, ar15c string"
    ),
    "b5_cov": _schema(
        "src_row bigint, hhid14 string, pid14 int, pidlink string, age double, sex string, "
        "dob_mth string, dob_yr string"
    ),
    "b4_cov": _schema("src_row bigint, hhid14 string, pid14 int, pidlink string, age double"),
    "b4_ch1": _schema(
        "src_row bigint, hhid14 string, pid14 int, ch_no int, ch07_id string, ch19a string, ch20gb string"
    ),
    "bus_us": _schema("src_row bigint, hhid14 string, pidlink string, us04 double, us05 string"),
    "b5_time": _schema("src_row bigint, pidlink string, ivwday int, ivwmth int, ivwyr int"),
    "b2_kr": _schema(
        "src_row bigint, hhid14 string, kr03 double, kr11 double, kr13 double, kr20 double, "
        "kr23 double, kr24a double"
    ),
    "bk_krk": _schema("src_row bigint, hhid14 string, krk08 double, krk09 double, krk10 double"),
}

REFERENCE_TABLES: dict[str, T.StructType] = {
    "growth_standard": _schema("sex int, age_months int, l double, m double, s double"),
    "model_coefficients": _schema(
        "model_name string, model_version string, feature_idx int, feature string, coefficient double, "
        "intercept double, threshold double, impute_median double, center double, scale double"
    ),
    "score_requests": _schema(
        "request_id bigint, source string, hhid14 string, sent_at timestamp_ntz, "
        "received_at timestamp_ntz, payload string"
    ),
    "predictions": _schema(
        "record_id bigint, model_name string, split string, label int, probability double"
    ),
    "survey_labels": _schema("module string, column_name string, label string"),
    "tree_nodes": _schema(
        "model_name string, model_version string, link string, base_score double, threshold double, tree_id int, "
        "tree_weight double, node_id int, left_child int, right_child int, feature_idx int, split double, value double, cover double"
    ),
}

ALL_TABLES: dict[str, T.StructType] = {**SURVEY_MODULES, **REFERENCE_TABLES}

# Seven-digit household identifier.
HOUSEHOLD_ID_PATTERN = r"^[0-9]{7}\z"


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declared one."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    # Parquet timestamps written without a zone read back as either timestamp
    # type depending on the writer; both hold the same instants here.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, stamps) and isinstance(declared, stamps):
        return True
    return found == declared


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match exactly (in any order)."""
    got = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    wrong = sorted(n for n in set(want) & set(got) if not _same_type(got[n], want[n]))
    if missing or extra or wrong:
        parts = []
        if missing:
            parts.append(f"missing {missing}")
        if extra:
            parts.append(f"unexpected {extra}")
        if wrong:
            parts.append("retyped " + ", ".join(f"{n}: {got[n].simpleString()}" for n in wrong))
        raise SchemaMismatch(f"{name}: " + "; ".join(parts))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, clean_nan: bool = True, where: Column | None = None) -> DataFrame:
    """Read one declared table, rejecting schema drift and turning NaN into null.

    ``where`` is a condition on the stored columns, in which a NaN is greater than any
    number. It is applied first, so that it reaches the files.
    """
    declared = ALL_TABLES[name]
    path = table_path(data_dir, name)
    found = spark.read.parquet(path).schema
    check_schema(found, declared, name)
    df = spark.read.parquet(path).select(*declared.fieldNames())
    if where is not None:
        df = df.where(where)
    if clean_nan:
        doubles = [f.name for f in declared.fields if isinstance(f.dataType, T.DoubleType)]
        if doubles:
            df = df.withColumns({c: nan_to_null(c) for c in doubles})
    return df


def read_module(spark: SparkSession, data_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """Read a survey module and add ``pidlink_norm`` where it has ``pidlink``."""
    df = read_table(spark, data_dir, name, where=where)
    if "pidlink" in df.columns:
        df = df.withColumn("pidlink_norm", normalize_id("pidlink"))
    return df


class Modules:
    """Lazily read survey modules and reference tables of one data folder.

    Each table is read at most once per instance, so a plan that uses a module
    in several places scans it once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in SURVEY_MODULES:
                self._cache[name] = read_module(self.spark, self.data_dir, name)
            else:
                self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def where(self, name: str, condition: Column) -> DataFrame:
        """The rows of a survey module whose stored columns meet a condition."""
        return read_module(self.spark, self.data_dir, name, condition)


def quarantine_reason(df: DataFrame) -> Column:
    """Why a module row cannot be landed, or null when it can."""
    reasons = []
    if "hhid14" in df.columns:
        reasons.append(
            F.when(
                F.col("hhid14").isNull() | ~F.col("hhid14").rlike(HOUSEHOLD_ID_PATTERN),
                F.lit("hhid14 is not 7 digits"),
            )
        )
    if "pidlink" in df.columns:
        reasons.append(
            F.when(
                F.col("pidlink").isNotNull() & F.col("pidlink_norm").isNull(),
                F.lit("pidlink is not a plain number"),
            )
        )
    return F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
