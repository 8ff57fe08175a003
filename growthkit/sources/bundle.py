"""Scoring bundles: feature order, imputer, scaler, linear model and threshold.

A bundle is a handful of numbers per feature, so it lives on the driver like
any fitted model and enters plans as literals; scoring is then a plain column
expression inside whole-stage code generation. Bundles are saved as a
one-row JSON manifest written by Spark, so they can sit in any shared store
Spark can write to.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit import presets

DEFAULT_THRESHOLD = 0.5

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("impute_median", T.ArrayType(T.DoubleType())),
        T.StructField("center", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("coefficient", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class ScoringBundle:
    """A linear scorer over standardised, imputed features."""

    model_name: str
    model_version: str
    features: tuple[str, ...]
    impute_median: tuple[float | None, ...]
    center: tuple[float, ...]
    scale: tuple[float, ...]
    coefficient: tuple[float, ...]
    intercept: float
    threshold: float | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def decision_threshold(self) -> float:
        """The saved threshold, or 0.5 when none was saved."""
        return DEFAULT_THRESHOLD if self.threshold is None else float(self.threshold)

    # ------------------------------------------------------------ building

    @classmethod
    def from_coefficients(cls, table: DataFrame, model_name: str) -> "ScoringBundle":
        """Read one model's rows (one per feature, copies allowed) from a coefficient table."""
        rows = (
            table.filter(F.col("model_name") == model_name)
            .dropDuplicates(["model_name", "feature_idx"])
            .orderBy("feature_idx")
            .collect()
        )
        if not rows:
            raise KeyError(f"no coefficients for model {model_name!r}")
        t = rows[0]["threshold"]
        return cls(
            model_name=model_name,
            model_version=rows[0]["model_version"],
            features=tuple(r["feature"] for r in rows),
            impute_median=tuple(r["impute_median"] for r in rows),
            center=tuple(r["center"] for r in rows),
            scale=tuple(r["scale"] for r in rows),
            coefficient=tuple(r["coefficient"] for r in rows),
            intercept=float(rows[0]["intercept"]),
            threshold=None if t is None or t != t else float(t),
        )

    @staticmethod
    def model_names(table: DataFrame) -> list[str]:
        return [r[0] for r in table.select("model_name").distinct().orderBy("model_name").collect()]

    # ------------------------------------------------------------ storage

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the bundle as a one-row JSON manifest; an existing path is an error unless ``mode`` says otherwise."""
        d = asdict(self)
        d.pop("extra")
        row = {k: (list(v) if isinstance(v, tuple) else v) for k, v in d.items()}
        spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode(mode).json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringBundle":
        """Read a bundle written by :meth:`save`; a missing threshold means 0.5."""
        r = spark.read.schema(MANIFEST_SCHEMA).json(path).first()
        if r is None:
            raise FileNotFoundError(path)
        return cls(
            model_name=r["model_name"],
            model_version=r["model_version"],
            features=tuple(r["features"]),
            impute_median=tuple(r["impute_median"]),
            center=tuple(r["center"]),
            scale=tuple(r["scale"]),
            coefficient=tuple(r["coefficient"]),
            intercept=float(r["intercept"]),
            threshold=r["threshold"],
        )

    def to_json(self) -> str:
        d = asdict(self)
        d.pop("extra")
        return json.dumps(d)

    # ------------------------------------------------------------ scoring

    def standardized(self) -> dict[str, Column]:
        """``z_j = (coalesce(x_j, median_j) - center_j) / scale_j`` per feature."""
        out = {}
        for f, med, c, s in zip(self.features, self.impute_median, self.center, self.scale):
            x = F.col(f).cast("double")
            if med is not None:
                x = F.coalesce(x, F.lit(float(med)))
            out[f] = (x - F.lit(float(c))) / F.lit(float(s))
        return out

    def margin(self, z: dict[str, Column] | None = None) -> Column:
        """Log-odds: intercept plus the weighted standardised features."""
        z = z or self.standardized()
        total = F.lit(self.intercept)
        for f, w in zip(self.features, self.coefficient):
            total = total + F.lit(float(w)) * z[f]
        return total

    def score(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Add ``margin``, ``probability`` (unrounded) and ``prediction`` (p >= threshold)."""
        margin = self.margin()
        out = df.withColumn("margin", margin)
        out = out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        out = out.withColumn("prediction", (F.col("probability") >= F.lit(self.decision_threshold)).cast("int"))
        return out if keep is None else out.select(*keep, "margin", "probability", "prediction")

    def attributions(self, background: Background | None = None) -> Column:
        """Per-row array of (feature_idx, feature, value, phi) against a background; all zeros by default."""
        z = self.standardized()
        means = background.means if background else (0.0,) * len(self.features)
        return F.array(
            *[
                F.struct(
                    F.lit(i).alias("feature_idx"),
                    F.lit(f).alias("feature"),
                    z[f].alias("value"),
                    (F.lit(float(w)) * (z[f] - F.lit(mean) if mean else z[f])).alias("phi"),
                )
                for i, (f, w, mean) in enumerate(zip(self.features, self.coefficient, means))
            ]
        )


@dataclass(frozen=True)
class Background:
    """The average standardised features of the rows that scores are explained against."""

    features: tuple[str, ...]
    means: tuple[float, ...]

    @classmethod
    def fit(cls, bundle: ScoringBundle, rows: DataFrame) -> Background:
        """One pass over ``rows``; no rows give an all-zero background."""
        found = rows.agg(*[F.avg(z).alias(f) for f, z in bundle.standardized().items()]).first()
        return cls(bundle.features, tuple(found[f] or 0.0 for f in bundle.features))

    def base_value(self, bundle: ScoringBundle) -> float:
        """The log-odds of the average row."""
        return bundle.intercept + sum(w * m for w, m in zip(bundle.coefficient, self.means))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(list(zip(self.features, self.means)), "feature string, mean double").coalesce(1).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: tuple[str, ...] = presets.FEATURES) -> Background:
        """Read a background written by :meth:`save`, in the order of ``features``."""
        means = {r["feature"]: r["mean"] for r in spark.read.schema("feature string, mean double").json(path).collect()}
        return cls(tuple(features), tuple(means[f] for f in features))
