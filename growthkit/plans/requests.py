"""Scoring-request jobs: validation, batch scores, attributions and responses.

All request jobs start from each request's earliest arrival checked against
the input contract, and score with a saved bundle. Per-request work (scores,
attributions, top factors, waterfalls, responses) is row-local array and
column arithmetic: no shuffle beyond the one that deduplicates retries, so
the same expressions serve the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators import score as sc
from growthkit.session import stage_dir
from growthkit.sources.bundle import ScoringBundle
from growthkit.sources.modules import read_table

SERVING_MODEL = "lr_balanced"
LATE_AFTER_SECONDS = 3600


_BUNDLES: dict[tuple, ScoringBundle] = {}


def bundle(spark: SparkSession, data_dir: str, model_name: str = SERVING_MODEL) -> ScoringBundle:
    """The named bundle from the coefficient table, loaded once per table file version."""
    import os

    path = os.path.join(data_dir, "model_coefficients.parquet")
    try:
        stamp = os.stat(path).st_mtime_ns
    except OSError:
        stamp = None
    key = (os.path.abspath(path), stamp, model_name)
    if stamp is None or key not in _BUNDLES:
        _BUNDLES[key] = ScoringBundle.from_coefficients(read_table(spark, data_dir, "model_coefficients"), model_name)
    return _BUNDLES[key]


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request, checked; computed once per version of the request log and reused."""
    from growthkit.session import reuse_stage
    from growthkit.sources.modules import table_path

    return reuse_stage(
        spark,
        "checked_requests",
        [table_path(data_dir, "score_requests")],
        lambda: sc.validate_requests(read_table(spark, data_dir, "score_requests")),
    )


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_requests(spark, data_dir).filter("valid")


def quarantine_rejected(spark: SparkSession, data_dir: str) -> str:
    """Write the rejected requests with their errors to a new folder and return it."""
    folder = stage_dir(spark, "request_quarantine", data_dir)
    checked_requests(spark, data_dir).filter(~F.col("valid")).select("request_id", "received_at", "source", "errors").write.parquet(folder)
    return folder


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed features or rejection reasons per distinct request; rejects written to quarantine."""
    quarantine_rejected(spark, data_dir)
    return checked_requests(spark, data_dir).select("request_id", "received_at", "valid", "errors", *presets.FEATURES)


def request_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending source: distinct requests, valid, invalid, late and malformed."""
    checked = checked_requests(spark, data_dir)
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    malformed = (F.size("errors") == 1) & (F.element_at("errors", 1) == F.lit(sc.MALFORMED))
    return checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(malformed).alias("malformed"),
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the serving bundle."""
    return sc.score_batch(valid_requests(spark, data_dir), bundle(spark, data_dir))


def _attribution_array(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bundle(spark, data_dir)
    attrs = valid_requests(spark, data_dir).select(
        "request_id",
        b.attributions().alias("attrs"),
        F.lit(b.intercept).alias("base_value"),
    )
    return attrs.withColumn("ranked", sc.ranked_attributions(F.col("attrs")))


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (valid request, feature): standardised value, log-odds contribution and base value."""
    a = _attribution_array(spark, data_dir)
    return a.select("request_id", F.inline("attrs"), "base_value").select(
        "request_id", "feature_idx", "feature", "value", "phi", "base_value"
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features moving each valid request's score most, with direction and message."""
    a = _attribution_array(spark, data_dir)
    return a.select("request_id", F.inline(sc.top_factors(F.col("ranked"))))


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested JSON response per valid request."""
    b = bundle(spark, data_dir)
    valid = valid_requests(spark, data_dir)
    return responses(valid, b).select("request_id", "response")


def responses(valid: DataFrame, b: ScoringBundle) -> DataFrame:
    """Scores, risk labels and nested responses for checked valid requests (batch or stream)."""
    scored = b.score(valid.withColumn("_attrs", b.attributions())).withColumn("_ranked", sc.ranked_attributions(F.col("_attrs")))
    out = scored.select(
        "request_id",
        "received_at",
        "prediction",
        sc.risk_label("prediction").alias("risk_label"),
        F.round("probability", 4).alias("probability"),
        F.round(F.lit(b.decision_threshold), 4).alias("threshold"),
        F.lit(b.model_version).alias("model_version"),
        sc.top_factors(F.col("_ranked")).alias("_factors"),
    )
    return out.withColumn(
        "response", sc.response_json("prediction", "risk_label", "probability", "threshold", "model_version", "_factors")
    ).drop("_factors")


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute contribution over valid requests; top five marked."""
    b = bundle(spark, data_dir)
    z = b.standardized()
    valid = valid_requests(spark, data_dir)
    return importance_table(valid, b, z)


def importance_table(valid: DataFrame, b: ScoringBundle, z=None) -> DataFrame:
    """One aggregation of |phi| per feature over all rows, then a rank over the 18 results."""
    from pyspark.sql import Window

    z = z or b.standardized()
    means = valid.agg(*[F.avg(F.abs(F.lit(float(w)) * z[f])).alias(f) for f, w in zip(b.features, b.coefficient)])
    stack = F.array(*[F.struct(F.lit(i).alias("feature_idx"), F.lit(f).alias("feature"), F.col(f).alias("mean_abs_phi")) for i, f in enumerate(b.features)])
    long = means.select(F.inline(stack))
    w = Window.orderBy(F.col("mean_abs_phi").desc_nulls_last(), F.col("feature_idx"))
    ranked = long.withColumn("rank", F.row_number().over(w))
    return ranked.select("rank", "feature", "mean_abs_phi", (F.col("rank") <= 5).alias("is_top5"))


def attribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall steps from base value to log-odds per valid request."""
    a = _attribution_array(spark, data_dir)
    n = len(bundle(spark, data_dir).features)
    return sc.waterfall(a, "ranked", "base_value", n)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and contribution of each valid request for the 15 most important features."""
    ranks = global_feature_importance(spark, data_dir).filter(F.col("rank") <= 15).select("feature", "rank")
    attrs = linear_attributions(spark, data_dir)
    # At most one row per model feature, so broadcasting it is bounded.
    return attrs.join(F.broadcast(ranks), "feature", "inner").select("request_id", "feature", "rank", "value", "phi")


def explanation_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions cover every valid request and feature; local explanations and five top features exist."""
    from growthkit.operators.gates import gate_rows, join_one_row

    # A valid request has one row, so requests are counted within rows; the sets of names are few and bounded.
    a = _attribution_array(spark, data_dir)
    shape = a.agg(
        F.count(F.lit(1)).alias("v"),
        F.count_if(F.size("attrs") > 0).alias("r"),
        F.size(F.array_distinct(F.flatten(F.collect_set("attrs.feature")))).alias("f"),
        F.count_if(F.size(sc.top_factors(F.col("ranked"))) > 0).alias("l"),
    )
    top5 = global_feature_importance(spark, data_dir).agg(F.count_if("is_top5").alias("t"))
    one = join_one_row(shape, top5)
    shape_v = F.concat(F.col("r").cast("string"), F.lit(" x "), F.col("f").cast("string"))
    shape_e = F.concat(F.col("v").cast("string"), F.lit(f" x {len(presets.FEATURES)}"))
    return gate_rows(
        one,
        "explainability",
        [
            ("attribution_shape", shape_v == shape_e, shape_v, shape_e, "FAIL"),
            ("local_explanations", (F.col("l") == F.col("v")) & (F.col("v") > 0), F.col("l").cast("string"), F.col("v").cast("string"), "FAIL"),
            ("top5_features", F.col("t") == 5, F.col("t").cast("string"), F.lit("5"), "FAIL"),
        ],
    )


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fixed bundle, read it back and score valid requests with the reloaded copy."""
    table = read_table(spark, data_dir, "model_coefficients")
    valid = valid_requests(spark, data_dir)
    out = None
    for name in ScoringBundle.model_names(table):
        path = stage_dir(spark, f"bundle-{name}", data_dir)
        ScoringBundle.from_coefficients(table, name).save(spark, path)
        reloaded = ScoringBundle.load(spark, path)
        scored = reloaded.score(valid).select(
            F.lit(name).alias("model_name"), "request_id", "probability", "prediction"
        )
        out = scored if out is None else out.unionByName(scored)
    return out
