"""Jobs around the scores in use: follow-up lists, drift of the inputs, and scores read as rates."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators.compare import distribution_distance
from growthkit.plans import requests, survey
from growthkit.sources.modules import read_table

STEPS = 10_000
"""Probabilities are read at four decimals, so there are at most 10,001 of them."""


def household_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: its scored requests, how many are at high risk, and what the latest one said.

    A household with very many requests is combined before the shuffle, as every group is.
    """
    named = read_table(spark, data_dir, "score_requests").groupBy("request_id").agg(F.min("hhid14").alias("hhid14")).where("hhid14 is not null")
    arrived = requests.valid_requests(spark, data_dir).select("request_id", "received_at")
    scored = requests.score_requests_batch(spark, data_dir).join(arrived, "request_id").join(named, "request_id")
    latest = F.max_by(F.struct("request_id", "risk_label"), F.struct("received_at", "request_id"))
    return scored.groupBy("hhid14").agg(
        F.count("*").alias("requests"), F.count_if(F.col("prediction") == 1).alias("high_risk"), F.max("probability").alias("top_probability"), latest.alias("latest"),
    ).select("hhid14", "requests", "high_risk", "top_probability", F.col("latest.request_id").alias("latest_request_id"), F.col("latest.risk_label").alias("latest_risk_label"))


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far the distributions of surveyed and scored children lie apart."""
    survey_rows, request_rows = survey.feature_frame(spark, data_dir), requests.valid_requests(spark, data_dir)
    found = distribution_distance(survey_rows, request_rows, presets.FEATURES)
    return found.select("feature", F.col("n_a").alias("survey_rows"), F.col("n_b").alias("request_rows"),
                        F.col("mean_a").alias("survey_mean"), F.col("mean_b").alias("request_mean"), "distance")


def risk_curve(scored: DataFrame, label: str) -> DataFrame:
    """Steps ``(first, risk)`` of the never-falling curve that lies closest to the labels.

    ``scored`` has ``step``, a probability in ten-thousandths. Rows are counted per step
    first, so the fit sees at most 10,001 rows.
    """
    shares = scored.groupBy("step").agg(F.avg(F.col(label).cast("double")).alias("share"), F.count("*").cast("double").alias("children"))
    points = VectorAssembler(inputCols=["step"], outputCol="at").transform(shares)
    fitted = IsotonicRegression(featuresCol="at", labelCol="share", weightCol="children").fit(points)
    steps = sorted((float(r), int(b)) for b, r in zip(fitted.boundaries.toArray(), fitted.predictions.toArray()))
    return scored.sparkSession.createDataFrame([(b, r) for r, b in steps], "first int, risk double").groupBy("risk").agg(F.min("first").alias("first"))


def calibrated_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's score, read as the share of surveyed children with such a score who were stunted."""

    def step(probability: Column) -> Column:
        return F.round(F.round(probability, 4) * STEPS).cast("int")

    surveyed = requests.bundle(spark, data_dir).score(survey.feature_frame(spark, data_dir)).select(step(F.col("probability")).alias("step"), presets.LABEL)
    scored = requests.score_requests_batch(spark, data_dir).select("request_id", "probability", step(F.col("probability")).alias("step"))
    if surveyed.isEmpty():
        return scored.select("request_id", "probability", F.lit(None).cast("double").alias("calibrated_risk"))
    curve = sorted((r["first"], r["risk"]) for r in risk_curve(surveyed, presets.LABEL).collect())
    starts, place, read = [first for first, _ in curve], 0, []
    for at in range(STEPS + 1):
        while place + 1 < len(starts) and starts[place + 1] <= at:
            place += 1
        read.append((at, float(curve[place][1])))
    # At most 10,001 rows.
    return scored.join(F.broadcast(spark.createDataFrame(read, "step int, calibrated_risk double")), "step").select("request_id", "probability", "calibrated_risk")
