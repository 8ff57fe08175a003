"""The streaming scorer equals the batch jobs, across batches, retries and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators import score as sc
from growthkit.plans import requests
from growthkit.sources.bundle import ScoringBundle
from growthkit.sources.modules import read_table
from growthkit.streaming.scoring import read_output, read_quarantine, start_scoring_stream, state_on_disk


def _payload(i: int) -> str:
    # Made-up request payloads for the test.
    doc = {f: (i + k) % 2 for k, f in enumerate(presets.FEATURES)}
    doc["mother_height_cm"] = 145.0 + i
    doc["mother_age_at_birth"] = 20.5 + i
    return json.dumps(doc)


def test_stream_matches_batch_with_retries_and_restart(spark, sf001):
    t0 = dt.datetime(2026, 2, 1, 8, 0, 0)
    rows = []
    for i in range(12):
        rows.append((1000 + i, "site-a", "0100001", t0, t0 + dt.timedelta(minutes=i), _payload(i)))
    rows.append((1003, "site-a", "0100001", t0, t0 + dt.timedelta(minutes=30), _payload(3)))  # retry, later
    rows.append((1020, "site-b", "0100002", t0, t0 + dt.timedelta(minutes=31), '{"child_gender": 1'))  # cut-off JSON
    rows.append((1007, "site-a", "0100001", t0, t0 + dt.timedelta(minutes=40), _payload(7)))  # retry in the second part
    schema = "request_id long, source string, hhid14 string, sent_at timestamp_ntz, received_at timestamp_ntz, payload string"
    log = spark.createDataFrame(rows, schema)
    run = tempfile.mkdtemp(prefix="growthkit-stream-", dir="/tmp")
    landing, out, bad, ckpt = (os.path.join(run, p) for p in ("landing", "out", "bad", "ckpt"))
    b = ScoringBundle.from_coefficients(read_table(spark, sf001, "model_coefficients"), "lr_balanced")
    first_part = log.filter(F.col("received_at") < F.lit(t0 + dt.timedelta(minutes=35)))
    for k in range(3):
        first_part.filter(F.col("request_id") % 3 == k).coalesce(1).write.mode("append").parquet(landing)
    start_scoring_stream(spark, landing, b, out, bad, ckpt, files_per_batch=1).awaitTermination()
    log.filter(F.col("received_at") >= F.lit(t0 + dt.timedelta(minutes=35))).coalesce(1).write.mode("append").parquet(landing)
    start_scoring_stream(spark, landing, b, out, bad, ckpt, files_per_batch=1).awaitTermination()
    got = {r["request_id"]: r for r in read_output(spark, out).collect()}
    assert sorted(got) == list(range(1000, 1012))
    valid = sc.validate_requests(log).filter("valid")
    want = {r["request_id"]: r for r in requests.responses(valid, b).collect()}
    for rid, r in got.items():
        w = want[rid]
        assert json.loads(r["response"]) == json.loads(w["response"])
        assert r["prediction"] == w["prediction"] and r["probability"] == w["probability"]
        assert r["received_at"] == w["received_at"]
    quarantined = [r["request_id"] for r in read_quarantine(spark, bad).collect()]
    assert quarantined == [1020]


def test_state_has_no_more_parts_than_cores(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        with state_on_disk(spark):
            assert int(spark.conf.get(key)) == spark.sparkContext.defaultParallelism
        assert spark.conf.get(key) == "200"
    finally:
        spark.conf.set(key, before)
