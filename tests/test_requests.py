"""Scoring-request jobs against DuckDB's JSON functions, plus contract edge cases."""

from __future__ import annotations

import json

import pytest

from comparing import assert_same_rows, duck
from growthkit import presets
from growthkit.operators import score as sc
from growthkit.plans import requests, requests_sql

CASES = [
    (requests.validate_score_requests, requests_sql.VALIDATE_SCORE_REQUESTS_SQL),
    (requests.request_validation_summary, requests_sql.REQUEST_VALIDATION_SUMMARY_SQL),
    (requests.score_requests_batch, requests_sql.SCORE_REQUESTS_BATCH_SQL),
    (requests.linear_attributions, requests_sql.LINEAR_ATTRIBUTIONS_SQL),
    (requests.top_risk_factors, requests_sql.TOP_RISK_FACTORS_SQL),
    (requests.global_feature_importance, requests_sql.GLOBAL_FEATURE_IMPORTANCE_SQL),
    (requests.attribution_waterfall, requests_sql.ATTRIBUTION_WATERFALL_SQL),
    (requests.attribution_summary, requests_sql.ATTRIBUTION_SUMMARY_SQL),
    (requests.explanation_coverage_check, requests_sql.EXPLANATION_COVERAGE_CHECK_SQL),
    (requests.model_bundle_roundtrip, requests_sql.MODEL_BUNDLE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    cols, rows = duck(data_dir, sql)
    assert_same_rows(query(spark, data_dir), cols, rows, tol=1e-9)


def test_responses_parse_to_same_json(spark, sf001):
    cols, rows = duck(sf001, requests_sql.PREDICTION_RESPONSES_SQL)
    want = {r[0]: json.loads(r[1]) for r in rows}
    got = {r["request_id"]: json.loads(r["response"]) for r in requests.prediction_responses(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, doc in got.items():
        w = want[k]
        assert doc["recommendations"] == [] and doc["explanation"]["method"] == "SHAP"
        assert [f["feature"] for f in doc["explanation"]["top_factors"]] == [f["feature"] for f in w["explanation"]["top_factors"]]
        for key in ("prediction", "risk_label", "probability", "threshold", "model_version"):
            assert doc[key] == w[key]


def test_contract_edge_cases(spark):
    # Made-up payloads for the test: a good one, then one fault at a time.
    good = {f: 1 for f in presets.FEATURES}
    good["mother_height_cm"] = 150.5
    cases = {
        1: json.dumps(good),
        2: json.dumps({**good, "child_gender": "1"}),
        3: json.dumps({**good, "child_gender": 0.5}),
        4: json.dumps({**good, "child_gender": "tall"}),
        5: json.dumps({k: v for k, v in good.items() if k != "has_tv"}),
        6: json.dumps({**good, "has_tv": None}),
        7: json.dumps(good)[:-5],
        8: "[1, 2]",
        9: json.dumps({**good, "child_gender": "-1"}),
        10: json.dumps({**good, "child_gender": -1, "extra": "x" * 500}),
        11: json.dumps({**good, "mother_height_cm": "150.5"}),
        12: json.dumps({**good, "has_tv": True}),
    }
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "request_id bigint, payload string")
    out = {r["request_id"]: r for r in sc.enforce_contract(df).collect()}
    assert out[1]["valid"] and out[2]["valid"] and out[10]["valid"] and out[11]["valid"]
    assert out[3]["errors"] == ["child_gender: invalid"]
    assert out[4]["errors"] == ["child_gender: invalid"]
    assert out[5]["errors"] == ["has_tv: missing"]
    assert out[6]["errors"] == ["has_tv: missing"]
    assert out[7]["errors"] == [sc.MALFORMED] and out[8]["errors"] == [sc.MALFORMED]
    assert out[9]["errors"] == ["child_gender: invalid"]
    assert out[12]["errors"] == ["has_tv: invalid"]
    assert out[10]["child_gender"] == -1.0 and out[11]["mother_height_cm"] == 150.5
    assert out[7]["child_gender"] is None


def test_filter_on_valid_requests_parses_payloads_once(spark):
    requests = spark.range(3).selectExpr("id AS request_id", "string(id) AS payload")
    plan = sc.enforce_contract(requests).filter("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
