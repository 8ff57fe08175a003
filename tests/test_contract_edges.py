"""Inputs at the edges of what the scoring, evaluation and profiling jobs accept; all payloads are made up."""

import json

from growthkit import presets
from growthkit.functions.codes import normalize_id
from growthkit.operators.evaluate import threshold_sweep
from growthkit.operators.profile import density_curve
from growthkit.operators.score import enforce_contract


def test_payload_must_be_one_whole_object(spark):
    good = {f: 1 for f in presets.FEATURES}
    first = next(f for f in presets.FEATURES if f not in presets.FRACTIONAL_FEATURES)
    text = json.dumps(good)
    cases = [
        (text, True), ("\n\t" + text + " \n", True), (text + " x", False), (text + "]", False), (text + "} y", False), (f"{text},{text}", False), (f"[{text}]", False), (None, False),
        (json.dumps(good | {first: -1, "extra": {first: "2"}}), True), (json.dumps(good | {first: "-1"}), False),
        (json.dumps(good | {first: "1\n"}), False), (json.dumps(good | {first: "1"}), True), (json.dumps(good | {first: 1e19}), True), (json.dumps(good | {first: 1.5}), False),
    ]
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(cases)], "i int, payload string")
    found = {r.i: r.valid for r in enforce_contract(rows).collect()}
    assert found == {i: valid for i, (_, valid) in enumerate(cases)}


def test_identifier_with_a_trailing_newline_is_none(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "id string")
    assert [r[0] for r in rows.select(normalize_id("id")).collect()] == [None, "000000012"]


def test_sweep_of_an_empty_table_has_every_threshold(spark):
    rows = spark.createDataFrame([], "label int, probability double")
    assert sorted((r.threshold, r.tp, r.tn) for r in threshold_sweep(rows, [0.1, 0.2]).collect()) == [(0.1, 0, 0), (0.2, 0, 0)]


def test_density_of_a_constant_column_is_null(spark):
    rows = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert {r.density for r in density_curve(rows, "x").collect()} == {None}
