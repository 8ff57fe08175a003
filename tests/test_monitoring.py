"""Monitoring, comparison and distribution jobs against their SQL, and odds ratios against a plain fit."""

from __future__ import annotations

import numpy as np
import pytest
from growthkit.operators.compare import distribution_distance
from growthkit.operators.odds import odds_ratios


def test_odds_ratios_equal_a_plain_fit(spark):
    chance = np.random.default_rng(8)
    x = np.stack([chance.integers(0, 2, 900), chance.normal(150, 6, 900), np.ones(900)], axis=1)
    y = (chance.random(900) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.1 * (x[:, 1] - 150) - 0.5)))).astype(int)
    rows = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "a double, b double, same double, y int")
    found = odds_ratios(rows.repartition(5), ["a", "b", "same"], "y")
    design, beta = np.stack([np.ones(900), x[:, 0], x[:, 1] - 150], axis=1), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        information = (design * (p * (1 - p))[:, None]).T @ design
        beta += np.linalg.solve(information, design.T @ (y - p))
    error = np.sqrt(np.diag(np.linalg.inv(information)))
    for i, name in ((1, "a"), (2, "b")):
        assert np.allclose(found[name], np.exp([beta[i], beta[i] - 1.96 * error[i], beta[i] + 1.96 * error[i]]), rtol=1e-8)
    assert found["same"] is None
    assert odds_ratios(rows.limit(0), ["a", "b"], "y") == {"a": None, "b": None}


def test_distance_reads_its_rows_once(spark, tmp_path):
    for name, top in (("a", 4), ("b", 8)):
        spark.range(top).selectExpr("if(id = 3, null, id) as x", "cast(null as int) as y").write.parquet(f"{tmp_path}/{name}")
    a, b = (spark.read.parquet(f"{tmp_path}/{name}") for name in "ab")
    found = distribution_distance(a, b, ["x", "y"])
    assert not set(found.inputFiles()) & {*a.inputFiles(), *b.inputFiles()}
    x, y = found.orderBy("feature").collect()
    assert (x["n_a"], x["n_b"], x["mean_a"], x["mean_b"]) == (3, 7, 1.0, 25 / 7)
    assert x["distance"] == pytest.approx(4 / 7)
    assert (y["n_a"], y["n_b"], y["mean_a"], y["distance"]) == (0, 0, None, None)
