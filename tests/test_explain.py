"""Tree attributions against brute-force Shapley values, Shapley estimates and local surrogates."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np

from growthkit.operators import explain as xp


def _cond_expectation(t, x, subset, node=0):
    """Path-dependent E[f | x_S]: follow x on features in S, cover-weight the rest."""
    if t["left"][node] < 0:
        return t["value"][node]
    f = int(t["feature"][node])
    left, right = int(t["left"][node]), int(t["right"][node])
    if f in subset:
        return _cond_expectation(t, x, subset, left if x[f] <= t["threshold"][node] else right)
    c = t["cover"][node]
    return (t["cover"][left] * _cond_expectation(t, x, subset, left) + t["cover"][right] * _cond_expectation(t, x, subset, right)) / c


def _brute_force(table, x):
    m = table.n_features
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                gain = sum(wt * (_cond_expectation(t, x, set(s) | {i}) - _cond_expectation(t, x, set(s))) for t, wt in zip(table.trees, table.weights))
                phi[i] += w * gain
    return phi


def _exact_shapley(model, x, background):
    """Shapley values from all orders of adding features to the background."""
    phi, orders = np.zeros(len(x)), list(itertools.permutations(range(len(x))))
    for order in orders:
        at = np.array(background, float)
        for i in order:
            before = model(at[None])[0]
            at[i] = x[i]
            phi[i] += (model(at[None])[0] - before) / len(orders)
    return phi


def test_estimates_are_exact_on_small_models(spark):
    def model(x):
        return 1 / (1 + np.exp(-(x[:, 0] * x[:, 1] + np.maximum(x[:, 2], 0.5) - x[:, 3])))

    x = np.random.default_rng(2).normal(size=(7, 4))
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "request_id long, a double, b double, c double, d double").repartition(3)
    got = {(r["request_id"], r["feature_idx"]): r for r in xp.estimated_shapley(rows, list("abcd"), model, background=[0.1, 0, -1, 2]).collect()}
    for i, row in enumerate(x):
        assert np.allclose([got[(i, j)]["phi"] for j in range(4)], _exact_shapley(model, row, [0.1, 0, -1, 2]))
        assert math.isclose(got[(i, 0)]["output"], model(row[None])[0])


def test_estimates_of_many_features_are_exact_on_sums_and_always_add_up():
    weights, x = np.arange(18) - 6.5, np.random.default_rng(5).normal(size=(3, 18))
    sets, shares = xp.coalitions(18, 512)
    assert len(sets) <= 512
    phi, base, _ = xp.shapley_estimates(x, lambda v: v @ weights + 0.3, np.zeros(18), sets, shares)
    assert np.allclose(phi, x * weights) and math.isclose(base, 0.3)
    phi, base, output = xp.shapley_estimates(x, lambda v: np.tanh(v @ weights), np.zeros(18), sets, shares)
    assert np.allclose(phi.sum(axis=1), output - base)


def test_local_surrogates_find_a_planted_slope(spark):
    train = spark.createDataFrame([(i, float(i % 40), float(i % 3), float(i % 2)) for i in range(240)], "row_id long, a double, b double, c double")
    bins = xp.learn_bins(train, ["a", "b", "c"], ["a"])
    found = xp.local_surrogates(train.where("row_id in (1, 38)"), bins, lambda x: 0.7 * (x[:, 1] == 1) - 0.2 * x[:, 2], samples=3000)
    got = {(r["row_id"], r["feature"]): r for r in found.collect()}
    assert got[(1, "a")]["rule"].startswith("a <= ") and got[(38, "a")]["rule"].startswith("a > ") and got[(1, "b")]["rule"] == "b=1"
    assert abs(got[(1, "b")]["weight"] - 0.7) < 0.02 and got[(1, "b")]["direction"] == "increase_risk"
    assert abs(got[(1, "c")]["weight"] + 0.2) < 0.02 and abs(got[(38, "c")]["weight"] - 0.2) < 0.02
    assert got[(1, "a")]["abs_weight"] < 0.02
