"""Trained models saved and loaded, and explanations of every kind of model."""

from __future__ import annotations

import math

import numpy as np

from growthkit import presets
from growthkit.plans import modelling, requests
from growthkit.sources.bundle import Background, ScoringBundle
from growthkit.sources.modules import read_table
from growthkit.sources.tree_bundle import TreeBundle
from test_explain import _brute_force


def test_node_tables_give_scores_and_exact_attributions(spark):
    """A made-up ensemble of two trees whose nodes are not in order; splits send smaller values left."""
    nodes = [(0, 0.5, 3, 1, 2, 7, 10.0, 0.0, 100.0), (0, 0.5, 1, -1, -1, -1, 0.0, 1.0, 60.0), (0, 0.5, 2, 4, 5, 0, 1.0, 0.0, 40.0),
             (0, 0.5, 4, -1, -1, -1, 0.0, -2.0, 10.0), (0, 0.5, 5, -1, -1, -1, 0.0, 4.0, 30.0), (1, 2.0, 0, -1, -1, -1, 0.0, 0.25, 100.0)]
    table = spark.createDataFrame([("m", "v", "logit", 0.1, None, *n) for n in nodes + nodes[:2]],
                                  "model_name string, model_version string, link string, base_score double, threshold double, tree_id int, tree_weight double, "
                                  "node_id int, left_child int, right_child int, feature_idx int, split double, value double, cover double")
    model = TreeBundle.from_nodes(table, "m")
    rows = [[0.0] * 18, [1.0] + [0.0] * 6 + [10.0] + [0.0] * 10, [0.5] + [0.0] * 6 + [10.5] + [0.0] * 10]
    given = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, " + ", ".join(f"{f} double" for f in presets.FEATURES))
    found = {r["id"]: r for r in model.explain(given, ["id"]).collect()}
    for i, output in enumerate((0.1 + 0.5 + 0.5, 0.1 + 2.0 + 0.5, 0.1 - 1.0 + 0.5)):
        assert math.isclose(found[i]["output"], output)
        phi = [a["phi"] for a in found[i]["attrs"]]
        assert math.isclose(found[i]["base_value"] + sum(phi), output)
    tree = {k: v for k, v in model.table.trees[0].items() if k != "root"}
    order = [3, 1, 2, 0, 4, 5]  # the same tree with its root first
    place = {node: i for i, node in enumerate(order)} | {-1: -1}
    moved = {k: np.array([place[int(v[n])] if k in ("left", "right") else v[n] for n in order]) for k, v in tree.items()}
    moved["feature"] = np.where(moved["feature"] == 7, 1, moved["feature"])
    model.table.trees, model.table.weights, model.table.n_features = [moved], [0.5], 2
    for i, row in enumerate(rows):
        want = _brute_force(model.table, np.array([row[0], row[7]]))
        assert np.allclose([found[i]["attrs"][0]["phi"], found[i]["attrs"][7]["phi"]], want)


def test_background_is_saved_with_its_means(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "model_coefficients")
    bundle = ScoringBundle.from_coefficients(table, requests.SERVING_MODEL)
    background = Background.fit(bundle, modelling.modelling_rows(spark, sf0001))
    background.save(spark, str(tmp_path / "background"))
    assert Background.load(spark, str(tmp_path / "background")) == background
