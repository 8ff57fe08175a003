"""Model explanations beyond the linear case.

* :func:`tree_shap` - path-dependent Shapley values of a fitted MLlib tree
  ensemble (Lundberg et al. 2020). The ensemble's node table (model-sized,
  not data-sized) is broadcast; rows are scored in vectorised NumPy inside
  ``mapInPandas``, one Arrow batch at a time.
* :func:`estimated_shapley` - Shapley estimates for any model by weighted
  regression over feature coalitions (Lundberg and Lee 2017), against a
  fixed background.
* :func:`local_surrogates` - local surrogate explanations (Ribeiro et al.
  2016): perturbations drawn from the training bins, scored by the model, and
  one weighted ridge fit per row.

The last two take the model as a function of a feature matrix and work within
each Arrow batch, so samples never become rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# ---------------------------------------------------------------- tree attributions

@dataclass
class TreeTable:
    """Flattened trees: per tree, arrays of node fields indexed by node id.

    ``base`` is added to the weighted sum over trees. A tree's root is node 0
    unless its ``root`` says otherwise.
    """

    trees: list[dict]
    weights: list[float]
    n_features: int
    output_scale: float
    base: float = 0.0

    @cached_property
    def leaves(self) -> list[Leaf]:
        """Every leaf with its conditions, worked out once per worker."""
        return [leaf for tree, weight in zip(self.trees, self.weights) for leaf in _leaves(tree, weight)]


PATTERN_FEATURES = 8
"""Leaves that test at most this many features keep their attributions for all patterns of met conditions."""


@dataclass
class Leaf:
    """A leaf as a box: feature ``features[j]`` must lie in ``(low[j], high[j]]``.

    ``kept[j]`` is the share of the training weight that stays on the path at the splits on
    feature ``j``; ``share`` is the leaf's part of the root's weight.
    """

    value: float
    share: float
    features: list[int]
    low: list[float]
    high: list[float]
    kept: list[float]

    @cached_property
    def patterns(self) -> np.ndarray | None:
        """Attributions ``[pattern, j]``, bit ``j`` of the pattern saying that condition ``j`` is met."""
        d = len(self.features)
        if d > PATTERN_FEATURES:
            return None
        met = (np.arange(1 << d)[:, None] >> np.arange(d)) & 1
        return leaf_attributions(self, met.astype(bool))


def tree_table(spark: SparkSession, model, saved_path: str, output_scale: float = 1.0, classifier_trees: bool = False) -> TreeTable:
    """Save an MLlib ensemble to ``saved_path`` (a new folder) and read its node table into per-tree arrays.

    ``output_scale`` multiplies every leaf value; boosted trees use 2 to turn
    their margin into log-odds. With ``classifier_trees`` (random forests)
    a node's value is its share of class 1 and its cover the total weight,
    and trees are averaged.
    """
    model.write().save(saved_path)
    nodes = spark.read.parquet(saved_path + "/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.rawCount",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold",
    ).toPandas()
    trees = []
    for _, g in nodes.groupby("treeID", sort=True):
        g = g.sort_values("id")
        size = int(g["id"].max()) + 1
        t = {k: np.zeros(size) for k in ("value", "cover", "threshold")}
        t["left"] = np.full(size, -1, dtype=np.int64)
        t["right"] = np.full(size, -1, dtype=np.int64)
        t["feature"] = np.full(size, -1, dtype=np.int64)
        for r in g.itertuples(index=False):
            i = int(r.id)
            stats = list(r.impurityStats) if r.impurityStats is not None else []
            if classifier_trees:
                total = float(sum(stats))
                t["value"][i] = (float(stats[1]) / total if total > 0 and len(stats) > 1 else 0.0) * output_scale
                t["cover"][i] = total
            else:
                t["value"][i] = float(r.prediction) * output_scale
                t["cover"][i] = float(stats[0]) if stats else float(r.rawCount)
            t["left"][i], t["right"][i] = int(r.leftChild), int(r.rightChild)
            if int(r.leftChild) >= 0:
                t["feature"][i] = int(r.featureIndex)
                t["threshold"][i] = float(r.leftCategoriesOrThreshold[0])
        trees.append(t)
    if classifier_trees:
        weights = [1.0 / len(trees)] * len(trees)
    else:
        weights = list(getattr(model, "treeWeights", [1.0] * len(trees)))
    return TreeTable(trees, [float(w) for w in weights], int(model.numFeatures), output_scale)


def _leaves(t: dict, weight: float) -> list[Leaf]:
    root = t.get("root", 0)
    out, stack = [], [(root, {})]
    while stack:
        node, box = stack.pop()
        if t["left"][node] < 0:
            low, high, kept = (list(c) for c in zip(*box.values())) if box else ([], [], [])
            share = t["cover"][node] / t["cover"][root] if t["cover"][root] > 0 else float(not box)
            out.append(Leaf(float(t["value"][node]) * weight, float(share), list(box), low, high, kept))
            continue
        f, split, cover = int(t["feature"][node]), float(t["threshold"][node]), t["cover"][node]
        low, high, kept = box.get(f, (-math.inf, math.inf, 1.0))
        for child, bounds in ((t["left"][node], (low, min(high, split))), (t["right"][node], (max(low, split), high))):
            share = float(t["cover"][child] / cover) if cover > 0 else 0.0
            stack.append((int(child), box | {f: (*bounds, kept * share)}))
    return out


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d) for s in range(d)])


def leaf_attributions(leaf: Leaf, met: np.ndarray) -> np.ndarray:
    """What each of a leaf's features contributes, for rows that meet the conditions ``met[row, j]``.

    With z_j the share of training weight kept on feature j and o_j = 1 where its
    condition is met, let P(t) = prod(z_j + o_j t). Feature i receives
    value * (o_i - z_i) * sum_s w(s) [P / (z_i + o_i t)]_s, w being the Shapley weights.
    """
    n, d = met.shape
    poly = np.zeros((d + 1, n))
    poly[0] = 1.0
    for z, o in zip(leaf.kept, met.T):
        longer = poly * z
        longer[1:] += poly[:-1] * o
        poly = longer
    weights, out = _shapley_weights(d), np.zeros((n, d))
    for j, (z, o) in enumerate(zip(leaf.kept, met.T)):
        # Divide P(t) by (z + o t): by z where the condition fails, by (z + t) where it holds.
        failed = poly[:d] / z if z > 0 else np.zeros((d, n))
        held = np.zeros((d, n))
        held[d - 1] = poly[d]
        for s in range(d - 1, 0, -1):
            held[s - 1] = poly[s] - z * held[s]
        out[:, j] = leaf.value * (o - z) * (weights[:, None] * np.where(o, held, failed)).sum(axis=0)
    return out


def explain_trees(table: TreeTable, x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Path-dependent Shapley values (rows x features), their base value, and the ensemble's output for rows ``x``."""
    phi, output = np.zeros((len(x), table.n_features)), np.full(len(x), table.base)
    columns = np.ascontiguousarray(x.T)
    for leaf in table.leaves:
        met = np.ones((len(x), len(leaf.features)), bool)
        for j, f in enumerate(leaf.features):
            met[:, j] = (columns[f] > leaf.low[j]) & (columns[f] <= leaf.high[j])
        output[met.all(axis=1)] += leaf.value
        if leaf.features:
            if leaf.patterns is None:
                phi[:, leaf.features] += leaf_attributions(leaf, met)
            else:
                phi[:, leaf.features] += leaf.patterns[met @ (1 << np.arange(len(leaf.features)))]
    return phi, table.base + sum(leaf.value * leaf.share for leaf in table.leaves), output


def tree_shap_values(table: TreeTable, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Shapley values of shape rows x features, and the base value: the cover-weighted mean output."""
    return explain_trees(table, x)[:2]


def tree_shap(df: DataFrame, table: TreeTable, features: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """Long attributions ``(id, feature_idx, feature, value, phi, base_value)`` for every row."""
    names = list(features)
    bc = df.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        tab = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            phi, base = tree_shap_values(tab, x)
            k = len(names)
            yield pd.DataFrame(
                {
                    id_col: np.repeat(pdf[id_col].to_numpy(), k),
                    "feature_idx": np.tile(np.arange(k, dtype=np.int32), len(pdf)),
                    "feature": np.tile(np.array(names, dtype=object), len(pdf)),
                    "value": x.reshape(-1),
                    "phi": phi.reshape(-1),
                    "base_value": np.full(len(pdf) * k, base),
                }
            )

    schema = f"{id_col} long, feature_idx int, feature string, value double, phi double, base_value double"
    return df.select(id_col, *[F.col(c).cast("double") for c in names]).mapInPandas(run, schema)


# ---------------------------------------------------------------- any model

Model = Callable[[np.ndarray], np.ndarray]
"""A model as a function from a matrix of feature values, one row per case, to one output each."""


def coalitions(m: int, most: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Sets of features ``[set, feature]`` and their weights in the regression that gives Shapley values.

    All proper subsets if there are at most ``most``. Else the smallest and largest ones,
    which weigh most, and random ones with their complements for the sizes between.
    """
    def kernel(size: int) -> float:
        return (m - 1) / (size * (m - size))

    sets, weights, left = [], [], most
    sizes = sorted(range(1, m), key=lambda s: min(s, m - s))
    while sizes and (both := {sizes[0], m - sizes[0]}) and sum(math.comb(m, s) for s in both) <= left:
        for size in both:
            every = [np.isin(np.arange(m), c) for c in itertools.combinations(range(m), size)]
            sets += every
            weights += [kernel(size) / len(every)] * len(every)
            left -= len(every)
            sizes.remove(size)
    if sizes:
        chance, shares, drawn = np.random.default_rng(seed), np.array([kernel(s) for s in sizes]), max(1, left // 2)
        for size in chance.choice(sizes, drawn, p=shares / shares.sum()):
            own = np.isin(np.arange(m), chance.choice(m, size, replace=False))
            sets += [own, ~own]
            weights += [shares.sum() / (2 * drawn)] * 2
    return np.array(sets).reshape(-1, m), np.array(weights)


def shapley_estimates(x: np.ndarray, model: Model, background: np.ndarray, sets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Shapley values (rows x features), the background's output, and the rows' outputs.

    The model is evaluated on every row with the features outside each set taken from the
    background. A weighted regression on set membership, held to sum to the
    output's distance from the background's, then gives all features' values at once.
    """
    m = x.shape[1]
    base, output = float(model(background[None])[0]), model(x)
    if m == 1:
        return (output - base)[:, None], base, output
    moved = np.where(sets[None], x[:, None], background[None, None]).reshape(-1, m)
    gains = model(moved).reshape(len(x), -1) - base
    design = sets.astype(float)
    inverse = np.linalg.pinv((design * weights[:, None]).T @ design, hermitian=True)
    free = (gains * weights) @ design @ inverse
    spread = inverse.sum(axis=0)
    return free + ((output - base - free.sum(axis=1)) / spread.sum())[:, None] * spread, base, output


SHAPLEY_CELLS = 1 << 22


def estimated_shapley(df: DataFrame, features: Sequence[str], model: Model, id_col: str = "request_id", most_sets: int = 512,
                      background: Sequence[float] | None = None) -> DataFrame:
    """Shapley estimates of any ``model`` per row and feature, against a fixed background (0 by default).

    Exact for models of few features (``2 ** features`` up to ``most_sets``) and for sums of
    single features; always a row's estimates sum to f(x) - f(background). Everything
    happens within the batch that holds a row, so nothing is shuffled. Output: ``id,
    feature_idx, feature, phi, base_value, output``.
    """
    names, m = list(features), len(features)
    fixed = np.zeros(m) if background is None else np.array(background, float)
    sets, weights = coalitions(m, most_sets)
    rows = max(1, SHAPLEY_CELLS // max(1, sets.size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                x = np.stack([part.column(f).to_numpy(zero_copy_only=False) for f in names], axis=1)
                phi, base, output = shapley_estimates(x, model, fixed, sets, weights)
                at = np.repeat(np.arange(len(x)), m)
                yield pa.RecordBatch.from_arrays([part.column(id_col).take(pa.array(at)), pa.array(np.tile(np.arange(m, dtype=np.int32), len(x))), pa.array(phi.reshape(-1)),
                                                  pa.array(np.full(len(at), base)), pa.array(output[at])], names=[id_col, "feature_idx", "phi", "base_value", "output"])

    found = df.select(id_col, *[F.col(f).cast("double").alias(f) for f in names]).mapInArrow(run, f"{id_col} long, feature_idx int, phi double, base_value double, output double")
    return found.select(id_col, "feature_idx", F.array(*[F.lit(f) for f in names])[F.col("feature_idx")].alias("feature"), "phi", "base_value", "output")


# ---------------------------------------------------------------- local surrogates

@dataclass
class Binning:
    """Per-feature bins learned from training rows: edges (quartiles) or categories, with frequencies."""

    feature: str
    kind: str
    edges: tuple[float, ...]
    reps: tuple[float, ...]
    freqs: tuple[float, ...]


def learn_bins(train: DataFrame, features: Sequence[str], continuous: Sequence[str]) -> list[Binning]:
    """Quartile bins for continuous features, the observed values for the rest.

    One pass finds the quartiles; a second counts every feature's bins (with
    an approximate median as each quartile bin's representative value) in a
    single aggregation.
    """
    from growthkit.operators.ordered import exact_quantiles

    cont = [f for f in features if f in set(continuous)]
    long = train.select(*[F.col(f).cast("double").alias(f) for f in cont]).unpivot([], cont, "feature", "value")
    qs = {r["feature"]: (r["q_0"], r["q_1"], r["q_2"]) for r in exact_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75]).collect()}
    binned = {}
    for f in features:
        v = F.col(f).cast("double")
        if f in qs:
            e = qs[f]
            binned[f] = F.when(v <= e[0], 0.0).when(v <= e[1], 1.0).when(v <= e[2], 2.0).otherwise(3.0)
        else:
            binned[f] = v
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), binned[f].alias("bin"), F.col(f).cast("double").alias("value")) for f in features])
    counts = train.select(F.inline(cells)).filter(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, 10000).alias("rep")
    ).collect()
    by_feature: dict[str, dict[float, tuple[int, float]]] = {}
    for r in counts:
        by_feature.setdefault(r["feature"], {})[r["bin"]] = (r["n"], r["rep"])
    stats = []
    for f in features:
        cells_f = by_feature.get(f, {})
        n = sum(c for c, _ in cells_f.values()) or 1
        if f in qs:
            reps = tuple(float(cells_f[b][1]) if b in cells_f else float(qs[f][min(int(b), 2)]) for b in (0.0, 1.0, 2.0, 3.0))
            freqs = tuple(cells_f[b][0] / n if b in cells_f else 0.0 for b in (0.0, 1.0, 2.0, 3.0))
            stats.append(Binning(f, "quartile", tuple(float(x) for x in qs[f]), reps, freqs))
        else:
            keys = sorted(cells_f)
            stats.append(Binning(f, "category", (), tuple(float(k) for k in keys), tuple(cells_f[k][0] / n for k in keys)))
    return stats


def bin_of(b: Binning, values: np.ndarray) -> np.ndarray:
    """The bin of each value; -1 for a category that no training row has."""
    if b.kind == "quartile":
        return np.searchsorted(b.edges, values, side="left")
    same = values[:, None] == np.array(b.reps)[None]
    return np.where(same.any(axis=1), same.argmax(axis=1), -1)


def rule(b: Binning, k: int, value: float) -> str:
    """Bin ``k`` in words, for a row with the given value."""
    if b.kind == "quartile":
        e = [f"{x:.2f}" for x in b.edges]
        return [f"{b.feature} <= {e[0]}", f"{e[0]} < {b.feature} <= {e[1]}", f"{e[1]} < {b.feature} <= {e[2]}", f"{b.feature} > {e[2]}"][k]
    return f"{b.feature}={value:g}"


def surrogate_weights(row: np.ndarray, own: np.ndarray, drawn: np.ndarray, drawn_values: np.ndarray, model: Model, width: float, alpha: float) -> np.ndarray:
    """Weights of the linear surrogate around one row, fitted to the model's output on the drawn samples.

    ``own`` are the row's bins. A sample agrees with the row where it drew the same bin, and
    has the row's value there. Closer samples weigh more; ``alpha`` is the ridge penalty.
    """
    same = drawn == own
    output = model(np.where(same, row, drawn_values))
    weights = np.exp(-(~same).sum(axis=1) / width**2)
    agrees = same - np.average(same, axis=0, weights=weights)
    moment = (agrees * weights[:, None]).T
    return np.linalg.solve(moment @ agrees + alpha * np.eye(len(row)), moment @ (output - np.average(output, weights=weights)))


def local_surrogates(rows: DataFrame, bins: list[Binning], model: Model, id_col: str = "row_id", samples: int = 5000, seed: int = 42,
                     kernel_width: float | None = None, alpha: float = 1.0) -> DataFrame:
    """Per explained row and feature: rule text, surrogate weight, direction and absolute weight.

    ``samples`` perturbations draw every feature's bin by its frequency among the training
    rows; they are drawn once for all rows, with the row itself added as one more. The
    surrogate is a weighted ridge regression of the model's output on "same bin as the row",
    with an exponential kernel of width ``0.75 * sqrt(features)``. Samples and sums stay within
    the batch that holds the row.
    """
    names, d = [b.feature for b in bins], len(bins)
    width = kernel_width or 0.75 * math.sqrt(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(seed)
        drawn = np.stack([chance.choice(len(b.freqs), samples, p=np.array(b.freqs) / sum(b.freqs)) for b in bins], axis=1)
        values = np.stack([np.array(b.reps)[drawn[:, i]] for i, b in enumerate(bins)], axis=1)
        for batch in batches:
            x = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in names], axis=1)
            own = np.stack([bin_of(b, x[:, i]) for i, b in enumerate(bins)], axis=1) if len(x) else x
            for i in range(len(x)):
                found = surrogate_weights(x[i], own[i], np.vstack([own[i], drawn]), np.vstack([x[i], values]), model, width, alpha)
                rules = [rule(b, int(k), v) for b, k, v in zip(bins, own[i], x[i])]
                yield pa.RecordBatch.from_arrays([batch.column(id_col).take(pa.array([i] * d)), pa.array(np.arange(d, dtype=np.int32)), pa.array(names), pa.array(rules), pa.array(found)],
                                                 names=[id_col, "feature_idx", "feature", "rule", "weight"])

    given = rows.select(id_col, *[F.col(f).cast("double").alias(f) for f in names])
    out = given.mapInArrow(run, f"{id_col} long, feature_idx int, feature string, rule string, weight double")
    return out.select("*", F.when(F.col("weight") > 0, "increase_risk").otherwise("decrease_risk").alias("direction"), F.abs("weight").alias("abs_weight"))
