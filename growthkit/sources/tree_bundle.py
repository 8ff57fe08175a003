"""Fixed tree ensembles kept as a table of nodes, scored and explained over any number of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit import presets
from growthkit.operators.explain import TreeTable, explain_trees


@dataclass(frozen=True)
class TreeBundle:
    """A tree ensemble with its link and decision threshold. It has as many numbers as the model has nodes."""

    model_name: str
    model_version: str
    link: str
    threshold: float | None
    table: TreeTable
    features: tuple[str, ...] = presets.FEATURES

    @classmethod
    def from_nodes(cls, nodes: DataFrame, model_name: str) -> TreeBundle:
        """Read one model's rows (one per node, copies allowed). A value below ``split`` goes left."""
        rows = nodes.where(F.col("model_name") == model_name).dropDuplicates(["tree_id", "node_id"]).orderBy("tree_id", "node_id").toPandas()
        if rows.empty:
            raise KeyError(f"no nodes for model {model_name!r}")
        trees, weights = [], []
        for _, own in rows.groupby("tree_id", sort=True):
            size = int(own["node_id"].max()) + 1
            at = own["node_id"].to_numpy()
            tree = {}
            for name, column in (("left", "left_child"), ("right", "right_child"), ("feature", "feature_idx")):
                tree[name] = np.full(size, -1, np.int64)
                tree[name][at] = own[column]
            for name, values in (("value", own["value"]), ("cover", own["cover"]), ("threshold", np.nextafter(own["split"].to_numpy(float), -np.inf))):
                tree[name] = np.zeros(size)
                tree[name][at] = values
            tree["root"] = int(next(iter(set(at.tolist()) - set(tree["left"].tolist()) - set(tree["right"].tolist()))))
            trees.append(tree)
            weights.append(float(own["tree_weight"].iloc[0]))
        first = rows.iloc[0]
        threshold = None if first["threshold"] is None or first["threshold"] != first["threshold"] else float(first["threshold"])
        return cls(model_name, first["model_version"], first["link"], threshold, TreeTable(trees, weights, len(presets.FEATURES), 1.0, float(first["base_score"])))

    @property
    def decision_threshold(self) -> float:
        return 0.5 if self.threshold is None else self.threshold

    def probability(self, output: Column) -> Column:
        """P(class 1) from the ensemble's output."""
        return output if self.link == "identity" else F.lit(1.0) / (F.lit(1.0) + F.exp(-output))

    def explain(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns with ``output``, ``base_value`` and ``attrs``, an array of (feature_idx, feature, value, phi)."""
        table, features = rows.sparkSession.sparkContext.broadcast(self.table), list(self.features)
        given = rows.select(*keep, *(F.col(f).cast("double").alias(f"_x_{f}") for f in features))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.stack([batch.column(f"_x_{f}").to_numpy(zero_copy_only=False) for f in features], axis=1)
                phi, base, output = explain_trees(table.value, x)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(features), pa.int32()), pa.array(phi.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(output), pa.array(np.full(len(x), base)), lists],
                                                 names=[*batch.schema.names, "output", "base_value", "_phi"])

        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields)
        out = given.mapInArrow(run, f"{kinds}, output double, base_value double, _phi array<double>")
        attrs = F.array(*(F.struct(F.lit(i).alias("feature_idx"), F.lit(f).alias("feature"), F.col(f"_x_{f}").alias("value"), F.col("_phi")[i].alias("phi"))
                          for i, f in enumerate(features)))
        return out.select(*keep, "output", "base_value", attrs.alias("attrs"))
