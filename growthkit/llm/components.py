"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthkit.session import write_and_reload


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-attach neighbours of each node to the least node among it and them.

    ``larger_only`` moves the neighbours above the node (over edges seen from both
    ends); otherwise each node and its lower neighbours move to the lowest. Both
    keep what is connected as it was. The least neighbour comes from an
    aggregation, so a node with very many edges is combined before the shuffle.
    """
    if larger_only:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = seen.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a long, b long)``; the component is its smallest node.

    Each round's edges are written under ``folder``, which all executors must
    reach, so a lost executor costs one round at most. Rounds end when the edges
    no longer change, that is when every node hangs on its component's smallest.
    Loops and repeated edges are ignored; no edges give no rows.
    """
    run = f"{folder}/components-{uuid.uuid4().hex[:12]}"
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, turn = None, 0
    while True:
        pairs = write_and_reload(_towards_least(_towards_least(pairs, True), False), f"{run}/round-{turn}")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, turn = now, turn + 1
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
