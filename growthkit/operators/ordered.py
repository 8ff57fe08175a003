"""Running totals and exact quantiles without sending a whole group to one task.

A window partitioned only by a low-cardinality key (a binary label, a model
name) sorts every row of that key in a single task. These helpers split each
group into ordered buckets first: bucket edges come from an approximate
quantile pass, each bucket is totalled, running totals over the small bucket
table give each bucket's offset, and the exact window then runs within
buckets. Bucket sizes shrink as the bucket count grows, so no task holds more
than about ``rows / buckets`` rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _group_key(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_one_group", F.lit(0)), ["_one_group"]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: bool = False,
    next_cols: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running totals of ``sum_cols`` within each group.

    Meant for few, large groups (classes, models, columns of a table): the
    per-group edge and offset tables are broadcast, and they hold
    ``groups x buckets`` rows.

    Rows are ordered by ``order_cols`` (ascending, or descending with
    ``descending``); the first order column decides the bucket, so rows with
    equal leading values share a bucket. For each ``next_cols`` column a
    ``next_<col>`` column holds the value on the following row of the group
    (null on the last). Output: the input columns plus ``<prefix><col>``
    (and ``next_<col>``).
    """
    df, groups = _group_key(df, group_cols)
    lead_col = order_cols[0]
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*groups).agg(F.percentile_approx(lead_col, probs, 10000).alias("_edges"))
    v = F.col(lead_col)
    if descending:
        bucket = F.size(F.filter(F.col("_edges"), lambda e: e > v))
    else:
        bucket = F.size(F.filter(F.col("_edges"), lambda e: e < v))
    # Edge and offset tables have (groups x buckets) rows, so they are broadcast:
    # a shuffle join on the group key alone would send a whole group to one task.
    tagged = df.join(F.broadcast(edges), groups, "left").withColumn("_bucket", bucket).drop("_edges")

    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    bucket_aggs = [F.sum(c).alias(f"_bt_{c}") for c in sum_cols]
    if next_cols:
        first_key = F.struct(*[(F.lit(0) - F.col(c)) if descending else F.col(c) for c in order_cols])
        bucket_aggs.append(F.min_by(F.struct(*[F.col(c) for c in next_cols]), first_key).alias("_bfirst"))
    totals = tagged.groupBy(*groups, "_bucket").agg(*bucket_aggs)
    wb = Window.partitionBy(*groups).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {f"_off_{c}": F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)) for c in sum_cols}
    if next_cols:
        offset_cols["_bnext"] = F.lead("_bfirst").over(wb)
    offsets = totals.withColumns(offset_cols).select(*groups, "_bucket", *offset_cols)

    out = tagged.join(F.broadcast(offsets), [*groups, "_bucket"], "left")
    w = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adds = {f"{prefix}{c}": F.sum(c).over(upto) + F.col(f"_off_{c}") for c in sum_cols}
    for c in next_cols:
        adds[f"next_{c}"] = F.coalesce(F.lead(c).over(w), F.col(f"_bnext.{c}"))
    out = out.withColumns(adds)
    drop = ["_bucket", *[f"_off_{c}" for c in sum_cols]] + (["_bnext"] if next_cols else [])
    if not group_cols:
        drop.append("_one_group")
    return out.drop(*drop)


def exact_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    ``long`` has one row per observation; nulls are ignored. The p-quantile
    of the n sorted values v[0..n-1] is v at position p*(n-1), interpolated
    between neighbours. Observations are first counted per distinct value, so
    a repeated value costs one row; positions are then located with
    :func:`running_totals`. Output: ``group_cols``, ``n`` and ``q_<i>`` for
    each probability in order.
    """
    groups = list(group_cols)
    counts = (
        long.filter(F.col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = running_totals(counts, groups, [value_col], ["_cnt"], buckets=buckets)
    ranked = ranked.withColumn("_lo_rank", F.col("cum__cnt") - F.col("_cnt"))
    sizes = counts.groupBy(*groups).agg(F.sum("_cnt").alias("n"))
    # Positions needed per group: floor and ceiling of p*(n-1) for every p.
    pos_list = []
    for i, p in enumerate(probs):
        exact = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(exact)
        pos_list.append(F.struct(F.lit(i).alias("qi"), lo.alias("pos"), (exact - lo).alias("frac"), F.lit(0).alias("side")))
        pos_list.append(F.struct(F.lit(i).alias("qi"), F.least(lo + 1, F.col("n") - 1).alias("pos"), (exact - lo).alias("frac"), F.lit(1).alias("side")))
    wanted = sizes.select(*groups, "n", F.explode(F.array(*pos_list)).alias("_p")).select(*groups, "n", "_p.*")
    # Each wanted position falls in exactly one distinct value's rank range.
    hits = ranked.join(F.broadcast(wanted), groups, "inner").filter(
        (F.col("pos") >= F.col("_lo_rank")) & (F.col("pos") < F.col("cum__cnt"))
    )
    sides = hits.groupBy(*groups, "n", "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col(value_col))).alias("_vlo"),
        F.max(F.when(F.col("side") == 1, F.col(value_col))).alias("_vhi"),
        F.max("frac").alias("_frac"),
    )
    sides = sides.withColumn("_q", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    pivot = sides.groupBy(*groups, "n").pivot("qi", list(range(len(probs)))).agg(F.first("_q"))
    return pivot.select(*groups, "n", *[F.col(str(i)).cast("double").alias(f"q_{i}") for i in range(len(probs))])


def approx_buckets(n_rows: int, rows_per_bucket: int = 1_000_000) -> int:
    """A bucket count that keeps buckets near ``rows_per_bucket`` rows."""
    return max(1, min(4096, n_rows // rows_per_bucket + 1))


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
