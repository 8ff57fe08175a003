"""Profiling, distribution and association reports over tables.

Column-wise statistics are computed for all columns in one pass where they
are algebraic (counts, sums, extremes), and through a long (column, value)
view where they are not (distinct counts, exact quantiles, value counts).
The long view is only ever aggregated by (column, value) first, so map-side
combining shrinks it to one row per distinct value before any shuffle, and
exact quantiles come from bucketed running totals, never from one task
holding a whole column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.operators.ordered import exact_quantiles


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def long_values(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = (), value: str = "value") -> DataFrame:
    """One row per (row, column): ``feature`` and the value as a double (plus ``extra`` columns)."""
    cast = df.select(*extra, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(list(extra), list(cols), "feature", value)


def missing_pct(missing: Column, rows: Column) -> Column:
    return F.coalesce(F.round(F.try_divide(missing * F.lit(100.0), rows), 2), F.lit(0.0))


# ---------------------------------------------------------------- profiles

def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Type, missing count and share, distinct count, and min / median / max (3 decimals)."""
    cols = list(cols or df.columns)
    types = {c: type_name(df.schema[c].dataType) for c in cols}
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in cols],
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols],
    )
    stack = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(types[c]).alias("dtype"), F.col(f"m_{c}").alias("missing"),
                     F.col(f"lo_{c}").alias("lo"), F.col(f"hi_{c}").alias("hi"))
            for c in cols
        ]
    )
    base = wide.select("_rows", F.inline(stack))
    long = long_values(df, cols)
    distinct = long.filter(F.col("value").isNotNull()).select("feature", "value").distinct().groupBy("feature").agg(
        F.count(F.lit(1)).alias("distinct")
    )
    med = exact_quantiles(long, ["feature"], "value", [0.5]).select("feature", F.col("q_0").alias("median"))
    out = base.join(distinct, "feature", "left").join(med, "feature", "left")
    return out.select(
        "feature",
        "dtype",
        F.col("missing").cast("bigint").alias("missing"),
        missing_pct(F.col("missing"), F.col("_rows")).alias("missing_pct"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.round("lo", 3).alias("min_value"),
        F.round("median", 3).alias("median_value"),
        F.round("hi", 3).alias("max_value"),
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max per column."""
    cols = list(cols or df.columns)
    wide = df.agg(
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}") for c in cols],
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols],
    )
    stack = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"), F.col(f"mean_{c}").alias("mean"),
                     F.col(f"sd_{c}").alias("sd"), F.col(f"lo_{c}").alias("min"), F.col(f"hi_{c}").alias("max"))
            for c in cols
        ]
    )
    base = wide.select(F.inline(stack))
    q = exact_quantiles(long_values(df, cols), ["feature"], "value", [0.25, 0.5, 0.75])
    out = base.join(q.select("feature", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75")), "feature", "left")
    return out.select(
        "feature", F.col("n").cast("bigint"), "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min", "q25", "q50", "q75", "max",
    )


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Interquartile fences per column and the count and share of values strictly outside them."""
    long = long_values(df, cols)
    q = exact_quantiles(long, ["feature"], "value", [0.25, 0.75])
    fences = q.select(
        "feature",
        (F.col("q_0") - F.lit(k) * (F.col("q_1") - F.col("q_0"))).alias("lo"),
        (F.col("q_1") + F.lit(k) * (F.col("q_1") - F.col("q_0"))).alias("hi"),
    )
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    # One fence row per column, so the broadcast is bounded by the column count.
    counted = long.join(F.broadcast(fences), "feature", "left").groupBy("feature").agg(
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("outlier_count"),
    )
    out = counted.withColumn("_k", F.lit(1)).join(F.broadcast(rows.withColumn("_k", F.lit(1))), "_k")
    return out.select(
        "feature",
        F.round("lo", 3).alias("iqr_lower"),
        F.round("hi", 3).alias("iqr_upper"),
        F.col("outlier_count").cast("bigint"),
        missing_pct(F.col("outlier_count"), F.col("_rows")).alias("outlier_pct"),
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column, overall (``all``) and per ``by`` value."""
    long = long_values(df, cols, extra=[by])
    both = long.select("feature", F.lit("all").alias("grp"), "value").unionByName(
        long.filter(F.col(by).isNotNull()).select("feature", F.col(by).cast("string").alias("grp"), "value")
    ).filter(F.col("value").isNotNull())
    q = exact_quantiles(both, ["feature", "grp"], "value", [0.25, 0.5, 0.75])
    fences = q.select(
        "feature", "grp", "n",
        F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"),
        (F.col("q_0") - F.lit(k) * (F.col("q_2") - F.col("q_0"))).alias("lo"),
        (F.col("q_2") + F.lit(k) * (F.col("q_2") - F.col("q_0"))).alias("hi"),
    )
    # Bounded by columns x groups.
    agg = both.join(F.broadcast(fences), ["feature", "grp"], "inner").groupBy("feature", "grp").agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("outliers"),
    )
    return agg.select("feature", "grp", F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("bigint"))


def histogram(df: DataFrame, col: str, by: str, bins: int) -> DataFrame:
    """Equal-width bins over each class's own range, last bin closed, empty bins included.

    A value's bin is the number of bin edges at or below it (capped at the
    last bin), computed with one division and corrected against the exact
    edges, so boundary values fall where the edge comparison puts them.
    """
    vals = df.select(F.col(by), F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull() & F.col(by).isNotNull())
    stats = vals.groupBy(by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(k):
        return F.col("lo") + k * F.col("w")

    # One stats row per class: bounded.
    tagged = vals.join(F.broadcast(stats), by, "inner")
    guess = F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int")
    tagged = tagged.withColumn("_b", F.when(F.col("w") == 0, F.lit(1)).otherwise(guess))
    tagged = tagged.withColumn(
        "_b",
        F.when((F.col("w") > 0) & (F.col("_b") > 1) & (F.col("x") < edge(F.col("_b") - 1)), F.col("_b") - 1)
        .when((F.col("w") > 0) & (F.col("_b") < bins) & (F.col("x") >= edge(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = tagged.groupBy(by, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(by, "lo", "w", "n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    return out.select(
        F.col(by),
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        "count",
        F.when(F.col("w") > 0, F.col("count") / (F.col("n") * F.col("w"))).alias("density"),
    )


def density_curve(df: DataFrame, col: str, grid: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``sd * n^(-1/5)`` on an even grid.

    Values are counted first, so each distinct value is weighed once per grid
    point; the grid is a fixed ``grid`` rows, broadcast.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = F.when(F.lit(grid) > 1, (F.col("hi") - F.col("lo")) / F.lit(float(max(grid - 1, 1)))).otherwise(F.lit(0.0))
    counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Every distinct value meets each of the fixed ``grid`` points once.
    spread = counts.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k")
    spread = spread.select("x", "c", "n", "h", "lo", step.alias("step"), F.explode(F.sequence(F.lit(1), F.lit(grid))).alias("point"))
    spread = spread.withColumn("g", F.col("lo") + (F.col("point") - 1) * F.col("step"))
    kernel = F.exp(-F.pow((F.col("g") - F.col("x")) / F.nullif(F.col("h"), F.lit(0.0)), 2) / 2) / F.lit(math.sqrt(2 * math.pi))
    dens = spread.groupBy("point").agg(
        F.first("g").alias("x"), F.first("n").alias("n"), F.first("h").alias("h"), F.sum(F.col("c") * kernel).alias("_s")
    )
    return dens.select(
        F.col("point").cast("int"),
        "x",
        F.when((F.col("h") > 0), F.col("_s") / (F.col("n") * F.col("h"))).alias("density"),
    )


def crosstab(df: DataFrame, cols: Sequence[str], label: str, max_distinct: int = 6) -> DataFrame:
    """Counts by class for each value of every column with at most ``max_distinct`` values."""
    long = long_values(df, cols, extra=[label]).filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 0).alias("n_normal"),
        F.count_if(F.col(label) == 1).alias("n_stunted"),
    )
    few = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") <= max_distinct)
    return counts.join(F.broadcast(few.select("feature")), "feature", "left_semi").select(
        "feature", "value", F.col("n_normal").cast("bigint"), F.col("n_stunted").cast("bigint")
    )


def lump_categories(df: DataFrame, col: str, by: str, top: int = 8, other: str = "Other") -> DataFrame:
    """Keep the ``top`` most frequent values (ties by text), lump the rest into ``other``, count by class."""
    vals = df.filter(F.col(col).isNotNull())
    freq = vals.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    keep = freq.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(top).select(F.col(col).alias("_keep"))
    # At most ``top`` rows.
    tagged = vals.join(F.broadcast(keep), F.col(col) == F.col("_keep"), "left")
    cat = F.when(F.col("_keep").isNotNull(), F.col(col)).otherwise(F.lit(other))
    return tagged.groupBy(cat.alias("category"), F.col(by).alias(by)).agg(F.count(F.lit(1)).alias("count"))


def column_roles(df: DataFrame, cols: Sequence[str], continuous_above: int = 5, categorical_upto: int = 6) -> DataFrame:
    """Continuous: numeric with more than 5 distinct values; categorical: text or at most 6."""
    numeric = {c: isinstance(df.schema[c].dataType, T.NumericType) for c in cols}
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "feature", "value")
    distinct = long.filter(F.col("value").isNotNull()).select("feature", "value").distinct().groupBy("feature").agg(
        F.count(F.lit(1)).alias("distinct")
    )
    names = df.sparkSession.createDataFrame([(c, numeric[c]) for c in cols], "feature string, numeric boolean")
    out = names.join(distinct, "feature", "left").withColumn("distinct", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint"))
    return out.select(
        "feature",
        "distinct",
        (F.col("numeric") & (F.col("distinct") > continuous_above)).alias("is_continuous"),
        (~F.col("numeric") | (F.col("distinct") <= categorical_upto)).alias("is_categorical"),
    )


def _batch_moments(x: np.ndarray) -> list[np.ndarray]:
    """For every pair (i, j) of columns over the rows where both are present: count, means, co-moments and extremes."""
    held = ~np.isnan(x)
    center = np.where(held.any(axis=0), np.nanmean(np.where(held.any(axis=0), x, 0.0), axis=0), 0.0)
    apart, both = np.where(held, x - center, 0.0), held.astype(float)
    n = both.T @ both
    sums, squares, products = apart.T @ both, (apart * apart).T @ both, apart.T @ apart
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = sums / n
        sxx, sxy = squares - sums * mean, products - sums * sums.T / n
    low, high = (np.stack([side(np.where(held & held[:, j:j + 1], x, fill), axis=0) for j in range(x.shape[1])], axis=1)
                 for side, fill in ((np.min, np.inf), (np.max, -np.inf)))
    mean = mean + center[:, None]
    return [n, mean, mean.T, sxx, sxx.T, sxy, low, high, low.T, high.T]


MOMENTS = ("n", "mx", "my", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y")


def _pair_moments(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Co-moments per column pair over rows where both values are present.

    Each batch of rows becomes one row per pair, whatever its size; those are merged
    by the usual rule for co-moments of two parts. Columns that are constant on
    a pair's rows have a sum of squares of exactly 0.
    """
    cols = sorted({c for p in pairs for c in p})
    at = np.array([(cols.index(a), cols.index(b)) for a, b in pairs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _batch_moments(np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in cols], axis=1))
                values = [m[at[:, 0], at[:, 1]] for m in found]
                full = np.flatnonzero(values[0])
                yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(pa.array(v[full]) for v in values)], names=["pair", *MOMENTS])

    cast = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = cast.mapInArrow(run, "pair int, " + ", ".join(f"{m} double" for m in MOMENTS))

    def between(x: str, y: str) -> Column:
        return F.sum(F.col("n") * F.col(x) * F.col(y)) - F.sum(F.col("n") * F.col(x)) * F.sum(F.col("n") * F.col(y)) / F.sum("n")

    return parts.groupBy("pair").agg(
        F.sum("n").alias("n"), (F.sum("sxy") + between("mx", "my")).alias("sxy"),
        F.when(F.min("low_x") < F.max("high_x"), F.sum("sxx") + between("mx", "mx")).otherwise(0.0).alias("sxx"),
        F.when(F.min("low_y") < F.max("high_y"), F.sum("syy") + between("my", "my")).otherwise(0.0).alias("syy"),
    )


def _pearson(same: bool) -> Column:
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return F.when(ok, F.lit(1.0) if same else F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present (diagonal included).

    r is null with fewer than two complete rows or a constant column.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    moments = _pair_moments(df, pairs)
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    r = moments.join(F.broadcast(names), "pair").withColumn(
        "r", F.when(F.col("col_a") == F.col("col_b"), _pearson(True)).otherwise(_pearson(False))
    )
    return r.select("col_a", "col_b", "r").unionByName(
        r.filter(F.col("col_a") != F.col("col_b")).select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    )


def top_correlated(df: DataFrame, cols: Sequence[str], label: str, k: int) -> DataFrame:
    """The ``k`` columns most correlated with ``label`` in absolute value (label last among ties)."""
    order = [c for c in cols if c != label] + [label]
    moments = _pair_moments(df, [(c, label) for c in order])
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(order)], "pair int, feature string")
    r = moments.join(F.broadcast(names), "pair").withColumn(
        "r", F.when(F.col("feature") == F.lit(label), _pearson(True)).otherwise(_pearson(False))
    )
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("pair"))
    return r.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", "r"
    )


def correlation_triangle(df: DataFrame, cols: Sequence[str], label: str, k: int) -> DataFrame:
    """Correlations among the ``k`` columns most correlated with ``label``, one row per pair of ranks ``rank_b <= rank_a``."""
    top = top_correlated(df, cols, label, k).select("rank", "feature")
    a, b = (top.select(F.col("rank").alias(f"rank_{s}"), F.col("feature").alias(f"col_{s}")) for s in "ab")
    # At most k rows on either side.
    matrix = correlation_matrix(df, cols).join(F.broadcast(a), "col_a").join(F.broadcast(b), "col_b")
    return matrix.where("rank_b <= rank_a").select("rank_a", "rank_b", "col_a", "col_b", "r")


def shared_distributions(df: DataFrame, cols: Sequence[str], by: str, bins: int, continuous_above: int) -> DataFrame:
    """Histogram and Gaussian kernel density of each column with more than ``continuous_above`` values, per class.

    Both classes (0 and 1) share the bins, and the curve is read at their midpoints. Values are
    counted first; every distinct one then meets each of the ``bins`` midpoints once.
    """
    counts = long_values(df, cols, [by]).where(F.col("value").isNotNull() & F.col(by).isin(0, 1)).groupBy("feature", by, "value").agg(F.count("*").alias("c"))
    spans = counts.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count_distinct("value").alias("values"))
    spans = spans.where(F.col("values") > continuous_above).drop("values")
    totals = counts.groupBy("feature", by).agg(F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("value")) / F.sum("c")).alias("mean"))
    # The broadcast tables have one row per column and class.
    squares = counts.join(F.broadcast(totals), ["feature", by]).groupBy("feature", by).agg(
        F.first("n").alias("n"), F.sum(F.col("c") * F.pow(F.col("value") - F.col("mean"), 2)).alias("ss"))
    width = squares.select("feature", by, "n", (F.sqrt(F.try_divide("ss", F.col("n") - 1)) * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    classes = spans.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias(by)).join(width, ["feature", by], "left")
    grid = classes.withColumn("w", (F.col("hi") - F.col("lo")) / bins).select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.withColumn("bin_lo", F.col("lo") + (F.col("bin") - 1) * F.col("w"))
    own = F.least(F.floor(bins * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)) == F.col("bin")
    apart = (F.col("lo") + (F.col("bin") - 0.5) * F.col("w") - F.col("value")) / F.col("h")
    met = counts.join(F.broadcast(grid), ["feature", by]).groupBy("feature", by, "bin").agg(
        F.sum(F.when(own, F.col("c")).otherwise(0)).alias("count"), F.sum(F.when(F.col("h") > 0, F.col("c") * F.exp(-apart * apart / 2))).alias("kernel"))
    out = grid.join(met, ["feature", by, "bin"], "left")
    return out.select(
        "feature", F.col(by).cast("int").alias(by), F.col("bin").cast("int").alias("bin"), "bin_lo", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"), (F.col("kernel") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("curve"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = df.filter(F.col(col).isNotNull()).agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    # The total is one row, so it is broadcast to however many values there are.
    out = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return out.select(col, "count", (F.col("count") / F.col("_total")).alias("share"))


# ---------------------------------------------------------------- survey modules

def module_inventory(df: DataFrame, module: str, order_col: str = "src_row", samples: int = 5) -> DataFrame:
    """Per column: type, missing count and share, and the first distinct values in file order.

    Values are reduced to their first position per (column, value) and the
    first ``samples`` per column are kept with a ranking window whose limit
    Spark applies before the shuffle, so a column of unique values never
    meets in one task.
    """
    cols = [c for c in df.columns if c != order_col and c != "pidlink_norm"]
    types = {c: type_name(df.schema[c].dataType) for c in cols}

    def missing(c):
        col = F.col(c)
        return col.isNull() | F.isnan(col) if types[c] == "double" else col.isNull()

    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(c) for c in cols])
    counts = wide.unpivot("_rows", cols, "column_name", "missing_count")
    text = df.select(order_col, *[F.when(~missing(c), F.col(c).cast("string")).alias(c) for c in cols])
    long = text.unpivot(order_col, cols, "column_name", "v").filter(F.col("v").isNotNull())
    firsts = long.groupBy("column_name", "v").agg(F.min(order_col).alias("_pos"))
    w = Window.partitionBy("column_name").orderBy("_pos", "v")
    top = firsts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= samples)
    joined = top.groupBy("column_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "v"))), lambda s: s["v"]), " | ").alias("sample_values")
    )
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in cols], "column_name string, dtype string")
    out = names.join(counts, "column_name", "left").join(joined, "column_name", "left")
    return out.select(
        F.lit(module).alias("source_file"),
        "column_name",
        "dtype",
        F.col("missing_count").cast("bigint"),
        missing_pct(F.col("missing_count"), F.col("_rows")).alias("missing_pct"),
        F.coalesce(F.col("sample_values"), F.lit("")).alias("sample_values"),
        F.lit("needs_codebook_validation").alias("status"),
    )


def approx_module_profile(df: DataFrame, module: str, order_col: str = "src_row", rsd: float = 0.02) -> DataFrame:
    """Exact rows and missing counts, approximate distinct count and median, per column, in one pass."""
    cols = [c for c in df.columns if c != order_col and c != "pidlink_norm"]
    types = {c: df.schema[c].dataType for c in cols}

    def present(c):
        col = F.col(c)
        return F.when(~F.isnan(col), col) if isinstance(types[c], T.DoubleType) else col

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(present(c).isNull()).alias(f"m{i}"))
        aggs.append(F.approx_count_distinct(present(c), rsd).alias(f"d{i}"))
        if isinstance(types[c], T.NumericType):
            aggs.append(F.percentile_approx(present(c).cast("double"), 0.5, 10000).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m{i}").alias("missing"),
            F.col(f"d{i}").alias("approx_distinct"),
            (F.col(f"q{i}") if isinstance(types[c], T.NumericType) else F.lit(None).cast("double")).alias("approx_median"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(
        F.lit(module).alias("source_file"), F.col("_rows").alias("rows"), F.inline(F.array(*rows))
    ).select("source_file", "column_name", F.col("rows").cast("bigint"), F.col("missing").cast("bigint"),
             F.col("approx_distinct").cast("bigint"), F.col("approx_median").cast("double"))


def flag_inventory(df: DataFrame, flags: Sequence[tuple[str, str]]) -> DataFrame:
    """Per derived flag: source module, type, missing count and share, and a value -> count map."""
    cols = [f for f, _ in flags]
    src = dict(flags)
    types = {c: type_name(df.schema[c].dataType) for c in cols}
    long = df.select(*[F.col(c).cast("int").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column_name").agg(
        F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("missing_count"),
        F.map_from_entries(F.array_sort(F.collect_list(F.when(F.col("v").isNotNull(), F.struct("v", "n"))))).alias("value_counts"),
    )
    names = df.sparkSession.createDataFrame([(c, src[c], types[c]) for c in cols], "column_name string, source_file string, dtype string")
    out = names.join(per, "column_name", "left")
    return out.select(
        "source_file", "column_name", "dtype",
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
        missing_pct(F.col("missing_count"), F.col("_rows")).alias("missing_pct"),
        F.col("value_counts").cast("map<int,bigint>").alias("value_counts"),
        F.col("column_name").alias("candidate_feature"),
        F.lit("Accepted").alias("status"),
        F.lit("Kept as separate binary feature").alias("notes"),
    )
