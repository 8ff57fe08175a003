"""Projections, filters and cleaning steps over survey tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit import presets
from growthkit.functions.codes import nan_to_null, parse_number


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Select ``keep`` (all if None), rename, then drop; absent drops are ignored."""
    if keep is not None:
        df = df.select(*keep)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    drop = [c for c in drop if c in df.columns]
    return df.drop(*drop) if drop else df


def null_outside_range(col: Column | str, lo: float, hi: float) -> Column:
    """The value when it lies in ``[lo, hi]``, else null (removes sentinels such as 999)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(lo, hi), c)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.na.drop(how="any", subset=list(cols))


def drop_implausible(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Drop values strictly outside ``[lo, hi]``; nulls pass through."""
    c = F.col(col)
    return df.filter(c.isNull() | c.between(lo, hi))


def sentinel_to_null(c: Column | str) -> Column:
    """Null for "no answer" labels: exact sentinels, any "don't know", any ``99:`` code."""
    c = F.col(c) if isinstance(c, str) else c
    bad = (
        c.isin(list(presets.MISSING_LABELS))
        | F.lower(c).contains(presets.DONT_KNOW_FRAGMENT)
        | c.startswith(presets.MISSING_PREFIX)
    )
    return F.when(~bad, c)


def null_sentinels(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Apply :func:`sentinel_to_null` to every text column (or the listed ones)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: sentinel_to_null(c) for c in cols}) if cols else df


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of the given columns with constants."""
    return df.na.fill(dict(values))


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to numbers; unparsable text and NaN become null."""
    out = {}
    for c, t in types.items():
        field = df.schema[c].dataType
        value = parse_number(c) if isinstance(field, T.StringType) else F.col(c).cast("double")
        out[c] = nan_to_null(value).cast(t)
    return df.withColumns(out)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str = "src_row") -> DataFrame:
    """Keep the first row (smallest ``order_by``) of each key.

    Rows with a null key part form their own groups, as in the source files.
    Written as an aggregation, so Spark combines rows map-side before the
    shuffle: a hot key (say a collective household) is reduced to one row per
    task before any exchange, instead of being sent whole to one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order_by)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
    )


def dedup_exact(df: DataFrame, cols: Sequence[str], id_col: str = "row_id", count_col: str | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal nulls), keeping the smallest id."""
    aggs = [F.min(id_col).alias(id_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*cols).agg(*aggs)
    return out.select(id_col, *cols, *([count_col] if count_col else []))
