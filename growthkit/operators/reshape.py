"""Sorting, limiting and stacking tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int | None = None) -> DataFrame:
    """Sorted rows, optionally the first ``k``; callers add a tie-breaking column for a stable order.

    With ``k`` Spark keeps the top rows per task before merging, so the whole
    table is never sorted.
    """
    out = df.orderBy(*order_by)
    return out.limit(k) if k is not None else out


def union_tagged(frames: Sequence[DataFrame], tags: Sequence[Mapping[str, object]]) -> DataFrame:
    """Stack tables by column name, adding tag columns (such as model and split); duplicates are kept."""
    out = None
    for df, tag in zip(frames, tags):
        tagged = df.select(*[F.lit(v).alias(k) for k, v in tag.items()], *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
