"""Joins that link survey records, and guards that keep them one-to-one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class JoinFanOut(RuntimeError):
    """A lookup join would change the number of rows."""


def key_duplicates(df: DataFrame, keys: Sequence[str], link: str) -> DataFrame:
    """One row describing how repeated the lookup keys of a module are.

    ``keys``: distinct keys with no null part; ``repeated_keys``: keys on more
    than one row; ``rows_in_repeats``: rows carrying those keys. Rows are
    counted per key map-side first, so the shuffle carries one row per key and
    task, whatever the skew.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    per_key = df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_repeats"),
    ).select(F.lit(link).alias("link"), "keys", "repeated_keys", "rows_in_repeats")


def spread_nulls(key: Column, by: Column) -> Column:
    """A text join key whose nulls are replaced by values that differ per ``by``.

    An outer join keeps rows without a key and deals all of them to one task. With
    a key of their own they spread evenly. ``by`` identifies a row; the made keys begin
    with ``-``, so keys on the other side must not.
    """
    return F.coalesce(key, F.concat(F.lit("-"), by.cast("string")))


def check_same_count(expected: int, actual: int, what: str) -> None:
    """Raise :class:`JoinFanOut` when a linked table's row count has changed."""
    if expected != actual:
        raise JoinFanOut(f"{what}: expected {expected} rows, got {actual}")
