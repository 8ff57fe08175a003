"""Column encoders that turn survey answers into model features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthkit.functions.codes import _col


def recode_binary(
    c: Column | str,
    ones: Iterable[float],
    zeros: Iterable[float] | None = None,
    nulls: Iterable[float] = (),
) -> Column:
    """Survey code to 1, 0 or null.

    Codes in ``ones`` give 1 and codes in ``nulls`` give null. With ``zeros``
    given, only those codes give 0 and any other code gives null; without it,
    every remaining code gives 0. A null (or NaN) input always gives null.
    """
    c = _col(c)
    ones, nulls = [float(v) for v in ones], [float(v) for v in nulls]
    present = c.isNotNull() & ~F.isnan(c)
    expr = F.when(~present, F.lit(None))
    if nulls:
        expr = expr.when(c.isin(nulls), F.lit(None))
    expr = expr.when(c.isin(ones), F.lit(1))
    if zeros is None:
        expr = expr.otherwise(F.lit(0))
    else:
        expr = expr.when(c.isin([float(v) for v in zeros]), F.lit(0))
    return expr.cast("int")


def map_values(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Exact-match lookup of a value in a literal map; unmatched gives ``default``."""
    c = _col(c)
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), c)
    return found if default is None else F.coalesce(found, F.lit(default))


def invert_groups(groups: Mapping) -> dict:
    """``{group: (codes...)}`` to ``{code: group}``."""
    return {code: group for group, codes in groups.items() for code in codes}


def membership_flag(c: Column | str, values: Iterable) -> Column:
    """1 if the value is in the set, 0 if not; null stays null."""
    return _col(c).isin(list(values)).cast("int")


def presence_flag(c: Column | str) -> Column:
    """1 if any value is present, else 0; never null."""
    return _col(c).isNotNull().cast("int")


def one_hot(df: DataFrame, c: str, prefix: str, categories: Iterable[str]) -> DataFrame:
    """One 0/1 column per category, named ``prefix_category``.

    The categories are passed in (saved with a model) rather than discovered
    from the data, so the output schema never depends on the rows present.
    """
    return df.withColumns(
        {f"{prefix}_{cat}": F.col(c).eqNullSafe(F.lit(cat)).cast("int") for cat in categories}
    )


def age_at_event(age_years: Column | str, months_ago: Column | str) -> Column:
    """Age in years at an event that happened ``months_ago`` months before."""
    return _col(age_years) - _col(months_ago) / F.lit(12.0)


def below_flag(c: Column | str, limit: float) -> Column:
    """1 when strictly below ``limit``, 0 otherwise; null stays null."""
    return (_col(c) < F.lit(limit)).cast("int")


def outside_flag(c: Column | str, lo: float, hi: float) -> Column:
    """1 when strictly below ``lo`` or above ``hi``; null stays null."""
    c = _col(c)
    return ((c < F.lit(lo)) | (c > F.lit(hi))).cast("int")
