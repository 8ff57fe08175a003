"""Column expressions that read survey identifiers and coded answers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# A number as a person would write it: optional sign, digits and point, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def normalize_id(c: Column | str, width: int = 9) -> Column:
    """Canonical identifier text.

    A plain decimal number is truncated to its integer part and left-padded
    with zeros to ``width`` characters; longer numbers stay whole. Anything
    else, including null, gives null. Works on text, so identifiers longer
    than a 64-bit integer keep every digit.
    """
    text = _col(c).cast("string")
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    digits = F.regexp_replace(whole, r"^0+(?=[0-9])", "")
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    return F.when(text.rlike(PLAIN_DECIMAL), padded)


def parse_number(c: Column | str) -> Column:
    """Trimmed text read as a double when it looks like a number, else null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def parse_code(c: Column | str) -> Column:
    """The number written before the first colon (or the whole text if none)."""
    return parse_number(F.substring_index(_col(c).cast("string"), ":", 1))


def labelled_code(c: Column | str) -> Column:
    """The code of a ``code:label`` answer; bare numbers and other text give null."""
    text = _col(c).cast("string")
    return F.when(text.contains(":"), parse_code(text))


def truncate(c: Column | str) -> Column:
    """Drop the fraction of a double, towards zero, keeping it a double."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def parse_code_below(c: Column | str, ceiling: float) -> Column:
    """Truncated code, null at or above ``ceiling`` (a "don't know" code range)."""
    code = truncate(parse_code(c))
    return F.when(code < ceiling, code.cast("int"))


def parse_sex(c: Column | str, male: int = 1, female: int = 3) -> Column:
    """Survey sex code to the growth-standard sex: boys 1, girls 2, else null."""
    code = truncate(parse_code(c))
    return F.when(code == male, F.lit(1)).when(code == female, F.lit(2))
