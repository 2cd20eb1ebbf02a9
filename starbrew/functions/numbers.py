"""Parsing of coordinate texts into doubles.

Two policies exist. The lenient one casts text to a number the forgiving way many SQL
engines do: it reads the longest leading decimal number after white space and gives 0.0
when there is none. The strict one accepts only texts that are wholly a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starbrew.functions.text import ColumnOrName, _col, trim_spaces

# A decimal number: optional sign, digits with an optional point and fraction (or a
# point and digits), optional exponent.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
LEADING_NUMBER = r"^\s*(" + DECIMAL_NUMBER + r")"
WHOLE_NUMBER = r"^\s*(" + DECIMAL_NUMBER + r")\s*$"

# Trimmed texts that mean "no value" (lower case only).
MISSING_TEXTS = ("", "null")


def is_missing_number(c: ColumnOrName) -> Column:
    """NULL, or text that trims (spaces only) to '' or 'null'."""
    c = _col(c)
    return c.isNull() | trim_spaces(c).isin(*MISSING_TEXTS)


def leading_number_text(c: ColumnOrName) -> Column:
    """The longest leading decimal number after white space, or '' when there is none."""
    return F.regexp_extract(_col(c), LEADING_NUMBER, 1)


def is_whole_number(c: ColumnOrName) -> Column:
    return _col(c).rlike(WHOLE_NUMBER)


def parse_number(c: ColumnOrName, strict: bool = False) -> Column:
    """Text to double.

    Lenient (default): NULL for missing texts; otherwise the leading number, or 0.0 when
    the text does not start with one ('12.5N' is 12.5; 'abc', 'NULL', 'NaN' are 0.0).
    Strict: NULL unless the whole text, white space aside, is a decimal number.
    """
    c = _col(c)
    if strict:
        return F.when(is_whole_number(c), F.regexp_extract(c, WHOLE_NUMBER, 1).try_cast("double"))
    lead = leading_number_text(c).try_cast("double")
    return F.when(is_missing_number(c), F.lit(None).cast("double")).otherwise(
        F.coalesce(lead, F.lit(0.0))
    )


def number_outcome(c: ColumnOrName) -> Column:
    """How a coordinate text parses: 'missing', 'number', 'prefix' or 'zero'."""
    c = _col(c)
    return (
        F.when(is_missing_number(c), F.lit("missing"))
        .when(is_whole_number(c), F.lit("number"))
        .when(leading_number_text(c) != "", F.lit("prefix"))
        .otherwise(F.lit("zero"))
    )
