"""Money and hours parsing expressions: exact decimals, unreadable values become zero or null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.text import _col, na_to_null, strip_ws
from paylake.schemas import HOURS_TYPE, MONEY_TYPE

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def parse_number(text: str | Column, dtype: str, fill=0) -> Column:
    """A number's text, white space around it ignored, as an exact number; missing or unreadable gives ``fill``."""
    # The pattern guard keeps words Spark would otherwise read (Infinity, NaN, 12d) out of the cast.
    # Few numbers stand between white space, so only texts that are no number as they are get trimmed.
    text = _col(text)
    parsed = [F.when(is_decimal_text(t), t.try_cast(dtype)) for t in (text, strip_ws(text))]
    return F.coalesce(*parsed, *([] if fill is None else [F.lit(fill).cast(dtype)]))


def unmarked_money(c: str | Column) -> Column:
    """Raw money text with '$' and ',' removed."""
    return F.replace(F.replace(_col(c), F.lit("$"), F.lit("")), F.lit(","), F.lit(""))


def money_text(c: str | Column) -> Column:
    """Raw money text with '$' and ',' removed and white space trimmed (null for missing words)."""
    return strip_ws(unmarked_money(na_to_null(_col(c))))


def clean_money(c: str | Column, fill=0, dtype: str = MONEY_TYPE) -> Column:
    """Raw money text to an exact amount rounded half up to cents; missing or unreadable gives ``fill``."""
    # Missing-value and null words ('', 'nan', 'None', ...) fail the number pattern, so they fall to ``fill`` as well.
    return parse_number(unmarked_money(c), dtype, fill)


def clean_hours(c: str | Column, fill=0, dtype: str = HOURS_TYPE) -> Column:
    """Raw hours text to a number rounded half up to 2 places; anything unreadable gives ``fill``."""
    return parse_number(c, dtype, fill)


def safe_share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 (never null or infinite)."""
    return F.coalesce(F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0))),
                      F.lit(0.0))
