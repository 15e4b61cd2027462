"""Aggregate expressions with exact decimal arithmetic.

Averages are an exact decimal quotient of the decimal sum by the count, so rounding happens once
(Spark's ``avg`` on decimals rounds to 6 places first, which could round twice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_avg(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c) / F.count(c).cast("decimal(20,0)")


def round_to(c: Column, scale: int, dtype: str) -> Column:
    """Round half away from zero to ``scale`` places and cast to ``dtype``."""
    return F.round(c, scale).cast(dtype)


def double_avg(c: str | Column) -> Column:
    """Average as a double from the exact sum (so it does not depend on partition order)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))
