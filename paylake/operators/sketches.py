"""Approximate aggregates with stated error bounds (mergeable partial states, map-side combined)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_quantiles(c: Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles; the rank error is at most 1/accuracy of the group's count."""
    return F.percentile_approx(c, probabilities, accuracy)
