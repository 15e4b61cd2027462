"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side that may be broadcast to every executor.
BROADCAST_BYTES = 64_000_000


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes``, counting 8 bytes a value and the length of texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() == "string"]
    row_bytes = reduce(lambda a, b: a + b, texts, F.lit(8 * len(df.columns)))
    # More rows than this are too many whatever they hold, so no more are read.
    most_rows = max_bytes // (8 * len(df.columns)) + 1
    return (df.limit(most_rows).agg(F.sum(row_bytes.cast("bigint"))).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast only when it is measured to be small; otherwise a shuffle join is
    left to the planner (AQE may still broadcast it at run time from measured sizes)."""
    return F.broadcast(df) if is_small(df) else df


def null_safe_join_condition(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality on every column with null equal to null (planned as an equi-join)."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])
