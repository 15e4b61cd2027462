"""Estimated employee identity and headcounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.schemas import IDENTITY_COLUMNS


def identity_struct(prefix: str = "") -> Column:
    """The identity as one struct value; a null start date is a member (nulls compare equal in a struct)."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in IDENTITY_COLUMNS])


def headcount() -> Column:
    """Number of distinct identities."""
    return F.count_distinct(identity_struct())
