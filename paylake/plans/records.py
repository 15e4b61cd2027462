"""Payroll records as the modelling and question jobs read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.text import second_pass_text
from paylake.schemas import CLEANED_COLUMNS, SECOND_PASS_COLUMNS


def clean_text_second_pass(cleaned: DataFrame, *keep: str) -> DataFrame:
    """Second text pass over cleaned records: null text to UNKNOWN, trimmed and upper-cased, inner
    spacing kept; the middle initial blank when missing. All 20 columns, and those in ``keep`` as they are;
    repeats kept; idempotent."""
    exprs = []
    for c in CLEANED_COLUMNS:
        if c in SECOND_PASS_COLUMNS:
            exprs.append(second_pass_text(c, blank_unknown=(c == "middle_initial")).alias(c))
        else:
            exprs.append(F.col(c))
    return cleaned.select(*keep, *exprs)
