"""Start-date parsing: MM/DD/YYYY or YYYY-MM-DD real calendar dates; placeholders from 2100 on are missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.text import _col, strip_ws

PLACEHOLDER_FROM = "2100-01-01"


def parse_date(c: str | Column) -> Column:
    """A date's text, white space around it ignored, as a date; null if it is none."""
    c = _col(c)
    return F.coalesce(*[
        F.when(text.rlike(pattern), F.try_to_date(text, spelling))
        for text in (c, strip_ws(c))
        for pattern, spelling in ((r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"), (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"))])


def drop_placeholder(date: str | Column) -> Column:
    date = _col(date)
    return F.when(date < F.lit(PLACEHOLDER_FROM).cast("date"), date)


def clean_date(c: str | Column) -> Column:
    return drop_placeholder(parse_date(c))
