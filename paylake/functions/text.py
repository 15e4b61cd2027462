"""Text normalization expressions.

White space means Unicode white space (spaces, tabs, newlines, no-break and other wide spaces, and the
ASCII separator controls), the same characters a Python ``str.strip()`` removes. Spark's ``trim`` only
removes the ASCII space, so these expressions use regular expressions instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.schemas import HEADER_RENAMES, NA_TOKENS, TEXT_NULL_WORDS

# Unicode white space: the characters Python's str.isspace() accepts (ASCII controls, separators,
# next line, no-break space and the wide spaces), listed in code-point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_OTHER_WS = WHITESPACE.replace(" ", "")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_upper(c: str | Column, fill: str | None = None) -> Column:
    """Trim Unicode white space and upper-case; a null becomes ``fill``."""
    out = F.upper(strip_ws(c))
    return out if fill is None else F.coalesce(out, F.lit(fill))


def na_to_null(c: str | Column, tokens: list[str] = NA_TOKENS) -> Column:
    """A value spelled exactly as a missing-value word becomes null; anything else is kept as is."""
    c = _col(c)
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def plain_text(c: str | Column) -> Column:
    """A raw value trimmed, upper-cased and with inner white space collapsed to one space; null for a missing-value word."""
    # Every white-space character becomes a plain space (a character map) before spaces are collapsed.
    # Most values are plain ASCII with single spaces and have nothing to map or collapse.
    c = _col(c)
    collapsed = F.regexp_replace(F.translate(c, _OTHER_WS, " " * len(_OTHER_WS)), " {2,}", " ")
    return F.when(~c.isin(NA_TOKENS), F.upper(F.trim(F.when(c.rlike("[^ -~]|  "), collapsed).otherwise(c))))


def fill_text(plain: str | Column, fill: str = "UNKNOWN") -> Column:
    """``fill`` in place of a plain text that is null, empty or a null word (NAN, NONE, NULL)."""
    plain = _col(plain)
    return F.coalesce(F.when(~plain.isin(TEXT_NULL_WORDS), plain), F.lit(fill))


def clean_text(c: str | Column, fill: str = "UNKNOWN") -> Column:
    """First-pass text cleaning of a raw value.

    Null or a missing-value word gives ``fill``; otherwise trim, upper-case and collapse inner white
    space to one space; an empty result or a null word (NAN, NONE, NULL) gives ``fill``.
    """
    return fill_text(plain_text(c), fill)


def fill_middle_initial(plain: str | Column) -> Column:
    """Blank in place of a plain middle initial that is missing or spelled UNKNOWN."""
    plain = _col(plain)
    return F.coalesce(F.when(~plain.isin([*TEXT_NULL_WORDS, "UNKNOWN"]), plain), F.lit(""))


def clean_middle_initial(c: str | Column) -> Column:
    """Middle initial: cleaned like other text, blank instead of UNKNOWN when missing."""
    return fill_middle_initial(plain_text(c))


def second_pass_text(c: str | Column, blank_unknown: bool = False) -> Column:
    """Second pass before modelling: null to UNKNOWN, trim, upper-case; inner spacing kept.

    With ``blank_unknown`` (the middle initial), an UNKNOWN result becomes the empty string.
    """
    out = strip_upper(c, fill="UNKNOWN")
    if blank_unknown:
        out = F.when(out == "UNKNOWN", F.lit("")).otherwise(out)
    return out


def raw_column_name(name: str) -> str:
    """Raw header to the extract's column name: trim, lower-case, space and '/' to '_'."""
    return re.sub(r"[ /]", "_", name.strip().lower())


def standardize_header(name: str) -> str:
    """Raw header to cleaned column name (the extract's name, then the cleaned-table renames)."""
    out = raw_column_name(name)
    return HEADER_RENAMES.get(out, out)
