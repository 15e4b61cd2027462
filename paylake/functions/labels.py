"""Display labels for charts: short, title-cased names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.functions.text import _col, strip_ws

# Fixed short labels for long police and correction titles (upper-case name -> label).
LABEL_REPLACEMENTS = {
    "WARDEN-ASSISTANT DEPUTY WARDEN TED < 11/1/92": "Warden / Assistant Deputy Warden",
    "LIEUTENANT D/A COMMANDER OF DETECTIVE SQUAD": "Lieutenant / Detective Squad Commander",
    "POLICE OFFICER D/A DETECTIVE 1ST GR": "Detective 1st Grade",
    "POLICE OFFICER D/A DETECTIVE 2ND GR": "Detective 2nd Grade",
    "CAPTAIN D/A DEPUTY CHIEF": "Captain / Deputy Chief",
    "CAPTAIN D/A INSPECTOR": "Captain / Inspector",
    "LIEUTENANT D/A SPECIAL ASSIGNMENT": "Lieutenant / Special Assignment",
}


def display_label(c: str | Column, replacements: dict[str, str] = LABEL_REPLACEMENTS) -> Column:
    trimmed = strip_ws(_col(c))
    mapping = F.create_map(*[F.lit(x) for kv in replacements.items() for x in kv]) if replacements else None
    # Trailing hyphens, en and em dashes and spaces are dropped, then the name is title-cased:
    # a letter right after a letter becomes lower case, any other letter upper case.
    stripped = F.regexp_replace(trimmed, "[-–— ]+$", "")
    chars = F.split(stripped, "")
    titled = F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                (i > 0) & F.coalesce(F.try_element_at(chars, i), F.lit("")).rlike(r"^\p{L}$"), F.lower(ch)
            ).otherwise(F.upper(ch)),
        ),
        "",
    )
    if mapping is None:
        return titled
    return F.coalesce(F.try_element_at(mapping, F.upper(trimmed)), titled)
