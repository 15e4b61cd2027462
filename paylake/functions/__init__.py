"""Column expressions used by the cleaning, modelling and reporting jobs (all JVM-side, no UDFs)."""

from paylake.functions.text import (
    clean_text, clean_middle_initial, second_pass_text, na_to_null, strip_upper, standardize_header,
)
from paylake.functions.numeric import clean_money, clean_hours, safe_share, is_decimal_text
from paylake.functions.dates import clean_date
from paylake.functions.labels import display_label, LABEL_REPLACEMENTS

__all__ = [
    "clean_text", "clean_middle_initial", "second_pass_text", "na_to_null", "strip_upper",
    "standardize_header", "clean_money", "clean_hours", "safe_share", "is_decimal_text", "clean_date",
    "display_label", "LABEL_REPLACEMENTS",
]
