"""Column expressions built only from Spark's built-in functions."""

from cohortkit.functions.codes import any_slot_startswith, normalized_ndc, startswith
from cohortkit.functions.dates import (
    age_days365,
    age_years,
    iso_text,
    parse_ymd,
    window_end,
    ymd_number,
)

__all__ = [
    "age_days365",
    "age_years",
    "any_slot_startswith",
    "iso_text",
    "normalized_ndc",
    "parse_ymd",
    "startswith",
    "window_end",
    "ymd_number",
]
