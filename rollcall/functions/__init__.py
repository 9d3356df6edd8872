"""Column expressions: cleaning raw cells, parsing dates, and registry rules."""

from rollcall.functions.dates import age_from_dob, landed_date, parse_submitted, week_start
from rollcall.functions.registry import age_group, default_relationship
from rollcall.functions.text import (
    clean,
    decimal_int_or_zero,
    form_gender,
    is_checked_in,
    name_key,
    source_key,
)

__all__ = [
    "age_from_dob",
    "age_group",
    "clean",
    "decimal_int_or_zero",
    "default_relationship",
    "form_gender",
    "is_checked_in",
    "landed_date",
    "name_key",
    "parse_submitted",
    "source_key",
    "week_start",
]
