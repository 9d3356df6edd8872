"""Date parsing and calendar arithmetic for sign-ins and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import clean

# Timestamp layouts the sign-in form has produced, each with the shape of text
# it accepts.  The shape picks the one layout to parse with, so a parser only
# sees text of its own layout (a failed parse is costly) and the whole text
# must match.
SUBMITTED_FORMATS = (
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$", "M/d/yyyy H:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$", "M/d/yyyy h:mm:ss a"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
)


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_submitted(c, as_of) -> Column:
    """The service date of a form timestamp cell.

    Blank or null cells take ``as_of`` (the run date); text in none of the
    known layouts, or an impossible date or time, gives null, which the
    validation rejects.
    """
    text = clean(c)
    expr = F.when(text.isNull(), date_lit(as_of))
    for shape, layout in SUBMITTED_FORMATS:
        expr = expr.when(text.rlike(shape), F.to_date(F.try_to_timestamp(text, F.lit(layout))))
    return expr.otherwise(F.lit(None).cast("date"))


def week_start(c) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.trunc(d, "week")


def age_from_dob(dob, as_of) -> Column:
    """Completed years from birth date to ``as_of``.

    A 29 February birthday is reached on 1 March in common years.
    """
    dob = F.col(dob) if isinstance(dob, str) else dob
    today = date_lit(as_of)
    before_birthday = (F.month(today) < F.month(dob)) | (
        (F.month(today) == F.month(dob)) & (F.dayofmonth(today) < F.dayofmonth(dob))
    )
    return (F.year(today) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def landed_date(c) -> Column:
    """The ``yyyyMMdd`` date inside an export file name such as ``form_responses_20250309.csv``."""
    name = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(name, r"(\d{8})", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")))
