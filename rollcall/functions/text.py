"""Cleaning of raw text cells.

Spreadsheet and form cells arrive as text with stray white space (tabs,
no-break spaces), numbers written as ``7.0`` and words where numbers belong.
These helpers are native Column expressions, so they run inside whole-stage
code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.schemas import GENDERS

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line separator, paragraph separator, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Numbers in cells are read as exact decimals before any truncation.
_DECIMAL = "decimal(38,9)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim Unicode white space at both ends; empty text becomes null.

    Inner spaces and letter case are kept.
    """
    return F.nullif(F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE)), F.lit(""))


def _number(c) -> Column:
    """A cleaned cell as a decimal that keeps its integer part and whether it has a fraction.

    Digits beyond the scale would round; they become one 1 unless all are 0.
    """
    return F.regexp_replace(clean(c), r"(\.[0-9]{7})[0-9]*[1-9][0-9]*$", "$11").try_cast(_DECIMAL)


def decimal_int_or_zero(c) -> Column:
    """Read a cleaned cell as a decimal truncated toward zero, else 0.

    ``'7.0'`` and ``' 7'`` give 7, ``'seven'``, blank and null give 0.
    """
    as_decimal = _number(c)
    return F.coalesce(as_decimal.try_cast("int"), F.lit(0))


def source_key(c) -> Column:
    """A workbook's parent key: the cleaned cell read as an integer.

    ``'123.0'`` and ``' 123 '`` give 123; fractions, words and blanks give null.
    """
    as_decimal = _number(c)
    return F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast("bigint"))


def is_checked_in(c) -> Column:
    """True when the cleaned cell reads as the number 1 (``'1'``, ``'1.0'``)."""
    return F.coalesce(_number(c) == F.lit(1), F.lit(False))


def form_gender(c) -> Column:
    """The form's gender rule: exactly ``Male`` or ``Female``, anything else ``Male``."""
    value = clean(c)
    return F.when(value.isin(*GENDERS), value).otherwise(F.lit(GENDERS[0]))


def name_key(c) -> Column:
    """Case-insensitive identity of a name: Unicode upper case."""
    return F.upper(_col(c))
