"""DuckDB spellings of the cleaning rules, used by the plain-SQL statements of
each job.

Each job module keeps a SQL statement that states its result over the same
tables; the tests run it in DuckDB and compare.  These helpers keep those
statements short and make them apply the same rules as
:mod:`rollcall.functions`.
"""

from __future__ import annotations

from rollcall.functions.text import WHITE_SPACE

# The white-space set as a SQL string literal.
_WS_LITERAL = "'" + WHITE_SPACE.replace("'", "''") + "'"


def clean(x: str) -> str:
    return f"nullif(trim({x}, {_WS_LITERAL}), '')"


def decimal_int_or_zero(x: str) -> str:
    return f"coalesce(try_cast(trunc(try_cast({clean(x)} AS DECIMAL(38,9))) AS INTEGER), 0)"


def source_key(x: str) -> str:
    d = f"try_cast({clean(x)} AS DECIMAL(38,9))"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


def checked_in(x: str) -> str:
    return f"coalesce(try_cast({clean(x)} AS DECIMAL(38,9)) = 1, false)"


def form_gender(x: str) -> str:
    return f"(CASE WHEN {clean(x)} IN ('Male', 'Female') THEN {clean(x)} ELSE 'Male' END)"


def age_group(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL OR {x} < 0 THEN 'Unknown'"
        f" WHEN {x} < 3 THEN 'Nursery (0-2 years)'"
        f" WHEN {x} < 6 THEN 'Kindergarten (3-5 years)'"
        f" WHEN {x} < 10 THEN 'Primary (6-9 years)'"
        f" WHEN {x} < 13 THEN 'Juniors (10-12 years)'"
        f" ELSE 'Teens (13+ years)' END)"
    )


def week_start(x: str) -> str:
    return f"CAST(date_trunc('week', {x}) AS DATE)"


def age_from_dob(dob: str, as_of: str) -> str:
    t = f"DATE '{as_of}'"
    return (
        f"CAST(year({t}) - year({dob}) - (CASE WHEN month({t}) < month({dob})"
        f" OR (month({t}) = month({dob}) AND day({t}) < day({dob})) THEN 1 ELSE 0 END) AS INTEGER)"
    )


def parse_submitted(x: str, as_of: str) -> str:
    c = clean(x)
    shape = (
        r"(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}( (AM|PM))?"
        r"|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
        r"|\d{1,2}/\d{1,2}/\d{4})"
    )
    parsed = (
        f"CAST(coalesce(try_strptime({c}, '%m/%d/%Y %H:%M:%S'),"
        f" try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'),"
        f" try_strptime({c}, '%Y-%m-%d %H:%M:%S'),"
        f" try_strptime({c}, '%m/%d/%Y')) AS DATE)"
    )
    return (
        f"(CASE WHEN {c} IS NULL THEN DATE '{as_of}'"
        f" WHEN regexp_full_match({c}, '{shape}') THEN {parsed} END)"
    )


def slot_union(source: str, keep: str, fields: dict[str, str]) -> str:
    """UNION ALL of one SELECT per slot, ``fields`` mapping name -> ``child{k}_x``."""
    parts = []
    for k in (1, 2, 3):
        cols = ", ".join(f"{pattern.format(k=k)} AS {name}" for name, pattern in fields.items())
        parts.append(f"SELECT {keep}, {k} AS slot, {cols} FROM {source}")
    return "\nUNION ALL\n".join(parts)
