"""Derived child fields the registry maintains on every write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.schemas import AGE_GROUPS, UNKNOWN_AGE_GROUP


def age_group(age) -> Column:
    """Class label for an age; negative or null ages are ``Unknown``."""
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull() | (a < 0), F.lit(UNKNOWN_AGE_GROUP))
    bands = list(AGE_GROUPS)
    for (low, label), (next_low, _) in zip(bands, bands[1:]):
        expr = expr.when(a < next_low, F.lit(label))
    return expr.otherwise(F.lit(bands[-1][1]))


def default_relationship(relationship, gender) -> Column:
    """Keep a stored relationship; if null or empty, Son/Daughter by gender, else Child."""
    rel = F.col(relationship) if isinstance(relationship, str) else relationship
    g = F.col(gender) if isinstance(gender, str) else gender
    return (
        F.when(rel.isNotNull() & (rel != F.lit("")), rel)
        .when(g == F.lit("Male"), F.lit("Son"))
        .when(g == F.lit("Female"), F.lit("Daughter"))
        .otherwise(F.lit("Child"))
    )
