"""One-row results built from scalar subqueries.

Counters and scorecards combine several whole-table aggregates into one row.
Each aggregate is a scalar subquery (combined map-side, one value out), so the
row is assembled without joining tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar(df: DataFrame, aggregate: Column) -> Column:
    """``aggregate`` over the whole of ``df`` as a scalar Column."""
    return df.agg(aggregate).scalar()


def count_of(df: DataFrame) -> Column:
    return scalar(df, F.count(F.lit(1)))


def one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A one-row frame of named scalar columns, in the given order."""
    return spark.range(1).select(*[c.alias(name) for name, c in columns.items()])
