"""Which columns identify a row, and which refer to another table.

A profile of tables whose constraints nobody wrote down.  A set of columns is a
key when no two rows agree in all of it.  Instead of testing every set, the search
keeps what pairs of rows are known to agree in: a key has a column outside each such
agreement.  The smallest sets for which that holds are tested on all rows; each one
that fails shows a new pair, which rules out many more sets.  When none fails, these
sets are all the smallest keys.

Only one agreement per tested set comes back from a job, so what is held outside the
tables depends on the number of columns and keys, never on the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Share of a column's distinct values that must occur in a key for it to count as a reference.
MIN_FOUND_SHARE = 0.9

PROFILE = "kind string, table_name string, column_names string, target string, found_share double"


def smallest_outside(agreements: list[int], n_columns: int) -> set[int]:
    """The smallest column sets with a column outside every agreement; sets are bit masks."""
    smallest = {0}
    for agreed in agreements:
        inside = {s for s in smallest if not s & ~agreed}
        smallest -= inside
        wider = {s | 1 << c for s in inside for c in range(n_columns) if not agreed >> c & 1}
        smallest |= {w for w in wider if not any(not s & ~w for s in smallest)}
    return smallest


def _widest_agreement(rows: DataFrame, columns: int) -> DataFrame:
    """One row: ``columns`` and the most that two rows equal in them agree in, null if they are a key.

    Of each group of equal rows the smallest and the largest are compared, so a group of
    any size is combined before it is shuffled.
    """
    names = rows.columns
    group = [F.col(c).alias(f"g{i}") for i, c in enumerate(names) if columns >> i & 1]
    whole = F.struct(*names)
    pairs = rows.groupBy(*group).agg(F.min(whole).alias("a"), F.max(whole).alias("b"), F.count(F.lit(1)).alias("n"))
    equal = [F.when(F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(1 << i)).otherwise(0) for i, c in enumerate(names)]
    agreed = reduce(lambda x, y: x.bitwiseOR(y), equal).cast("long")
    return (
        pairs.where("n > 1")
        .select(agreed.alias("agreed"))
        .agg(F.max_by("agreed", F.bit_count("agreed")).alias("agreed"))
        .select(F.lit(columns).cast("long").alias("columns"), "agreed")
    )


def smallest_keys(table: DataFrame) -> list[list[str]]:
    """Every key of ``table`` of which no part is a key, as column names in ascending order.

    Columns with a null belong to no key, and an empty table has none.  Columns must be
    of types that can be ordered, at most 62 of them without nulls.
    """
    names = sorted(table.columns)
    # Names are replaced by places, so that any name will do.
    placed = table.toDF(*[f"c{names.index(c)}" for c in table.columns])
    counts = placed.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(c) for c in placed.columns]).first()
    full = [i for i in range(len(names)) if counts[f"c{i}"] == counts["n"]]
    if not counts["n"] or not full:
        return []
    rows = placed.select(*[f"c{i}" for i in full])
    agreements, keys = [0], set()
    while untested := smallest_outside(agreements, len(full)) - keys:
        tests = reduce(DataFrame.unionAll, [_widest_agreement(rows, s) for s in sorted(untested)])
        for columns, agreed in tests.collect():
            if agreed is None:
                keys.add(columns)
            else:
                agreements.append(agreed)
    return sorted([names[full[i]] for i in range(len(full)) if key >> i & 1] for key in keys)


def _references(tables: dict[str, DataFrame], keys: list[tuple[str, str]], kind: str) -> DataFrame | None:
    """Columns of type ``kind`` whose values mostly occur in one of ``keys`` of another table."""

    def typed(table: DataFrame) -> list[str]:
        return [name for name, type_name in table.dtypes if type_name == kind]

    held = [
        tables[t].select(F.lit(t).alias("key_table"), F.lit(f"{t}.{c}").alias("target"), F.col(f"`{c}`").alias("value"))
        for t, c in keys
        if c in typed(tables[t])
    ]
    if not held:
        return None
    values = reduce(
        DataFrame.unionAll,
        [
            table.select(
                F.lit(t).alias("table_name"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").alias("v")) for c in columns])).alias("x"),
            )
            for t, table in tables.items()
            if (columns := typed(table))
        ],
    )
    values = values.select("table_name", F.col("x.c").alias("column_names"), F.col("x.v").alias("value"))
    values = values.where(F.col("value").isNotNull()).distinct()
    column = ["table_name", "column_names"]
    found = (
        values.join(reduce(DataFrame.unionAll, held), "value")
        .where(F.col("table_name") != F.col("key_table"))
        .groupBy(*column, "target")
        .agg(F.count(F.lit(1)).alias("found"))
    )
    share = F.col("found") / F.col("all")
    return (
        found.join(values.groupBy(*column).agg(F.count(F.lit(1)).alias("all")), column)
        .where(share >= MIN_FOUND_SHARE)
        .select(F.lit("reference").alias("kind"), *column, "target", share.alias("found_share"))
    )


def discover_table_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The smallest keys of every table, and the columns that refer to a key of one column.

    Rows of kind ``key`` name a table's columns, joined by commas.  Rows of kind
    ``reference`` name a column, the key of another table with the same type in ``target``,
    and the share of the column's distinct values found there.  Nulls are no values.
    """
    keys = {name: smallest_keys(table) for name, table in tables.items()}
    listed = [("key", name, ",".join(key), "", None) for name, found in keys.items() for key in found]
    single = [(name, key[0]) for name, found in keys.items() for key in found if len(key) == 1]
    kinds = sorted({dict(tables[t].dtypes)[c] for t, c in single})
    parts = [_references(tables, single, kind) for kind in kinds]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None], spark.createDataFrame(listed, PROFILE))
