"""Roster look-up by misspelt names, from a stored index.

The index holds the different names of the roster under each of their grams (runs of one to
three characters) and the children under each name.  Its folders are cut by a checksum of
gram or name, and rows are sorted within, so a look-up reads a few folders only.

Nothing is missed: a term in which ``n`` errors are allowed is cut into ``n + 1`` pieces, and at
least one of them stands unharmed in every name that matches.  Names with such a piece are
then compared character by character.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.ordering import keep_first, materialize
from rollcall.plans.reports import children_with_parents
from rollcall.sources.files import read_parquet, write_parquet

TERMS = ("welcom desk", "boundfeild", "kwadie")
MAX_ERRORS = 2
CHARACTERS_PER_ERROR = 4
GRAM = 3
BUCKETS = 64


def _bucket(column: str):
    return (F.crc32(F.col(column).cast("binary")) % BUCKETS).cast("int").alias("bucket")


def _write(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    # Ranges divide what a frequent gram or the walk-in desk's name would gather in one task.
    ordered = rows.repartitionByRange("bucket", *order).sortWithinPartitions("bucket", *order)
    write_parquet(ordered, path, partition_by=["bucket"])


def build_roster_index(parents: DataFrame, children: DataFrame, path: str) -> str:
    """Store the index of all active children with an active parent under ``path``."""
    roster = materialize(children_with_parents(parents, children).select("child_id", "child_name", "parent_name", "parent_phone"))
    names = F.array_distinct(F.array_compact(F.array(F.lower("child_name"), F.lower("parent_name"))))
    named = roster.withColumn("name", F.explode(names))
    _write(named.select("*", _bucket("name")), f"{path}/children", ["name", "child_id"])
    # The gram without characters lists every name, for an empty term.
    grams = F.expr(
        f"array_union(array(''), flatten(transform(sequence(1, {GRAM}), n -> "
        "transform(sequence(1, greatest(length(name) - n + 1, 1)), at -> substring(name, at, n)))))"
    )
    listed = named.select("name").distinct().select(F.explode(grams).alias("gram"), "name")
    _write(listed.select("*", _bucket("gram")), f"{path}/names", ["gram", "name"])
    return path


def errors_allowed(term: str) -> int:
    return min(MAX_ERRORS, len(term) // CHARACTERS_PER_ERROR)


def _pieces(term: str) -> list[str]:
    """``term`` in lower case, cut into one piece more than errors are allowed."""
    lowered, parts = term.lower(), errors_allowed(term) + 1
    cuts = [len(lowered) * i // parts for i in range(parts + 1)]
    return [lowered[a:b] for a, b in zip(cuts, cuts[1:])]


def matching_names(spark: SparkSession, index: str, terms: Sequence[str]) -> DataFrame:
    """``(term, name, errors)`` of the roster's different names that match a term."""
    pieces = [(t, t.lower(), errors_allowed(t), p, p[:GRAM]) for t in dict.fromkeys(terms) for p in _pieces(t)]
    grams = sorted({p[-1] for p in pieces})
    listed = read_parquet(spark, f"{index}/names").where(
        F.col("bucket").isin(sorted({crc32(g.encode()) % BUCKETS for g in grams})) & F.col("gram").isin(grams)
    )
    # As many rows as the caller's terms have pieces.
    wanted = spark.createDataFrame(pieces, "term string, lowered string, allowed int, piece string, gram string")
    candidates = (
        listed.join(F.broadcast(wanted), "gram")
        .where(F.contains("name", "piece"))
        .select("term", "lowered", "allowed", "name")
        .distinct()
    )
    # The least distance to any part of the name: parts longer or shorter by more than the errors allowed can't match.
    errors = F.expr(
        "array_min(transform(sequence(1, greatest(length(name), 1)), at -> array_min(transform("
        "sequence(length(lowered) - allowed, length(lowered) + allowed), n -> levenshtein(lowered, substring(name, at, n))))))"
    )
    return candidates.withColumn("errors", errors).where("errors <= allowed").select("term", "name", "errors")


def roster_lookup(spark: SparkSession, index: str, terms: Sequence[str] = TERMS) -> DataFrame:
    """Children whose own or parent's name holds a term, give or take a few characters.

    One error is allowed for every four characters of a term, two at most.  ``errors`` is the
    smaller one of the child's and the parent's name.
    """
    # Written first, so that the planner knows how few names are left and reads only their folders.  For that it
    # also wants a condition on them, and this one always holds.
    found = materialize(matching_names(spark, index, terms).withColumn("bucket", _bucket("name"))).where("errors >= 0")
    rows = read_parquet(spark, f"{index}/children").join(found, ["bucket", "name"]).drop("bucket", "name")
    return keep_first(rows, ["term", "child_id"], ["errors"]).select(
        "term", "child_id", "child_name", "parent_name", "parent_phone", "errors"
    )
