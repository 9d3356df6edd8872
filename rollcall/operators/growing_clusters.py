"""Identity clusters that grow with each batch of records.

A cluster is named by its smallest identifier (a phone or an email), so its
name does not depend on the order in which records arrive.  The state lists each
identifier with its cluster.  A batch names some identifiers; only the clusters
that hold them can change, so only their identifiers are read into the graph, and
only names that changed are written.  The latest name of an identifier counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.components import connected_components
from rollcall.operators.identity import parent_identifiers
from rollcall.operators.ordering import materialize
from rollcall.sources.files import folder_exists, read_parquet, write_parquet

_ROW = ("workbook", "sheet_idx", "row_idx")


def read_clusters(spark: SparkSession, state: str) -> DataFrame:
    """``(identifier, cluster)`` after all batches so far."""
    if not folder_exists(spark, state):
        return spark.createDataFrame([], "identifier string, cluster string")
    named = read_parquet(spark, state)
    return named.groupBy("identifier").agg(F.max_by("cluster", "batch").alias("cluster"))


def add_batch(items: DataFrame, state: str) -> DataFrame:
    """Extend the stored clusters by ``items`` of ``(item, identifier)``; returns what was written.

    An item comes with all its identifiers.  Adding a batch again changes nothing.
    """
    spark = items.sparkSession
    batch = 0
    if folder_exists(spark, state):
        batch = read_parquet(spark, state).agg(F.max("batch")).first()[0] + 1
    items = materialize(items)
    clusters = read_clusters(spark, state)
    mine = items.select("identifier").distinct()
    touched = clusters.join(mine, "identifier", "left_semi").select("cluster").distinct()
    before = materialize(clusters.join(touched, "cluster", "left_semi").select("identifier", "cluster"))
    # An item links its identifiers to its first one, and a cluster to its name.
    first = items.groupBy("item").agg(F.min("identifier").alias("first"))
    links = items.join(first, "item").select("identifier", "first").union(before.select("identifier", "cluster"))
    found = connected_components(links, "identifier", "first")
    after = (
        before.join(mine, "identifier", "full")
        .join(found.withColumnRenamed("node", "identifier"), "identifier", "left")
        .select("identifier", F.coalesce("component", "identifier").alias("after"), "cluster")
    )
    changed = after.where(~F.col("after").eqNullSafe(F.col("cluster"))).select("identifier", F.col("after").alias("cluster"))
    changed = materialize(changed)
    if changed.isEmpty():
        return changed
    path = f"{state}/batch={batch}"
    write_parquet(changed, path)
    return read_parquet(spark, path)


def row_identifiers(sheets: DataFrame) -> DataFrame:
    """``(item, identifier)`` of workbook rows; an item is a struct of workbook, sheet and row."""
    return parent_identifiers(sheets.withColumn("parent_id", F.struct(*_ROW))).withColumnRenamed("parent_id", "item")


def _named(items: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(item, cluster)``: any identifier of an item tells its cluster."""
    return items.groupBy("item").agg(F.min("identifier").alias("identifier")).join(clusters, "identifier").select("item", "cluster")


def clustered_rows(sheets: DataFrame, parents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every workbook row with its cluster's smallest stored parent, its sizes and its first row."""
    rows = _named(row_identifiers(sheets), clusters)
    stored = _named(parent_identifiers(parents).withColumnRenamed("parent_id", "item"), clusters)
    families = stored.groupBy("cluster").agg(F.min("item").alias("parent_id"), F.count(F.lit(1)).alias("cluster_parents"))
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_rows"), F.min("item").alias("first"))
    known = rows.join(sizes.join(families, "cluster", "left"), "cluster")
    alone = sheets.select(F.struct(*_ROW).alias("item"))
    first = F.coalesce("first", "item")
    return alone.join(known, "item", "left").select(
        "item.*",
        "parent_id",
        F.coalesce("cluster_parents", F.lit(0)).alias("cluster_parents"),
        F.coalesce("cluster_rows", F.lit(1)).alias("cluster_rows"),
        F.concat_ws("|", *[first[c] for c in _ROW]).alias("first_row"),
    )


def extend_parent_clusters(sheets: DataFrame, parents: DataFrame, state: str, batches: int = 3) -> DataFrame:
    """Store the clusters of ``parents``, add the workbooks in several batches, and tie every row to its family."""
    add_batch(parent_identifiers(parents).withColumnRenamed("parent_id", "item"), state)
    dealt = F.pmod(F.xxhash64("workbook"), F.lit(batches))
    for number in range(batches):
        add_batch(row_identifiers(sheets.where(dealt == number)), state)
    return clustered_rows(sheets, parents, read_clusters(sheets.sparkSession, state))
