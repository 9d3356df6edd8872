"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash and cut into blocks of equally
many words.  The mix is a sequence of slots; slot ``k`` takes the ``k``-th van
der Corput point and falls to the source whose share of the unit interval holds
it, so every stretch of the mix is close to the target shares.  The ``j``-th
slot of a source takes the source's ``j``-th block, starting over when its
documents are used up.

All steps are DataFrame operations.  Running positions are sums over small
shards first, so a source with most of the rows is never sorted in one task.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words in the mix for each word in the corpus.
MIX_RATIO = 1.5
# No document enters the mix more often than this.
MAX_PASSES = 2
BLOCK_WORDS = 2048
SHARD_ROWS = 5_000
SLOTS_PER_CHUNK = 8_192
CELLS = 4_096


def _before(window) -> Column:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_no, source_size, target)`` from ``(source, source_size)``.

    The mix's words are shared by weight.  No source gives more than
    ``MAX_PASSES`` times its size; what it can't give goes to the others by
    weight.  Sources are filled in the order in which they run out, so one
    running sum finds the share of those that don't.
    """
    # One row per source: windows over all of them are small.
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = sizes.select("source", "source_size", number.alias("source_no")).select(
        "*",
        F.element_at(weights, (F.col("source_no") - 1) % len(WEIGHTS) + 1).alias("weight"),
        (F.col("source_size") * MAX_PASSES).cast("double").alias("most"),
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * MIX_RATIO - F.coalesce(F.sum("most").over(_before(order)), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(_before(order)), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    stays = F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(stays).over(whole)).select(
        "source",
        "source_no",
        "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def _placed(docs: DataFrame, shards: int) -> DataFrame:
    """Every document with its shard and its place in the shuffled order of its source's shard."""
    keys = [c for c in docs.columns if c not in ("doc_id", "source", "size")]
    # Rows without an id are spread by their key, if they have one.
    name = F.coalesce("doc_id", *keys)
    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64(name, F.lit("order")), "doc_id", "size", *keys)
    return docs.withColumn("shard", F.pmod(F.xxhash64(name), F.lit(shards))).select(
        "*",
        F.row_number().over(shuffled).alias("place"),
        F.coalesce(F.sum("size").over(_before(shuffled)), F.lit(0)).alias("start"),
    )


def _schedule(targets: DataFrame) -> DataFrame:
    """``(source_no, block, slot)``: which block each slot of the mix takes."""
    blocks = F.ceil(F.col("quota") / BLOCK_WORDS)
    total, n = targets.agg(F.sum(blocks), F.count(F.lit(1))).first()
    # The points in an interval differ from its share by less than this margin,
    # so every source gets the slots it needs; later ones stay unused.
    margin = 2 * ceil(log2((total or 0) + 2)) + 2
    slots = (total or 0) + margin * n
    upper = F.sum(blocks + margin).over(Window.orderBy("source_no"))
    shares = targets.select("source_no", blocks.alias("blocks"), upper.alias("upper")).withColumn(
        "lower", F.col("upper") - F.col("blocks") - margin
    )
    width = slots / CELLS if slots else 1.0
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("lower") / width), F.floor(F.col("upper") / width)))
    )
    digits = F.bin("slot")
    point = F.conv(F.reverse(digits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(digits)) * slots
    dealt = (
        targets.sparkSession.range(slots)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.floor(F.col("point") / width))
        .join(cells, "cell")
        .where((F.col("lower") <= F.col("point")) & (F.col("point") < F.col("upper")))
        .select("source_no", "blocks", "slot", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"))
    )
    counts = dealt.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.coalesce(F.sum("n").over(_before(Window.partitionBy("source_no").orderBy("chunk"))), F.lit(0))
    in_chunk = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot"))
    return (
        dealt.withColumn("rank", in_chunk)
        .join(counts.select("source_no", "chunk", earlier.alias("earlier")), ["source_no", "chunk"])
        .withColumn("block", F.col("earlier") + F.col("rank") - 1)
        .where(F.col("block") < F.col("blocks"))
        .select("source_no", "block", "slot")
    )


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", row_key: str | None = None
) -> DataFrame:
    """One row per document with the words the mix takes from it.

    ``size`` is the document's number of words, ``source_size`` and ``target``
    belong to its source, ``taken`` counts the words in the mix with repeats and
    ``first_slot`` is the slot that first holds the document, null if none does.
    A null text has no words; documents without a source form one.  A block may
    end inside a document.  Repeated rows are documents of their own.  The order
    depends on ids and sizes only, so reruns agree.  ``row_key`` names a column of
    whole numbers that comes back with each row, to tell rows apart whose ids are
    missing or repeated.
    """
    keys = [row_key] if row_key else []
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    sized = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.cast("long").alias("size"), *keys)
    )
    placed = materialize(_placed(sized, ceil(sized.count() / SHARD_ROWS) or 1))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    sizes = shards.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = materialize(source_targets(sizes).withColumn("quota", F.round("target").cast("long")))
    base = F.coalesce(F.sum("words").over(_before(Window.partitionBy("source").orderBy("shard"))), F.lit(0))
    offsets = shards.select(F.col("source").alias("of"), F.col("shard").alias("in"), base.alias("base"))
    rows = (
        placed.join(offsets, placed["source"].eqNullSafe(offsets["of"]) & (placed["shard"] == offsets["in"]))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", *keys, "size", "source_no", "shard", "place", "quota", "source_size", "target",
                (F.col("base") + F.col("start")).alias("start"))
    )
    key = ["source_no", "shard", "place", "doc_id", *keys, "size", "source_size", "target"]
    # A document's words stand at one place in every pass over its source.
    passes = F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)))
    pieces = (
        rows.where(F.col("size") > 0)
        .withColumn("pass", passes)
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("quota")))
        .where(F.col("start") < F.col("end"))
        .withColumn(
            "block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS)))
        )
    )
    taken = F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.greatest("start", F.col("block") * BLOCK_WORDS)
    mixed = pieces.join(_schedule(targets), ["source_no", "block"]).select(*key, taken.alias("taken"), "slot")
    untouched = rows.select(*key, F.lit(0).cast("long").alias("taken"), F.lit(None).cast("long").alias("slot"))
    return (
        mixed.union(untouched)
        .groupBy(*key)
        .agg(F.sum("taken").alias("taken"), F.min("slot").alias("first_slot"))
        .select("doc_id", *keys, "size", "source_size", "target", "taken", "first_slot")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix takes from every document in ``documents``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
