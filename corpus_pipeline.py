"""The corpus pipeline: from raw documents to a weighted training mix.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  ``docs`` must come
straight from files: where a stage decides by rows, a row's name is its file and its place
there, as ids may be missing or repeated.  So no stage copies the texts to name
them, and only the names of rows to drop are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.decontamination import benchmark_passages
from rollcall.llm.mixing import mix_sources
from rollcall.llm.quality import good_documents
from rollcall.llm.secrets import redact_secrets
from rollcall.llm.simhash import near_duplicate_groups
from rollcall.operators.ordering import materialize
from rollcall.session import scratch_folder

# The column with each row's number, and room for so many rows in a file.
ROW = "__row_number"
FILE_ROWS = 1 << 36


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, the same in every job that reads the same files."""
    # One row per file: as short as the listing that any read starts with.
    files = docs.select(F.col("_metadata.file_path").alias("__file")).distinct()
    files = materialize(files.withColumn("__number", F.row_number().over(Window.orderBy("__file"))))
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    number = F.col("__number") * FILE_ROWS + F.col("__at")
    return placed.join(F.broadcast(files), "__file").withColumn(ROW, number).drop("__file", "__number", "__at")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` lists.

    The list is written first: while it is short, it goes to the texts and not they to it.
    """
    return docs.join(materialize(dropped), ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest id.

    Rows without an id come last, and their place in the files decides between equal ids.
    """
    docs = numbered(docs)
    groups = near_duplicate_groups(docs, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    named = materialize(groups.join(docs.select(ROW, "doc_id"), ROW))
    first = named.groupBy("component_id").agg(F.min_by(ROW, order).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = named.join(first.where(F.col("n") > 1), "component_id").where(F.col(ROW) != F.col("first"))
    return _without(docs, copies.select(ROW))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the table ``benchmark``."""
    docs = numbered(docs)
    found = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_id=ROW)
    return _without(docs, found.select(F.col("doc_id").alias(ROW)).distinct())


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret and keep the documents."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the weighted mix, with the words taken from each and its first slot.

    A result whose name the documents already use comes as ``mix_<name>``.
    """
    docs = numbered(docs)
    mix = mix_sources(docs, row_key=ROW).where(F.col("taken") > 0).drop("doc_id")
    mix = mix.withColumnsRenamed({c: f"mix_{c}" for c in mix.columns if c != ROW and c in docs.columns})
    return docs.join(mix, ROW).drop(ROW)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", hide_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
