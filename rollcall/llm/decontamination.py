"""Benchmark decontamination with spaced seeds.

A spaced seed hashes only some of a few words in a row, so a changed word at an
ignored position leaves the hash as it is.  Seeds of the benchmark items are
joined with those of the training documents, and the words around each hit are
compared one by one: enough of them must agree.  However many items and documents
share a passage, each pair of different surroundings is compared once, and items and
documents are attached to those that agree.

A fixed-size bitmap of the benchmark's seeds travels to the tasks that read the
documents and holds back seeds that no item has.  It only saves work: the join
decides, whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tokens import WordHasher, gram_hashes
from rollcall.operators.ordering import materialize

# 1 marks a word that counts, 0 one that is ignored.  Wherever up to 3 words of a
# passage are changed and 13 are not, or every sixth word is, one of these masks
# fits between the changes.
SEED_MASKS = ("11110111", "111010001011", "110100101011", "1100111101")
# Words compared before and after a seed.
MARGIN = 8
# So many words around a hit must agree, or all words of a shorter item.  Items with
# fewer words than the shortest mask are no evidence.
MIN_EQUAL_WORDS = 13
# The bitmap has 2 to this power bits: 8 MB.
FILTER_BITS = 26

_SPAN = max(map(len, SEED_MASKS))
_OFFSETS = [tuple(i for i, bit in enumerate(mask) if bit == "1") for mask in SEED_MASKS]
_SCHEMA = "id long, seed long, at int, last int, around array<int>"


def _seeds(rows: DataFrame, bitmap=None) -> DataFrame:
    """``(id, seed, at, last, around)``: every seed of every text, where ``bitmap`` has it.

    ``at`` and ``last`` are the seed's first and last word.  ``around`` holds a
    number for each word from ``MARGIN`` before the seed to ``MARGIN`` after the
    longest seed that starts there, 0 beyond the ends of the text.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        known = None if bitmap is None else bitmap.value
        for part in parts:
            for key, text in zip(part.column(0), part.column(1)):
                words = hasher(text.as_py())
                found = []
                for number, offsets in enumerate(_OFFSETS):
                    seeds = gram_hashes(words, offsets) ^ np.uint64(number)
                    at = np.arange(len(seeds))
                    if known is not None:
                        slots = (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        at = np.flatnonzero(known[slots >> 3] >> (slots & 7) & 1)
                    found.append((seeds[at], at, at + offsets[-1]))
                seeds, at, last = (np.concatenate(x) for x in zip(*found))
                if not len(seeds):
                    continue
                numbers = (words >> np.uint64(33)).astype(np.int32) | 1
                padded = np.pad(numbers, (MARGIN, MARGIN + _SPAN))
                around = padded[at[:, None] + np.arange(_SPAN + 2 * MARGIN)]
                ends = np.arange(0, around.size + 1, around.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key.as_py()] * len(at), pa.int64()),
                        pa.array(seeds.view(np.int64)),
                        pa.array(at.astype(np.int32)),
                        pa.array(last.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(around.ravel())),
                    ],
                    ["id", "seed", "at", "last", "around"],
                )

    return rows.mapInArrow(batches, _SCHEMA)


def _bitmap(seeds: DataFrame):
    """The broadcast bitmap of the first ``FILTER_BITS`` bits of every seed."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    pages = (
        seeds.groupBy(F.shiftright(slot, 15).alias("page"))
        .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("bits"))
        .toLocalIterator()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for page, bits in pages:
        bitmap[page * 4096 : (page + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def benchmark_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, item_id, first_word, last_word, equal_words)`` for each item a document holds.

    A document holds an item when, at a shared seed, at least
    ``MIN_EQUAL_WORDS`` of the words around it agree, or the whole item where it
    has fewer words.  ``first_word`` and ``last_word`` bound the places of the
    seeds, ``equal_words`` is the best agreement.  Null texts and items under
    eight words hold nothing.  Rows that repeat an id count as one document, and
    rows without an id share the null id.
    """
    tests = materialize(_seeds(items.select(F.col(item_id).cast("long"), F.col(text).cast("binary"))))
    train = materialize(_seeds(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")), _bitmap(tests)))
    theirs = tests.select(F.col("id").alias("item_id"), "seed", F.col("around").alias("item_words")).distinct()
    agree = F.zip_with("around", "item_words", lambda a, b: ((a == b) & (a != 0)).cast("int"))
    needed = F.least(F.lit(MIN_EQUAL_WORDS), F.size(F.filter("item_words", lambda word: word != 0)))
    agreeing = (
        train.select("seed", "around")
        .distinct()
        .join(theirs.select("seed", "item_words").distinct(), "seed")
        .withColumn("equal_words", F.aggregate(agree, F.lit(0), lambda n, x: n + x))
        .where(F.col("equal_words") >= needed)
    )
    bounds = [
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("equal_words").alias("equal_words"),
    ]
    return (
        train.withColumnsRenamed({"id": "doc_id", "at": "first_word", "last": "last_word"})
        .join(agreeing, ["seed", "around"])
        .groupBy("doc_id", "seed", "item_words")
        .agg(*bounds)
        .join(theirs, ["seed", "item_words"])
        .groupBy("doc_id", "item_id")
        .agg(*bounds)
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``benchmark`` that a document of ``documents`` holds."""
    read = spark.read.parquet
    return benchmark_passages(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
