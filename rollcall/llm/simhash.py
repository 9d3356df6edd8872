"""SimHash near-duplicate groups through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit
in one of their 32-bit halves.  Every distinct fingerprint is therefore indexed
under both halves as they are, and under each half with one bit made a
wildcard; an equality join on these signatures finds every close pair, and the
whole fingerprints are then compared.

A half shared by very many fingerprints would pair them all.  Such crowded
fingerprints are linked through points between them instead: fingerprints at
distance 3 meet at a point 1 bit from one and 2 bits from the other, and every
fingerprint joined at such a point is linked to one centre there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.components import connected_components
from rollcall.operators.ordering import materialize, shuffled

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints under a signature that more than this many share are linked through points.
CROWD = 400


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if set in over half of the hashes.

    ASCII capitals count as small letters and words are split at ASCII white
    space.  A text with fewer words than a shingle has one, all its words; a
    null text or one without a word has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[part], last[part])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(first)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit integer."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.fromiter((fingerprint(t.as_py()) for t in part.column(1)), np.uint64, len(part))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, fingerprint long")


def _signatures(points: DataFrame) -> DataFrame:
    """``(key, side, point, fingerprint)``: both halves, plain and with each bit as wildcard.

    ``side`` is the wildcard bit's value: partners under a wildcard have the
    other value, so a pair with equal halves meets only under the plain half.
    """

    def of(half: int) -> Column:
        value = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))

        def variant(bit: Column) -> Column:
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            side = F.when(bit == 32, F.lit(0)).when(value.bitwiseAND(mask) != 0, F.lit(1)).otherwise(F.lit(0))
            kept = F.when(bit == 32, value).otherwise(value.bitwiseAND(F.bitwise_not(mask)))
            label = F.call_function("shiftleft", (bit * 2 + half).cast("long"), F.lit(32))
            return F.struct(kept.bitwiseOR(label).alias("key"), side.alias("side"))

        return F.transform(F.sequence(F.lit(0), F.lit(32)), variant)

    both = F.explode(F.concat(of(0), of(1))).alias("s")
    return points.select("point", "fingerprint", both).select("s.key", "s.side", "point", "fingerprint")


def _plain(key: str) -> Column:
    return F.shiftrightunsigned(key, 33) == 32


def _close_pairs(signatures: DataFrame) -> DataFrame:
    left = signatures.where((F.col("side") == 0)).select("key", "point", "fingerprint")
    right = signatures.where(_plain("key") | (F.col("side") == 1)).select(
        "key", F.col("point").alias("other"), F.col("fingerprint").alias("other_fingerprint")
    )
    bits = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint")))
    ordered = ~_plain("key") | (F.col("point") < F.col("other"))
    return left.join(shuffled(right), "key").where(ordered & (bits <= MAX_BITS)).select("point", "other")


def _links_through_points(crowded: DataFrame) -> DataFrame:
    """Links that join the same groups as all pairs of ``crowded`` within 3 bits.

    Each fingerprint marks the points up to 1 bit away as a centre and those up
    to 2 bits away as a member.  A point's members are all within 3 bits of its
    centres, so each is linked to the smallest one.
    """
    near = [0, *(1 << i for i in range(64))]
    far = [(1 << i) | (1 << j) for i, j in combinations(range(64), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in near + far]
    masks = crowded.sparkSession.createDataFrame([(m, i < len(near)) for i, m in enumerate(signed)], "mask long, centre boolean")
    flips = masks.agg(F.collect_list(F.struct("mask", "centre"))).scalar()
    marks = crowded.select("point", "fingerprint", F.explode(flips).alias("m")).select(
        F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("at"), "point", F.col("m.centre").alias("centre")
    )
    centres = (
        marks.groupBy("at")
        .agg(F.min(F.when(F.col("centre"), F.col("point"))).alias("other"), F.count(F.lit(1)).alias("n"))
        .where(F.col("other").isNotNull() & (F.col("n") > 1))
        .select("at", "other")
    )
    return marks.join(shuffled(centres), "at").where(F.col("point") != F.col("other")).select("point", "other").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links
    of fingerprints that differ in at most 3 bits, the document itself included.
    Texts without a word share fingerprint 0 and link like others.  Repeated
    rows each come back.  A row whose id is null comes back too; it links
    others, but names a group only where no member has an id.
    """
    marked = materialize(fingerprints(docs, doc_id, text))
    classes = materialize(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    )
    # A class stands for its documents: its point is the fingerprint itself.
    points = classes.select(F.col("fingerprint").alias("point"), "fingerprint")
    signatures = _signatures(points)
    crowds = materialize(
        signatures.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd).select("key")
    )
    if crowds.isEmpty():
        links = _close_pairs(signatures)
    else:
        crowded = signatures.join(crowds, "key", "left_semi").select("point", "fingerprint").distinct()
        links = _close_pairs(signatures.join(crowds, "key", "left_anti")).union(_links_through_points(crowded))
    groups = connected_components(links, "point", "other")
    labelled = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
