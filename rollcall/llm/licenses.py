"""License scans by diagonal voting.

Every pair of neighbouring words of a document is joined with the same pair in
the license templates.  A pair at word ``p`` of the document and word ``q`` of a
template votes for the diagonal ``p - q``, where the template would start.  A
phrase that stands word for word collects every vote on one diagonal; a notice
with words added or left out spreads over neighbouring ones, which are merged.
There a notice counts only where different word pairs of it stand close together:
one pair that a text repeats is no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tokens import WordHasher, gram_hashes

# Phrases that count only word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short forms and paragraphs of common notices, each of which tells the license by itself.  Most
# word pairs of one must be there.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions:""": "mit",
    """The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software.""": "mit",
    """The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
    copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.""": "mit",
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""": "bsd",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.""": "bsd",
    """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
    whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use
    of this software, even if advised of the possibility of such damage.""": "bsd",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at""": "apache-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.""": "apache-2.0",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version.""": "gpl",
    """This program is distributed in the hope that it will be useful, but without any warranty; without even the implied
    warranty of merchantability or fitness for a particular purpose. See the GNU General Public License for more
    details.""": "gpl",
}
# Share of a notice's word pairs that must be found.
MIN_SHARE = 0.75
# Diagonals up to this far apart belong to one place.
MAX_SHIFT = 2
# A notice's word pairs must lie within so many times its own length.
MAX_STRETCH = 1.5

_PAIR = (0, 1)


def _templates(spark: SparkSession) -> DataFrame:
    """``(pair, q, template, label, exact, pairs)``, a row for each word pair of each template."""
    hasher, rows = WordHasher(), []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        hashes = gram_hashes(hasher(text.encode()), _PAIR).view(np.int64).tolist()
        rows += [(h, q, number, label, text in PHRASES, len(hashes)) for q, h in enumerate(hashes)]
    return spark.createDataFrame(rows, "pair long, q int, template int, label string, exact boolean, pairs int")


def _word_pairs(docs: DataFrame) -> DataFrame:
    """``(doc_id, twin, at, pair)`` for every word pair, and a row with a null pair and ``at`` = number of words.

    ``docs`` holds id, text and ``twin``, a checksum of the text.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in parts:
            for key, text, twin in zip(*part.columns):
                words = hasher(text.as_py())
                pairs = gram_hashes(words, _PAIR)
                n = len(pairs)
                ids = pa.array(np.full(n + 1, key.as_py() or 0, np.int64), mask=np.full(n + 1, not key.is_valid))
                twins = pa.array(np.full(n + 1, twin.as_py(), np.int64))
                at = np.r_[np.arange(n), len(words)].astype(np.int64)
                hashes = pa.array(np.r_[pairs, np.uint64(0)].view(np.int64), mask=np.arange(n + 1) == n)
                yield pa.RecordBatch.from_arrays([ids, twins, pa.array(at), hashes], ["doc_id", "twin", "at", "pair"])

    return docs.mapInArrow(batches, "doc_id long, twin long, at long, pair long")


def license_marks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the license phrases and notices it holds.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the smallest and largest start among them, and
    ``base_labels`` their distinct labels.  ``labels`` adds the notices', and
    ``score`` is the largest share of a template that was found.  A null text
    has no words.  Ids may be missing or repeated: rows are told apart by their text as
    well, and rows equal in both come back as often as they were given.
    """
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"), F.xxhash64(F.col(text).cast("binary")))
    # The templates are constants of this module, so broadcasting them is bounded.
    hits = (
        _word_pairs(rows)
        .join(F.broadcast(_templates(docs.sparkSession)), "pair", "left")
        .where(F.col("template").isNotNull() | F.col("pair").isNull())
    )
    row = ["doc_id", "twin"]
    in_order = Window.partitionBy(*row, "template").orderBy("start")
    opens = (F.col("start") - F.lag("start").over(in_order) > MAX_SHIFT).cast("int")
    # The hits from each one to the end of the longest notice that could start there.
    longest = int(MAX_STRETCH * max(len(WordHasher()(notice.encode())) for notice in NOTICES))
    ahead = Window.partitionBy(*row, "template", "place").orderBy("at").rangeBetween(0, longest)
    near = F.filter(
        F.collect_set(F.when(~F.col("exact"), F.struct("at", "q"))).over(ahead),
        lambda hit: hit["at"] < F.col("at") + MAX_STRETCH * F.col("pairs"),
    )
    diagonals = (
        hits.withColumn("start", F.when(F.col("template").isNotNull(), F.col("at") - F.col("q")))
        .withColumn("opens", F.coalesce(opens, F.lit(0)))
        .withColumn("place", F.sum("opens").over(in_order))
        .withColumn("held", F.size(F.array_distinct(F.transform(near, lambda hit: hit["q"]))))
        .groupBy(*row, "template", "label", "exact", "pairs", "place", "start")
        .agg(
            # Equal rows vote together, so a pair counts once.
            F.size(F.collect_set("q")).alias("votes"),
            F.count_if(F.col("template").isNull()).alias("copies"),
            F.max("held").alias("held"),
            F.max(F.when(F.col("template").isNull(), F.col("at"))).alias("n_words"),
        )
    )
    places = (
        diagonals.groupBy(*row, "template", "label", "exact", "pairs", "place")
        .agg(
            F.max("held").alias("held"),
            F.count_if(F.col("votes") == F.col("pairs")).alias("whole"),
            F.min(F.when(F.col("votes") == F.col("pairs"), F.col("start"))).alias("first"),
            F.max(F.when(F.col("votes") == F.col("pairs"), F.col("start"))).alias("last"),
            F.max("n_words").alias("n_words"),
            F.sum("copies").alias("copies"),
        )
    )
    base = F.col("exact") & (F.col("whole") > 0)
    share = F.when(F.col("exact"), 1.0).otherwise(F.col("held") / F.col("pairs"))
    found = base | (~F.col("exact") & (share >= MIN_SHARE))

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    marks = places.groupBy(*row).agg(
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(base, F.col("whole"))), F.lit(0)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("last"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
        F.sum("copies").alias("copies"),
    )
    return marks.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("twin", "copies", "copy")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document in ``documents``."""
    return license_marks(spark.read.parquet(f"{folder}/documents.parquet"))
