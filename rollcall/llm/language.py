"""Language identification by mixture inference.

A document is a mixture of languages.  Letter trigrams of labelled documents
give each language's likelihood of a trigram; expectation-maximisation then
finds the proportions under which a document's trigrams are most likely, and
languages whose removal costs less likelihood than a penalty are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Trigrams are counted in so many cells.
CELLS = 1 << 15
STEPS = 30
# Log-likelihood that a further language must add, per logarithm of the number of trigrams.
PENALTY = 3.0
UNDETERMINED = "und"

_LETTERS = r"\p{L}"


def _letter_codes() -> np.ndarray:
    """A number for each byte of a letter, small letters for capitals; other ASCII bytes are 0."""
    codes = np.arange(256, dtype=np.int64)
    codes[ord("A") : ord("Z") + 1] += 32
    codes[: ord("A")] = 0
    for first, last in (("[", "`"), ("{", "\x7f")):
        codes[ord(first) : ord(last) + 1] = 0
    return codes


_CODES = _letter_codes()


def trigram_cells(text: bytes | None) -> np.ndarray:
    """The cell of every trigram of bytes that holds a letter and no two gaps in a row."""
    codes = _CODES[np.frombuffer(text or b"", np.uint8)]
    codes = np.r_[0, codes, 0]
    codes = codes[(codes != 0) | np.r_[True, codes[:-1] != 0]]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    value = codes[:-2] * 65_536 + codes[1:-1] * 256 + codes[2:]
    return (value * 0x9E3779B1 & 0xFFFFFFFF) * CELLS >> 32


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, cell, n)`` over all texts of ``(lang, text)``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for lang, text in zip(part.column(0).to_pylist(), part.column(1)):
                cells = trigram_cells(text.as_py())
                totals[lang] = totals.get(lang, 0) + np.bincount(cells, minlength=CELLS)
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts[found])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "cell", "n"])

    counts = labelled.mapInArrow(batches, "lang string, cell long, n long")
    return counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the likelihood of each trigram cell in each language.

    The model has ``CELLS`` numbers for each language name, however many
    documents are learned from.  Every labelled text counts.
    """
    counts = trigram_counts(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), CELLS), 0.5)
    rows = np.searchsorted(np.array(langs, dtype=object), counts["lang"]) if langs else []
    table[rows, counts["cell"]] += counts["n"]
    return langs, table / table.sum(axis=1, keepdims=True)


def _fit(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions and log-likelihood after expectation-maximisation."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    total = counts.sum()
    for _ in range(STEPS):
        mixed = shares @ likelihood
        updated = shares * (likelihood @ (counts / mixed)) / total
        done = np.abs(updated - shares).max() < 1e-3
        shares = updated
        if done:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def proportions(text: bytes | None, likelihood: np.ndarray) -> np.ndarray:
    """Share of each language in ``text``: 0 for those outside its language set.

    The set starts with every language, and the smallest is dropped as long as that
    costs less likelihood than the penalty.  Only a share of numerical zero, which
    no likelihood depends on, is left out before.
    """
    cells, counts = np.unique(trigram_cells(text), return_counts=True)
    shares = np.zeros(len(likelihood))
    if not len(cells):
        shares[0] = 1.0
        return shares
    own, counts = likelihood[:, cells], counts.astype(float)
    fitted, score = _fit(own, counts)
    chosen = np.flatnonzero(fitted > 1e-9)
    fitted = fitted[chosen]
    penalty = PENALTY * np.log(counts.sum() + 1)
    while len(chosen) > 1:
        fewer = np.delete(chosen, fitted.argmin())
        refitted, less = _fit(own[fewer], counts)
        if score - less > penalty:
            break
        chosen, fitted, score = fewer, refitted, less
    shares[chosen] = fitted
    return shares


def identify_languages(
    docs: DataFrame, langs: list[str], likelihood: np.ndarray, text: str = "text"
) -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` has the largest share in the text and ``score`` is that share;
    ``languages`` lists all of the text's languages with their shares.  A text
    without a letter, a null text, and any text under an empty model are
    ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast((langs, likelihood))

    @F.pandas_udf("array<double>")
    def shares(texts):
        _, table = model.value
        return texts.map(lambda t: None if t is None or not len(table) else proportions(t, table).tolist())

    body = F.when(F.col(text).rlike(_LETTERS), F.col(text).cast("binary"))
    names = F.array(*[F.lit(x) for x in langs]).cast("array<string>")
    found = F.col("__shares")
    best = F.array_max(found)
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score", "languages")]
    return docs.select(*kept, shares(body).alias("__shares")).select(
        *kept,
        F.coalesce(F.get(names, (F.array_position(found, best) - 1).cast("int")), F.lit(UNDETERMINED)).alias("lang_pred"),
        F.least(F.coalesce(best, F.lit(0.0)), F.lit(1.0)).alias("score"),
        F.map_from_entries(
            F.filter(F.arrays_zip(names.alias("lang"), found.alias("share")), lambda x: x["share"] > 0)
        ).alias("languages"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document in ``documents``, learned from four fifths of them.

    A fifth, chosen by a checksum of the id, is held out to measure accuracy.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    learned = docs.where(~held_out & F.col("lang").isNotNull()).select("lang", F.col("text").cast("binary"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), *train(learned))
