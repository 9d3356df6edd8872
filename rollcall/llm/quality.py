"""Quality rules: counts per document and distribution divergence.

A document is compared with a reference of each language, learned from the
corpus itself: the share of each character class, and the share of each
language's most common words.  Prose lies close to the reference of its own
language; tables, shouted text and symbol noise lie far from every one.
Everything is a column expression: one pass over the text finds each language's
common words, and a second one yields all counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize

# What is not of the character class, as Java regular expressions.  Noise
# symbols are a class too, and the remaining characters (most are lower-case
# letters) form the last one.
CHARACTER_CLASSES = {"upper": r"[^\p{Lu}]+", "digit": r"[^0-9]+", "stop": r"[^.,;:]+"}
NOISE = r"[^#*$%&|<>]+"

# So many words of each language, those that most of its documents hold, are its common words.
COMMON_WORDS = 20
# A language with fewer documents has no reference: a few odd texts would be their own measure.
MIN_REFERENCE_DOCS = 10

# A document further than this from every language reference is rejected.
MAX_DISTANCE = 0.3
# Documents with fewer words have too few counts to be judged by distance.
MIN_JUDGED_WORDS = 50
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _number_in(words: Column, wanted: list[str]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(*wanted))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words lying in a window of 8 words that the text holds twice or more.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; the covered words are the union of the repeated windows.
    """

    def covered(starts: Column) -> Column:
        def one(start: Column, i: Column) -> Column:
            following = F.try_element_at(starts, i + 2)
            return F.least(F.lit(WINDOW), F.coalesce(following - start, F.lit(WINDOW)))

        return F.aggregate(F.transform(starts, one), F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(windows, i - 1)["h"] == window["h"])
            after = F.get(windows, i + 1)["h"] == window["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return _let(F.array_sort(F.transform(F.filter(windows, has_twin), lambda w: w["i"])), covered)

    def judged(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _let(F.sort_array(pairs), repeated)
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, _let(hashes, judged)).otherwise(F.lit(0))


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """The common words of each language that enough documents name.

    A word counts once for each document that holds it, so a text that repeats
    one adds no more than others.  Only words of letters alone are taken.
    """
    words = F.array_distinct(F.array_remove(F.split(F.col(text), _SPACE), ""))
    # The empty word, which no text holds, counts the documents.
    held = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.explode(F.array_append(words, F.lit(""))).alias("word")
    )
    counts = held.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    # One more than the common words, for the number of documents; a short list for each language.
    top = counts.where(F.col("word").rlike(r"^[\p{L}\p{M}]*$")).withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS + 1)
    found: dict[str, list[str]] = {}
    documents: dict[str, int] = {}
    for row in top.orderBy("lang", "rank").collect():
        if row.word:
            found.setdefault(row.lang, []).append(row.word)
        else:
            documents[row.lang] = row.n
    return {x: words[:COMMON_WORDS] for x, words in found.items() if documents.get(x, 0) >= MIN_REFERENCE_DOCS}


def quality_features(docs: DataFrame, common_words: dict[str, list[str]], text: str = "text") -> DataFrame:
    """``docs`` without its text, with one struct column ``__features`` of counts.

    Words are counted for each language of ``common_words``.  A null text has no
    words and zero counts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    vocabulary = {w for listed in common_words.values() for w in listed}

    def counts(words: Column) -> Column:
        common = F.filter(words, lambda w: w.isin(*sorted(vocabulary)))

        def per_language(found: Column) -> list[Column]:
            return [_number_in(found, listed) for listed in common_words.values()]

        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.char_length(F.concat_ws("", words)).cast("long").alias("chars"),
            _let(common, lambda found: F.array(*per_language(found), F.size(found).cast("long"))).alias("common"),
        )

    words = F.array_remove(F.split(body, _SPACE), "")
    of_lines = _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
    features = F.struct(
        _let(words, counts).alias("words"),
        F.char_length(F.regexp_replace(body, NOISE, "")).cast("long").alias("n_symbols"),
        of_lines.cast("long").alias("n_dup_lines"),
        F.array(
            *[F.char_length(F.regexp_replace(body, c, "")).cast("long") for c in CHARACTER_CLASSES.values()]
        ).alias("classes"),
    )
    # Rows of one come from a generator, so that later steps read the counts and don't repeat the counting.
    return docs.select(*[c for c in docs.columns if c != text], F.explode(F.array(features)).alias("__features"))


def _histograms(languages: int) -> tuple[list[Column], list[Column]]:
    """Character-class counts and common-word counts, each with the rest as last cell."""
    classes = [F.col("__features.classes")[i] for i in range(len(CHARACTER_CLASSES))]
    classes.append(F.col("__features.n_symbols"))
    known = reduce(lambda a, b: a + b, classes)
    common = [F.col("__features.words.common")[i] for i in range(languages)]
    rest = F.col("__features.words.n_words") - F.col("__features.words.common")[languages]
    return [*classes, F.greatest(F.col("__features.words.chars") - known, F.lit(0))], [*common, rest]


def _shares(cells: list[Column]) -> Column:
    total = reduce(lambda a, b: a + b, cells)
    return F.array(*[F.coalesce(F.try_divide(c.cast("double"), total), F.lit(0.0)) for c in cells])


def _js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, the square root of the divergence in bits: 0 to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _judged(feats: DataFrame, known: dict[str, list[str]], counted: DataFrame) -> DataFrame:
    """``feats`` with the columns ``verdict``, a struct of counts, distance and verdict.

    ``counted`` holds the features of the whole corpus, from which the references are summed.
    """
    n = F.col("__features.words.n_words")
    repeated = F.col("__features.words.n_repeat_words")
    base_failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    classes, common = _histograms(len(known))
    by_lang = (
        counted.where(~base_failed & F.col("__lang").isin(*known))
        .groupBy("__lang")
        .agg(
            _shares([F.sum(c) for c in classes]).alias("classes"),
            _shares([F.sum(c) for c in common]).alias("common"),
        )
    )
    # One reference for each language, so the list is short.
    references = by_lang.agg(F.sort_array(F.collect_list(F.struct("__lang", "classes", "common")))).scalar()
    own = F.struct(_shares(classes).alias("classes"), _shares(common).alias("common"))
    words_known = F.col("__lang").isin(*known)
    distance = _let(
        own,
        lambda d: F.array_min(
            F.transform(
                F.col("__references"),
                lambda r: F.greatest(
                    _js_distance(d["classes"], r["classes"]),
                    F.when(words_known, _js_distance(d["common"], r["common"])).otherwise(0.0),
                ),
            )
        ),
    )
    far = (n >= MIN_JUDGED_WORDS) & F.coalesce(F.col("__distance") > MAX_DISTANCE, F.lit(False))
    verdict = F.struct(
        n.alias("n_words"),
        F.col("__features.words.chars").alias("word_chars"),
        F.col("__features.n_symbols").alias("n_symbols"),
        F.col("__features.n_dup_lines").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~far).alias("kept"),
        F.col("__distance").alias("distance"),
    )
    return feats.withColumn("__references", references).withColumn("__distance", distance).withColumn("__verdict", verdict)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document with its counts, its distance and the verdict ``kept``.

    The input's other columns stay, unless a result has their name; ``text`` does not.
    ``base_failed`` marks fewer than 20 words, or over 30 % of the words in repeated
    windows.  Others with at least 50 words are kept when their distance to the nearest
    language reference is at most ``MAX_DISTANCE``.  The distance is the larger of the
    two histograms' Jensen-Shannon distances; for a document that names no language
    with a reference it is that of the character classes alone, as its words can't
    be known.  References sum the counts of all documents that name a
    language and pass the base rules; a corpus without any rejects nothing by
    distance.  Repeated rows are judged each on their own.
    """
    known = common_words(docs, text, lang)
    feats = quality_features(docs.withColumn("__lang", F.col(lang)), known, text).transform(materialize)
    judged = _judged(feats, known, feats)
    results = judged.select("__verdict.*").columns
    return judged.select(*[c for c in docs.columns if c != text and c not in results], "__verdict.*")


def good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    Texts are neither shuffled nor written: one pass sums up the references, and
    a second one judges each row where it is read.
    """
    known = common_words(docs, text, lang)
    named = docs.select(F.struct("*").alias("__row"), F.col(lang).alias("__lang"), F.col(text).alias("__text"))
    feats = quality_features(named, known, "__text")
    return _judged(feats, known, feats.drop("__row")).where("__verdict.kept").select("__row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document in ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs).drop("lang")
