"""Personal data: identifiers by their form, and others by the words around them.

Mail addresses, network addresses, card numbers and phone numbers are found by
form.  They are the seeds from which further identifiers are bootstrapped:

1. The words around a seed, and around every other token that could be an
   identifier, are its lexical patterns: "reach me at _", "me at _ or".
2. Patterns and the values found in them form a graph.  A pattern is as
   reliable as the values it finds, and a value as the patterns that find it; starting
   from the seeds, a few rounds of joins and averages settle both.
3. What a reliable pattern finds is an identifier too, though no form tells so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize

KINDS = ("email", "ip", "card", "phone")
# The name of what patterns discover.
CONTEXT = "context"

# Every run of letters, with the rest of an address if there is one: each run is read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Where a token may be an identifier: a digit or an at sign.
_TOKEN = re.compile(r"[0-9@]\S*")

# Longer tokens are no identifiers but data; words around a token are sought this far.
LONGEST, REACH = 64, 80
# Values that a pattern is taken to have found besides those seen, none of them an identifier.
DOUBT = 2
RELIABLE = 0.6
ROUNDS = 3


def _luhn(digits: str) -> bool:
    """Whether the check digit fits: every second digit from the right counts twice."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the identifiers that their form tells, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    for m in _IP.finditer(text):
        if m[2] and all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 11:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _tokens(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of tokens with at least four digits, or an at sign, outside the spans ``taken``."""
    spans, at = iter(taken), None
    span = next(spans, None)
    for m in _TOKEN.finditer(text):
        before = text[max(at or 0, m.start() - LONGEST) : m.start()]
        start = m.start() - (len(before.split()[-1]) if before and not before[-1].isspace() else 0)
        token, at = text[start : m.end()], m.end()
        start += len(token) - len(token.lstrip("\"'([{<#:=*"))
        end = m.end() - (len(token) - len(token.rstrip("\"')]}>.,;:!?*")))
        while span and span[2] <= start:
            span = next(spans, None)
        if span and span[0] < end or not 4 <= end - start <= LONGEST:
            continue
        if "@" in token or sum(map(str.isdigit, token)) >= 4:
            yield start, end


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The patterns of the place: the three words before it, or two before and one after."""
    before = text[max(0, start - REACH) : start].lower().split()[-3:]
    after = text[end : end + REACH].lower().split()[:1]
    found = [" ".join([*before, "_"])] if len(before) == 3 else []
    return found + ([" ".join([*before[-2:], "_", *after])] if len(before) > 1 and after else [])


def _places(texts: DataFrame) -> DataFrame:
    """``(row, doc_id, base, places)``: spans by form, and all places with value and patterns."""
    place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()), ("value", pa.int64()), ("patterns", pa.list_(pa.string()))])
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    def described(text: str) -> tuple[list[dict], list[dict]]:
        base = identifiers(text)
        ends = [(s, e, True) for s, _, e in base] + [(s, e, False) for s, e in _tokens(text, base)]
        places = []
        for start, end, seed in ends:
            if around := patterns_around(text, start, end):
                value = xxhash.xxh3_64_intdigest(text[start:end].lower().encode("utf-8", "replace")) >> 1
                places.append({"start": start, "end": end, "seed": seed, "value": value, "patterns": around})
        return [dict(zip(("start", "kind", "end"), b)) for b in base], places

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [described(text.as_py() or "") for text in part.column(2)]
            base, places = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(base, pa.list_(span)), pa.array(places, pa.list_(place))],
                ["row", "doc_id", "base", "places"],
            )

    return texts.mapInArrow(
        batches,
        "row long, doc_id long, base array<struct<start:int,kind:int,end:int>>, "
        "places array<struct<start:int,end:int,seed:boolean,value:long,patterns:array<string>>>",
    )


def pattern_scores(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(pattern, score)`` from 0 to 1 of the patterns in ``links`` of ``(pattern, value, seed)``.

    A pattern's score is the mean over its different values, of which ``DOUBT`` more are
    taken to be no identifiers.  A value's score is 1 for a seed, else the mean over its patterns.
    """
    links = materialize(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    known = F.when(F.col("seed"), 1.0)
    values = links.select("pattern", F.coalesce(known, F.lit(0.0)).alias("worth"))
    for number in range(rounds):
        scores = values.groupBy("pattern").agg((F.sum("worth") / (F.count("worth") + DOUBT)).alias("score"))
        # A pattern that finds no identifier at all adds nothing to later rounds.
        scores = materialize(scores.where(F.col("score") > 0))
        if number < rounds - 1:
            weighed = links.join(scores, "pattern", "left").fillna(0.0, ["score"])
            means = weighed.where(~F.col("seed")).groupBy("value").agg(F.avg("score").alias("mean")).where("mean > 0")
            values = links.join(means, "value", "left").select(
                "pattern", F.coalesce(known, F.col("mean"), F.lit(0.0)).alias("worth")
            )
    return scores


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reliable: float = RELIABLE) -> DataFrame:
    """``(doc_id, base, found)``, one row per row of ``docs``.

    ``base`` lists ``(start, kind, end)`` of the identifiers that their form tells, in order
    and with ``kind`` a place in ``KINDS``; ``found`` lists ``(start, end)`` of those that
    patterns with a score of at least ``reliable`` discover.  Places count in code points.  A null
    text is empty; ids may be missing or repeated, and other columns play no part.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), text)
    places = materialize(_places(texts))
    each = places.select("row", F.explode("places").alias("p")).select("row", "p.*")
    links = each.select(F.explode("patterns").alias("pattern"), "value", "seed")
    trusted = pattern_scores(links).where(F.col("score") >= reliable).select("pattern")
    discovered = (
        each.where(~F.col("seed"))
        .select("row", "start", "end", F.explode("patterns").alias("pattern"))
        .join(trusted, "pattern")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"))
    )
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return places.join(discovered, "row", "left").select("doc_id", "base", F.coalesce("found", nothing).alias("found"))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of the personal data in every text of ``documents``."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, (*KINDS, CONTEXT)))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    more = F.transform("found", lambda s: F.struct(s["start"], F.lit(len(KINDS)).alias("kind"), s["end"]))

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", more))).alias("spans"),
        F.size("found").cast("long").alias("n_context"),
    )
