"""Records of one person despite typing errors, by match weights learned from the registry.

Two parents are compared field by field: equal, one character apart, or different.  A
level counts for a match by how much more often matches show it than other pairs do.
How often other pairs show it is counted on random pairs.  How often matches do, and how
many matches there are, is learned by expectation-maximisation, without labelled pairs.

Only pairs that can match are compared: those with a phone or email in common and half of
the name, or the name and half of a phone.  One wrong character leaves either half intact.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import clean
from rollcall.operators.ordering import materialize, shuffled

FIELDS = ("full_name", "phone_number", "secondary_phone_number", "email")
EQUAL, NEAR, DIFFERENT = 2, 1, 0
# Random pairs per record, about half of this number, that show how often other pairs agree.
SAMPLE = 40
ROUNDS = 100


def _profiles(parents: DataFrame) -> DataFrame:
    return parents.select("parent_id", *[F.lower(clean(c)).alias(c) for c in FIELDS])


def _compared(pairs: DataFrame) -> DataFrame:
    """``(parent_id_a, parent_id_b)`` and a level for each field, null where either value is missing."""

    def level(field: str) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        near = F.levenshtein(a, b, 1) == 1
        found = F.when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)
        if field == "phone_number":
            # A first phone that the other record has as its second one is the same phone.
            crossed = (a == F.col("b.secondary_phone_number")) | (b == F.col("a.secondary_phone_number"))
            found = F.when(F.coalesce(crossed, F.lit(False)), EQUAL).otherwise(found)
        return F.when(a.isNotNull() & b.isNotNull(), found).alias(field)

    return pairs.select(F.col("a.parent_id").alias("parent_id_a"), F.col("b.parent_id").alias("parent_id_b"), *map(level, FIELDS))


def _halves(text: str) -> tuple[Column, Column]:
    size = F.char_length(text)
    half = F.floor(size / 2).cast("int")
    return F.left(F.col(text), half), F.right(F.col(text), size - half)


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """The pairs of records worth comparing, each once, with the levels of their fields."""
    contacts = [F.col(c) for c in FIELDS[1:]]
    keys = [F.concat_ws("|", F.lit(i), c, half) for c in contacts for i, half in enumerate(_halves("full_name"))]
    keys = [F.when(c.isNotNull() & F.col("full_name").isNotNull(), k) for c, k in zip([c for c in contacts for _ in "ab"], keys)]
    for phone in FIELDS[1:3]:
        for i, half in enumerate(_halves(phone), 2):
            keys.append(F.when(F.col("full_name").isNotNull() & F.col(phone).isNotNull(), F.concat_ws("|", F.lit(i), "full_name", half)))
    keyed = profiles.select("*", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    a, b = keyed.alias("a"), keyed.toDF(*keyed.columns).alias("b")
    pairs = a.join(shuffled(b), (F.col("a.key") == F.col("b.key")) & (F.col("a.parent_id") < F.col("b.parent_id")))
    return _compared(pairs).dropDuplicates(["parent_id_a", "parent_id_b"])


def random_pairs(profiles: DataFrame, records: int) -> DataFrame:
    """Pairs of records that a hash of their ids throws together."""
    dealt = profiles.withColumn("deal", F.pmod(F.xxhash64("parent_id", F.lit("deal")), F.lit(records // SAMPLE + 1)))
    a, b = dealt.alias("a"), dealt.toDF(*dealt.columns).alias("b")
    return _compared(a.join(b, (F.col("a.deal") == F.col("b.deal")) & (F.col("a.parent_id") < F.col("b.parent_id"))))


def _patterns(pairs: DataFrame) -> list[tuple[tuple, int]]:
    """How many pairs show each combination of levels: at most 4 to the power of the fields."""
    return [(tuple(r)[:-1], r["n"]) for r in pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()]


def _shares(weighed: list[tuple[tuple, float]], field: int, start: float) -> list[float]:
    """The share of each level of a field, from a small count that keeps each above zero."""
    counts = [start] * 3
    for pattern, n in weighed:
        if pattern[field] is not None:
            counts[pattern[field]] += n
    return [c / sum(counts) for c in counts]


def learn_weights(candidates: DataFrame, others: DataFrame, records: int) -> tuple[float, dict[str, list[float]]]:
    """The log-odds that two records match at all, and what each level of each field adds to them."""
    seen, chance = _patterns(candidates), _patterns(others)
    others_show = [_shares(chance, f, 0.5) for f in range(len(FIELDS))]
    matches_show = [[0.1, 0.1, 0.8]] * len(FIELDS)
    pairs = max(records * (records - 1) / 2, 1)
    prior = 1 / max(records, 2)
    for _ in range(ROUNDS):
        weights = [[log(m / u) for m, u in zip(*x)] for x in zip(matches_show, others_show)]
        base = log(prior / (1 - prior))
        weighed = [
            (p, n / (1 + exp(-min(max(base + sum(w[x] for w, x in zip(weights, p) if x is not None), -500), 500)))) for p, n in seen
        ]
        matches_show = [_shares(weighed, f, 0.1) for f in range(len(FIELDS))]
        prior = min((sum(n for _, n in weighed) + 0.1) / pairs, 0.5)
    return base, dict(zip(FIELDS, weights))


def link_parents(parents: DataFrame) -> tuple[DataFrame, float, dict[str, list[float]]]:
    """Pairs more likely one person than not, with the weights that say so."""
    profiles = materialize(_profiles(parents))
    records = profiles.count()
    candidates = materialize(candidate_pairs(profiles))
    base, weights = learn_weights(candidates, random_pairs(profiles, records), records)
    odds = F.lit(base)
    for field, levels in weights.items():
        known = F.element_at(F.array(*map(F.lit, levels)), F.col(field) + 1)
        odds += F.when(F.col(field).isNotNull(), known).otherwise(0.0)
    probability = (1 / (1 + F.exp(-odds))).alias("probability")
    return candidates.select("parent_id_a", "parent_id_b", probability).where("probability > 0.5"), base, weights


def link_parents_by_weight(parents: DataFrame) -> DataFrame:
    """``(parent_id_a, parent_id_b, probability)`` of records that are probably one person.

    Case and outer white space don't matter; missing values speak neither for nor against.
    """
    return link_parents(parents)[0]


def match_weights(parents: DataFrame) -> DataFrame:
    """``(field, level, weight)``: the learned weights, in bits of evidence for a match."""
    _, base, weights = link_parents(parents)
    names = ("different", "one character apart", "equal")
    rows = [("any", "any", base / log(2))] + [(f, names[i], w / log(2)) for f, ws in weights.items() for i, w in enumerate(ws)]
    return parents.sparkSession.createDataFrame(rows, "field string, level string, weight double")


def with_typing_errors(parents: DataFrame, one_in: int = 20) -> tuple[DataFrame, DataFrame]:
    """``parents`` and copies of some under new ids, each with one wrong character, and the planted pairs."""
    highest = parents.agg(F.max("parent_id")).scalar()
    chosen = parents.where(F.trim("phone_number") != "").where(F.pmod(F.xxhash64("parent_id", F.lit("copy")), F.lit(one_in)) == 0)
    draw = F.pmod(F.xxhash64("parent_id", F.lit("place")), F.lit(1 << 20)).cast("int")

    def wrong(text: str, one: str, other: str) -> Column:
        place = draw % F.char_length(text) + 1
        return F.overlay(text, F.when(F.substr(F.col(text), place, F.lit(1)) == one, other).otherwise(F.lit(one)), place, F.lit(1))

    in_name = draw % 2 == 0
    copies = chosen.withColumns({
        "full_name": F.when(in_name, wrong("full_name", "q", "x")).otherwise(F.col("full_name")),
        "phone_number": F.when(in_name, F.col("phone_number")).otherwise(wrong("phone_number", "4", "7")),
        "parent_id": F.col("parent_id") + highest,
    })
    pairs = chosen.select(F.col("parent_id").alias("parent_id_a"), (F.col("parent_id") + highest).alias("parent_id_b"))
    return parents.unionByName(copies), pairs


def link_quality(parents: DataFrame) -> DataFrame:
    """Recall on planted typing errors, and how many other links share a phone or an email.

    One row: ``planted``, ``found``, ``recall``, ``other_links`` and ``with_contact``, the share of
    the other links whose records have a phone or an email in common.
    """
    table, planted = with_typing_errors(parents)
    table = materialize(table)
    links = materialize(link_parents_by_weight(table))
    key = ["parent_id_a", "parent_id_b"]
    contacts = _profiles(table).select("parent_id", F.array_compact(F.array(*FIELDS[1:])).alias("contacts"))
    a = contacts.toDF("parent_id_a", "contacts_a")
    b = contacts.toDF("parent_id_b", "contacts_b")
    others = links.join(planted, key, "left_anti").join(a, "parent_id_a").join(b, "parent_id_b")
    found = planted.join(links, key, "left_semi").agg(F.count(F.lit(1)).alias("found"))
    counts = others.agg(
        F.count(F.lit(1)).alias("other_links"), F.avg(F.arrays_overlap("contacts_a", "contacts_b").cast("double")).alias("with_contact")
    )
    return planted.agg(F.count(F.lit(1)).alias("planted")).select(
        "planted",
        found.scalar().alias("found"),
        (found.scalar() / F.col("planted")).alias("recall"),
        counts.select("other_links").scalar().alias("other_links"),
        counts.select("with_contact").scalar().alias("with_contact"),
    )
