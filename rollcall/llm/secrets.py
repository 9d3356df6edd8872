"""Secret scans: known shapes of credentials, and a battery of randomness tests.

Known shapes are found by pattern.  Other long tokens are tested for being
random: the encoding is inferred from the letters used, and for its alphabet

* a chi-squared test asks whether all characters are equally frequent,
* a serial-correlation test asks whether neighbours depend on each other,
* a runs test asks whether capitals, small letters and digits alternate more
  often than in written text; base32 has hardly any small letters or digits, so
  there the letters themselves are weighed: how much likelier they are in a random
  draw than in written text.

The first two give a p-value under the hypothesis of a random draw, the last one
under that of written text.  A token is reported when the first hypothesis stands
and the second falls.  Both decisions control the false-discovery rate over all
tokens of a document, with weights that grow with a token's length, as a longer
token carries more evidence.  Everything is a column expression, and the work on a
text grows little faster than its length.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of the right length are the whole runs, as both patterns are greedy.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6
# Tokens that are long enough to be tested.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

# Encodings from the narrowest alphabet to the widest, with the number of letters.
ENCODINGS = ((r"^[0-9a-f]+$|^[0-9A-F]+$", 16), (r"^[A-Z2-7]+$", 32), (r"^[A-Za-z0-9+/_-]+$", 64))

# Rough shares in percent of letters in capitals of European languages, and of each digit beside them.
TEXT_LETTERS = {
    "A": 8.5, "B": 1.5, "C": 3.2, "D": 4.0, "E": 13.0, "F": 1.3, "G": 1.7, "H": 3.0, "I": 7.5, "J": 0.7, "K": 1.3,
    "L": 4.5, "M": 3.0, "N": 7.0, "O": 6.5, "P": 2.5, "Q": 0.6, "R": 6.5, "S": 6.5, "T": 6.5, "U": 4.0, "V": 1.5,
    "W": 1.7, "X": 0.3, "Y": 1.2, "Z": 1.5, **dict.fromkeys("234567", 0.8),
}
# Share of neighbours of different kinds (capital, small, digit, sign) in written text.
TEXT_SWITCHES = 0.15
FALSE_DISCOVERY_RATE = 0.001

KINDS = ("assign", "access", "hex", "random")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, combine, start: Column) -> Column:
    """``start``, then ``combine`` of all values up to each one: one element more than ``values``.

    An array can only grow by being copied, so the values are combined in blocks of
    about the root of their number, and then block by block.
    """

    def grow(seen: Column, value: Column) -> Column:
        return F.concat(seen, F.array(combine(F.element_at(seen, -1), value)))

    def blocks(xs: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(xs))).cast("int")
        firsts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.greatest(width, F.lit(1)))
        return F.transform(firsts, lambda i: F.aggregate(F.slice(xs, i, width), F.array(start), grow))

    def joined(parts: Column) -> Column:
        before = F.aggregate(parts, F.array(start), lambda seen, part: grow(seen, F.element_at(part, -1)))
        whole = _let(
            before,
            lambda b: F.transform(
                parts, lambda part, i: F.transform(F.slice(part, 2, F.size(part)), lambda x: combine(F.get(b, i), x))
            ),
        )
        return F.concat(F.array(start), F.flatten(whole))

    return _let(_let(values, blocks), joined)


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches as ``(start, kind, end, value)``; positions count code points.

    Splitting at the pattern leaves what lies between the matches, so a match
    starts after all earlier pieces and matches.
    """

    def place(pieces: Column, found: Column) -> Column:
        lengths = F.zip_with(
            F.slice(pieces, 1, F.size(found)), found, lambda piece, match: F.char_length(piece) + F.char_length(match)
        )

        def span(ends: Column):
            return lambda match, i: F.struct(
                (F.get(ends, i + 1) - F.char_length(match)).alias("start"),
                F.lit(kind).alias("kind"),
                F.get(ends, i + 1).alias("end"),
                match.alias("value"),
            )

        return _let(_running(lengths, lambda a, b: a + b, F.lit(0)), lambda ends: F.transform(found, span(ends)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    whole = _let(F.split(text, pattern, -1), lambda pieces: _let(found, lambda f: place(pieces, f)))
    return F.when(text.rlike(pattern), whole).otherwise(none)


def _apart(tokens: Column, known: Column) -> Column:
    """The tokens that overlap no known span, found in one pass over both in order."""
    furthest = F.lit(2**31 - 1)

    def free(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["kind"] < 3, s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] < 3, s["start"]).otherwise(furthest))

        def chosen(before: Column, after: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: (s["kind"] == 3)
                & (F.get(before, i) <= s["start"])
                & (F.get(after, F.size(spans) - 1 - i) >= s["end"]),
            )

        return _let(
            _running(ends, F.greatest, F.lit(0)),
            lambda before: _let(_running(starts, F.least, furthest), lambda after: chosen(before, after)),
        )

    both = (F.size(tokens) > 0) & (F.size(known) > 0)
    return F.when(both, _let(F.sort_array(F.concat(known, tokens)), free)).otherwise(tokens)


def _randomness(value: Column) -> Column:
    """``(drawn, written)``: a token's p-values under a random draw and under written text."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def of(chars: Column) -> Column:
        n = F.size(chars).cast("double")
        codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
        counts = F.transform(F.array_distinct(chars), lambda c: n - F.char_length(F.replace(value, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x * x)
        freedom = alphabet - 1.0
        # The cube root of a chi-squared value is nearly normal (Wilson and Hilferty).
        spread = 2.0 / (9.0 * freedom)
        uniform = (F.cbrt((squares * alphabet / n - n) / freedom) - 1.0 + spread) / F.sqrt(spread)

        def kind(c: Column) -> Column:
            return (
                F.when((c >= 48) & (c <= 57), 0).when((c >= 65) & (c <= 90), 1).when((c >= 97) & (c <= 122), 2).otherwise(3)
            )

        def serial(xs: Column) -> Column:
            mean = F.aggregate(xs, F.lit(0.0), lambda s, x: s + x) / n
            return _let(
                mean,
                lambda m: F.try_divide(
                    F.aggregate(
                        F.transform(xs, lambda x, i: F.coalesce((x - m) * (F.get(xs, i + 1) - m), F.lit(0.0))),
                        F.lit(0.0),
                        lambda s, x: s + x,
                    ),
                    F.aggregate(xs, F.lit(0.0), lambda s, x: s + (x - m) * (x - m)),
                ),
            ) * F.sqrt(n)

        switches = F.size(
            F.filter(F.transform(codes, lambda c, i: kind(c) != kind(F.get(codes, i + 1))), lambda x: x)
        ) / (n - 1)

        def bound(share: Column) -> Column:
            # Chernoff bound on the upper tail of a binomial distribution.
            rest = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - TEXT_SWITCHES))).otherwise(0.0)
            return F.when(
                share > TEXT_SWITCHES, F.exp(-(n - 1) * (share * F.ln(share / TEXT_SWITCHES) + rest))
            ).otherwise(1.0)

        def likelihood_ratio() -> Column:
            # Text reaches a ratio of r with a chance of at most 1 / r (Markov's inequality).
            total = sum(TEXT_LETTERS.values())
            gains = {ord(c): log(total / (len(TEXT_LETTERS) * share)) for c, share in TEXT_LETTERS.items()}
            first = min(gains)
            listed = F.array(*[F.lit(gains.get(code, 0.0)) for code in range(first, max(gains) + 1)])
            gain = F.aggregate(codes, F.lit(0.0), lambda s, c: s + F.get(listed, (c - first).cast("int")))
            return F.exp(-F.greatest(gain, F.lit(0.0)))

        evidence = F.when(alphabet == len(TEXT_LETTERS), likelihood_ratio()).otherwise(_let(switches, bound))
        # Upper bounds of the normal distribution's tails: one for too uneven counts, both for neighbours.
        uneven = F.exp(-F.pow(F.greatest(uniform, F.lit(0.0)), 2) / 2) / 2
        dependent = F.coalesce(F.exp(-F.pow(_let(codes, serial), 2) / 2), F.lit(0.0))
        return F.struct((2 * F.least(uneven, dependent)).alias("drawn"), evidence.alias("written"))

    return _let(F.filter(F.split(value, ""), lambda c: c != ""), of)


def _rejected(ranked: Column, p: str, tests: Column) -> Column:
    """How many of the first tokens fall by the step-up procedure; ``ranked`` is in order of ``p``."""
    ranks = F.transform(
        ranked, lambda t, i: F.when(t[p] <= FALSE_DISCOVERY_RATE * (i + 1) / tests, i + 1).otherwise(0)
    )
    return F.coalesce(F.array_max(ranks), F.lit(0))


def _discoveries(tokens: Column) -> Column:
    """Tokens that may be a random draw and are no written text; the weights have a mean of 1."""

    def tested(found: Column) -> Column:
        length = F.aggregate(found, F.lit(0.0), lambda s, t: s + F.char_length(t["value"]))

        def one(mean: Column):
            return lambda token: _let(
                _randomness(token["value"]),
                lambda r: F.struct(
                    (r["drawn"] * mean / F.char_length(token["value"])).alias("drawn"),
                    (r["written"] * mean / F.char_length(token["value"])).alias("written"),
                    token.alias("token"),
                ),
            )

        return F.sort_array(_let(length / F.size(found), lambda mean: F.transform(found, one(mean))))

    def random(ranked: Column) -> Column:
        rest = F.slice(ranked, _rejected(ranked, "drawn", F.size(ranked)) + 1, F.size(ranked))
        by_text = F.sort_array(F.transform(rest, lambda t: F.struct(t["written"], t["token"])))
        return _let(by_text, lambda left: F.slice(left, 1, _rejected(left, "written", F.size(ranked))))

    kept = F.transform(_let(_let(tokens, tested), random), lambda t: t["token"])
    return F.when(F.size(tokens) > 0, kept).otherwise(tokens)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of ``(start, kind, end, value)`` spans, in order.

    ``kind`` indexes ``KINDS``: an assignment to a credential's name, an access
    key, a long hexadecimal run, or a random token that overlaps none of the
    others.  Ends are exclusive and positions count code points.  A null text
    holds nothing.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    value = F.regexp_extract
    assigned = F.filter(
        _matches(body, ASSIGN, 0), lambda m: F.char_length(value(m["value"], ASSIGN, 2)) >= MIN_ASSIGNED
    )
    base = F.concat(assigned, _matches(body, ACCESS, 1), _matches(body, HEX, 2))

    def combined(known: Column) -> Column:
        free = _let(_matches(body, TOKEN, 3), lambda tokens: _apart(tokens, known))
        return F.sort_array(F.concat(known, _let(free, _discoveries)))

    return docs.withColumn(into, _let(base, combined))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; overlapping spans become one mark.

    Texts without a secret, null ones included, stay as they are.
    """
    spans, body = F.col("__secrets"), F.col(text)

    def marked(letters: Column, ends: Column) -> Column:
        # ``ends`` has the furthest end before each span, and the last one of all.
        def piece(span: Column, i: Column) -> Column:
            between = F.slice(letters, F.get(ends, i) + 1, F.greatest(span["start"] - F.get(ends, i), F.lit(0)))
            return F.when(span["start"] >= F.get(ends, i), F.concat(F.array_join(between, ""), F.lit(mark))).otherwise("")

        tail = F.slice(letters, F.element_at(ends, -1) + 1, F.size(letters))
        return F.concat(F.array_join(F.transform(spans, piece), ""), F.array_join(tail, ""))

    furthest = _running(F.transform(spans, lambda s: s["end"]), F.greatest, F.lit(0))
    cleaned = _let(F.split(body, ""), lambda letters: _let(furthest, lambda ends: marked(letters, ends)))
    found = find_secrets(docs, text, "__secrets")
    return found.withColumn(text, F.when(F.size(spans) > 0, cleaned).otherwise(body)).drop("__secrets")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(parts, ",")


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with counts, a digest of the known shapes' spans, and all spans as text."""
    found = find_secrets(docs, text, "__secrets")
    spans = F.col("__secrets")

    def number(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    added = {
        "n_assign": number(0),
        "n_access": number(1),
        "n_hex": number(2),
        "base_sha256": F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < 3)), 256),
        "spans": _listed(spans),
    }
    kept = [c for c in docs.columns if c != text and c not in added]
    return found.select(*kept, *[c.alias(name) for name, c in added.items()])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of ``documents``."""
    return secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
