"""Personal data by form and by context.  All people, numbers and addresses are made up for the tests."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

from rollcall.llm.personal_data import document_identifiers, identifiers, personal_data

FORMS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _passes(kind, match):
    digits = [int(c) for c in match[0] if c in "0123456789"]
    if kind == 1:
        return all(int(p) <= 255 for p in match[0].split("."))
    if kind == 2:
        odd, even = digits[::-1][::2], digits[::-1][1::2]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), k, m.end()) for k, form in enumerate(FORMS) for m in re.finditer(form, text) if _passes(k, m)]
    return sorted(found)


def test_forms_match_plain_patterns_on_random_texts():
    rnd = random.Random(3)
    parts = ["a@b.c", "@", ".", "_", "1", "22", "255", "256", "4111 1111 1111 1111", "+1 (555) 010-9999", "-", " ", "x", "é", "+", "\n", "007.", "4"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(1, 14)))
        assert identifiers(text) == brute_force(text), text


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "@" * 1_000_000, "+1 " * 500_000):
        start = time.perf_counter()
        identifiers(text + "@")
        assert time.perf_counter() - start < 10


def made_up(n):
    """Texts that name a member by mail address or, a few, by a membership number."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("aeioulmnrst", k=6))
    texts = []
    for i in range(n):
        who = f"{word()}{i}@mail.example" if i % 4 else f"QX-{rnd.randrange(10**6, 10**7)}"
        texts.append(f"{word()} {word()} please write to {who} before noon and bring version {i % 9}.{i * 37 % 9000 + 1000} {word()}")
    return texts


def test_context_discovers_identifiers_without_a_known_form(spark):
    texts = [*made_up(80), "It was built in 1984 and sold in 1999.", None, ""]
    rows = [(None if i == 3 else 7 if i < 3 else i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, base int")
    got = personal_data(docs.coalesce(1)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        if i > 3:
            found = [text[s.start : s.end] for s in by_id[i].found]
            assert found == re.findall(r"QX-\d+", text or "")


def test_every_document_has_its_digest(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    kinds = ("email", "ip", "card", "phone")
    rows = document_identifiers(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = brute_force(texts[r.doc_id])
        listed = ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in spans)
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == i for _, k, _ in spans) for i in range(4))
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_an_empty_table_has_no_rows(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
