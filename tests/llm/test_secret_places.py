"""Places of known credential shapes against a plain scan, and texts full of long tokens.

All texts are made up for the tests, credentials included.
"""

import hashlib
import random
import re

from rollcall.llm.secrets import redact_secrets, secret_spans
from tests.llm.test_text_operators import table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
PIECES = ["password", "Secret", "api_key", "APIKEY", "token", ":", "=", " ", '"', "'", "é", "𝄞", "\n", "AKIA", "Z9" * 8,
          "ab12" * 6, "0" * 23, "hunter2", "abc", "x.y=z", "-", "_"]


def scanned(text):
    """Every known shape as kind:start:end, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def listed(spans):
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in spans)


def hidden(text, spans):
    out, at = "", 0
    for start, end in spans:
        if start >= at:
            out += text[at:start] + "[secret]"
        at = max(at, end)
    return out + text[at:]


def test_known_shapes_stand_where_a_plain_scan_finds_them(spark):
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randrange(60))) for _ in range(400)] + ["", None]
    rows = {r.doc_id: r for r in secret_spans(table(spark, texts)).collect()}
    cleaned = {r.doc_id: r.text for r in redact_secrets(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = scanned(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(listed(spans).encode()).hexdigest()
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        places = [tuple(map(int, s.split(":")[1:])) for s in rows[i].spans.split(",") if s]
        assert cleaned[i] == (hidden(text, places) if places else text)
        others = [tuple(map(int, s.split(":")[1:])) for s in rows[i].spans.split(",") if s.startswith("random")]
        assert not any(start < e and s < end for start, end in others for s, _, e in spans)


def test_a_text_full_of_tokens_is_scanned_whole(spark):
    rnd = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rnd.choices(letters, k=40)) if i % 2 else "readable-words-of-a-page-name" for i in range(2000)]
    [row] = secret_spans(table(spark, [" ".join(keys) + " password=hunter22"])).collect()
    starts = {int(s.split(":")[1]) for s in row.spans.split(",") if s.startswith("random")}
    at, found, wrong = 0, 0, 0
    for i, key in enumerate(keys):
        found += i % 2 and at in starts
        wrong += i % 2 == 0 and at in starts
        at += len(key) + 1
    assert found >= 900 and wrong == 0 and row.n_assign == 1
