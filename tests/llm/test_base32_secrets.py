"""Random base32 keys against words in capitals.

All texts are made up for the tests, keys included.
"""

import random

from rollcall.llm.secrets import secret_spans
from tests.llm.test_text_operators import table


def test_base32_keys_are_found_and_capitals_are_not(spark):
    rnd = random.Random(3)
    keys = ["".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=32 + 20 * (i % 2))) for i in range(200)]
    words = "THE RIVER STONE CLOUD WALKS GREEN SEVEN LAMP UNDER BRIGHT WINDOW TABLE PAPER SONG NOTICE PUBLIC".split()
    capitals = ["".join(rnd.choices(words, k=6)) for _ in range(200)]
    rows = {r.doc_id: r.spans for r in secret_spans(table(spark, [f"see {t} now" for t in keys + capitals])).collect()}
    assert sum(rows[i] == f"random:4:{4 + len(k)}" for i, k in enumerate(keys)) >= 180
    assert sum(rows[i] != "" for i in range(200, 400)) <= 1
