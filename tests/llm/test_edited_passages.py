"""Benchmark passages with several changed words.

All texts are made up for the tests.
"""

import random

from rollcall.llm.decontamination import benchmark_passages
from tests.llm.test_text_operators import WORDS, prose, table

NAMES = [a + b for a in WORDS for b in WORDS]


def test_passages_with_two_and_three_changed_words_are_all_found(spark):
    rnd, items, docs = random.Random(1), [], []
    for i in range(300):
        words = prose(1000 + i, 16, NAMES).split()[:15 + i % 2]
        items.append(" ".join(words))
        for k in rnd.sample(range(len(words)), 2 + i % 2):
            words[k] = f"changed{k}"
        docs.append(f"{prose(2000 + i, 20, NAMES)} {' '.join(words)} {prose(3000 + i, 20, NAMES)}")
    long = prose(5000, 60, NAMES).split()
    items.append(" ".join(long))
    docs.append(" ".join("other" if k % 6 == 5 else w for k, w in enumerate(long)))
    found = benchmark_passages(table(spark, docs), table(spark, items).withColumnRenamed("doc_id", "item_id"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(301)}


def test_short_items_match_whole_and_shared_passages_reach_every_pair(spark):
    short = prose(1, 8, NAMES)
    changed = " ".join([*short.split()[:4], "other", *short.split()[5:]])
    shared = prose(2, 30, NAMES)
    items = [short, prose(3, 7, NAMES), *[f"{shared} {prose(10 + i, 20, NAMES)}" for i in range(20)]]
    docs = [f"{prose(4, 9, NAMES)} {short} {prose(5, 9, NAMES)}", f"{prose(6, 9, NAMES)} {changed}", items[1]]
    docs += [f"{prose(100 + i, 5, NAMES)} {shared}" for i in range(40)]
    found = benchmark_passages(table(spark, docs), table(spark, items).withColumnRenamed("doc_id", "item_id"))
    pairs = {(r.doc_id, r.item_id): r.equal_words for r in found.collect()}
    assert set(pairs) == {(0, 0)} | {(d, i) for d in range(3, 43) for i in range(2, 22)} and pairs[0, 0] == 8
