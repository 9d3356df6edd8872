"""The run-length index: what its transform says about windows, its own and foreign ones.

All texts are made up for the tests.
"""

import random

import numpy as np

from rollcall.llm.repeats import WINDOW, RunLengthIndex


def made_up(seed, n):
    """Byte strings that share long parts, with zero and high bytes among them."""
    rnd = random.Random(seed)
    parts = [bytes(rnd.choices([0, 1, 97, 98, 255], k=rnd.randrange(30, 90))) for _ in range(6)]
    return [b"".join(rnd.choices(parts, k=rnd.randrange(1, 5))).ljust(WINDOW, b"a") for _ in range(n)]


def holders(text, stretches, docs):
    windows = [text[i : i + WINDOW] for i in range(len(text) - WINDOW + 1)]
    return [min((d for s, d in zip(stretches, docs) if w in s), default=-1) for w in windows]


def test_each_window_finds_its_earliest_document():
    stretches, docs = made_up(1, 60), np.random.default_rng(1).permutation(60)
    index = RunLengthIndex(stretches, docs)
    asked = [*stretches, *made_up(1, 20), *made_up(2, 5), b"short", b"a" * 300]
    found = index.earliest(asked)
    assert [f.tolist() for f in found] == [holders(t, stretches, docs) for t in asked]
    assert any(-1 in f for f in found) and any(0 in f for f in found)


def test_answers_come_from_the_transform():
    stretches, docs = made_up(3, 90), np.arange(90)
    index = RunLengthIndex(stretches, docs)
    assert index.lengths.sum() == sum(len(s) - WINDOW + 2 for s in stretches)
    # Equal bytes before equal suffixes are one run, so repetitive stretches have few.
    assert len(index.bytes) < index.lengths.sum() / 3
    index.bytes = np.roll(index.bytes, 1)
    assert [f.tolist() for f in index.earliest(stretches)] != [holders(t, stretches, docs) for t in stretches]
