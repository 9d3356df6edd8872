"""Hard negatives against a search of all pairs.  The vectors are made up for the tests."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import hard_negatives as module
from rollcall.llm.hard_negatives import hard_negatives, summarised

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(rows, anchor):
    usable = [
        (i, l, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, l, v, _ in rows
        if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for a, label, vector in usable:
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in usable if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(s, i) for s, i, l in scores if l != label and -50 * p <= -100 * s <= -95 * p][:3]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def made_up(n, seed=5):
    """Vectors around a few centres, with repeated ones, all lengths and values that can't be scored."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 0.3) for _ in range(24)] for _ in range(4)]
    rows = [(i, rnd.randrange(4), [c + rnd.gauss(0, 0.2) for c in centres[i % 4]], "x") for i in range(n)]
    odd = [None, [None] * 24, [math.nan] * 24, [math.inf] + [0.0] * 23, [], [0.5], [0.0] * 24, rows[0][2], rows[0][2], [0.1] * 40]
    return [*rows, *[(n + i, i % 4, v, "x") for i, v in enumerate(odd)], (n + 50, None, rows[1][2], "x")]


@pytest.mark.parametrize("anchor_block, row_block", [(2048, 8192), (16, 50)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, anchor_block, row_block):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(module, "ROW_BLOCK", row_block)
    rows = made_up(400)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def test_without_usable_vectors_there_are_no_negatives(spark):
    for rows in ([], [(1, 1, None, "x")], [(1, 1, [1.0], "x")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0


def test_summaries_rule_out_distant_rows_before_scoring(spark, monkeypatch):
    flat = [(i, 0, [(1.0 if i % 2 else -1.0) + i / 1000] * 32, "x") for i in range(40)]
    table = summarised(spark.createDataFrame(flat, SCHEMA), "vec_id", "label", "embedding", 256).toPandas()
    block = module.Summaries(pa.Table.from_pandas(table), 8)
    scored = []
    monkeypatch.setattr(module, "exact_scores", lambda a, b: scored.append(len(b)) or (a @ b.T).astype(np.int64))
    a, r, _ = module.candidates(block, block, np.array([1]), np.array([1.0]), np.array([np.inf]), True)
    assert scored == [20] and set(r % 2) == {1} and len(a) == 20
