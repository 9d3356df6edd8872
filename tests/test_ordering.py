import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators.ordering import dense_ids, id_high_water_mark, keep_first, keep_last


@pytest.mark.parametrize("partitions", [None, 1, 7])
def test_dense_ids_number_rows_in_order(spark, partitions):
    keys = list(range(5000))
    random.Random(3).shuffle(keys)
    df = spark.createDataFrame([(k // 10, k % 10, f"v{k}") for k in keys], "a long, b long, v string").repartition(5)
    offset = id_high_water_mark(spark.createDataFrame([(41,), (7,)], "id long"), "id")
    out = dense_ids(df, ["a", "b"], "rid", offset, partitions=partitions)
    rows = sorted(out.collect(), key=lambda r: (r.a, r.b))
    assert [r.rid for r in rows] == list(range(42, 42 + 5000))


def test_dense_ids_on_empty_input_and_empty_offset_table(spark):
    empty = spark.createDataFrame([], "a long")
    assert dense_ids(empty, ["a"], "rid", id_high_water_mark(empty, "a")).count() == 0
    one = spark.createDataFrame([(5,)], "a long")
    assert dense_ids(one, ["a"], "rid", id_high_water_mark(empty, "a")).first().rid == 1


def test_keep_first_and_last_follow_order_not_input(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 9, None), (None, 1, "n")]
    df = spark.createDataFrame(rows, "key string, seq long, v string").repartition(3)
    first = {r.key: (r.seq, r.v) for r in keep_first(df, ["key"], ["seq"]).collect()}
    last = {r.key: (r.seq, r.v) for r in keep_last(df, ["key"], ["seq"]).collect()}
    assert first == {"k": (1, "a"), "j": (9, None), None: (1, "n")}
    assert last == {"k": (3, "c"), "j": (9, None), None: (1, "n")}


def test_keep_first_plan_combines_map_side(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("key"), F.col("id").alias("seq"))
    plan = keep_first(df, ["key"], ["seq"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
