"""The stages of the corpus pipeline on rows with missing and repeated ids.

All texts are made up for the tests.
"""

from collections import Counter

import corpus_pipeline
from rollcall.llm.quality import judge_quality
from tests.llm.test_text_operators import WORDS, prose

NAMES = [a + b for a in WORDS for b in WORDS]


def test_rows_with_missing_and_repeated_ids_are_treated_like_others(spark, tmp_path):
    good = [prose(i, 60, NAMES) for i in range(12)]
    copy, leaked = prose(20, 60, NAMES), prose(21, 40, NAMES)
    rows = [(None if i < 4 else 7 if i < 8 else i, t) for i, t in enumerate(good)]
    rows += [(30, copy), (30, copy), (None, copy), (None, "too short"), (None, leaked), (7, leaked + " " + prose(22, 9, NAMES))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size string, features string, row_key int"
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), "own", "own", 5) for i, t in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    # Columns of the documents keep their values, whatever the stages name their own.
    assert mixed.columns[:8] == docs.columns and corpus_pipeline.ROW not in mixed.columns and "mix_size" in mixed.columns
    assert {(r.size, r.features, r.row_key) for r in mixed.select("size", "features", "row_key").collect()} == {("own", "own", 5)}
    # The mix has one and a half times the source's words, so every document left is in it.
    got = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert got == Counter([*rows[:12], (30, copy)])


def test_quality_is_judged_where_a_row_is_read(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, sf001)
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()
    judged = judge_quality(docs).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judged.collect())
