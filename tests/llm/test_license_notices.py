"""License notices and texts that only repeat a piece of one.

All texts but the notices are made up for the tests.
"""

from rollcall.llm.licenses import NOTICES, license_marks
from tests.llm.test_text_operators import table


def test_a_repeated_word_pair_is_no_notice(spark):
    texts = ["4.0 4.0 4.0 4.0 4.0", "2.0 " * 6, "Licensed under CC BY-NC 4.0", "4.0 4.0 licensed under the CC BY-NC 4.0 4.0"]
    rows = sorted(license_marks(table(spark, texts)).collect())
    assert [r.score for r in rows[:2]] == [0.0, 0.0] and [r.labels for r in rows[:2]] == ["", ""]
    assert all("cc-by-nc-4.0" in r.labels for r in rows[2:])


def test_any_paragraph_of_a_notice_gives_its_label(spark):
    filler = "some words that stand around it and say nothing of the terms of use "
    texts = [filler * 9 + notice.upper() + filler * 9 for notice in NOTICES]
    rows = sorted(license_marks(table(spark, texts)).collect())
    assert all(label in r.labels.split(",") for r, label in zip(rows, NOTICES.values(), strict=True))
    # The same words in another order are no notice.
    shuffled = [" ".join(sorted(notice.split())) for notice in NOTICES]
    assert {r.labels for r in license_marks(table(spark, shuffled)).collect()} <= {"", "gpl", "cc-by"}


def test_rows_that_share_an_id_all_come_back(spark):
    rows = [(1, "cc by"), (1, "all rights reserved"), (1, "cc by"), (None, "cc by cc by"), (None, None), (None, None), (2, "")]
    got = license_marks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 2, 1, "cc-by"), (1, 2, 1, "cc-by"), (1, 3, 1, "reserved"), (None, 4, 2, "cc-by"), (None, 0, 0, ""), (None, 0, 0, ""), (2, 0, 0, "")]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_base, r.base_labels)) for r in got)
