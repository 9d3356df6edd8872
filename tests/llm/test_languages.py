"""Languages with a small share of a text.

All texts are made up for the tests.
"""

from rollcall.llm.language import identify_languages, train
from tests.llm.test_text_operators import prose, table

LETTERS = {
    "aa": ["lorun", "mero", "sulor", "nemu"], "bb": ["kitzk", "tzak", "zikat", "katz"],
    "cc": ["whiff", "gwyd", "fwyn", "dygh"], "dd": ["pobaj", "jepob", "bajop", "epojb"],
}


def test_a_small_share_of_a_long_text_is_found(spark):
    labelled = [(lang, prose(i, 60, words)) for i in range(8) for lang, words in LETTERS.items()]
    model = train(spark.createDataFrame(labelled, "lang string, text string").selectExpr("lang", "CAST(text AS BINARY) AS text"))
    mixed = prose(30, 950, LETTERS["aa"]) + " " + prose(31, 50, LETTERS["bb"])
    rows = sorted(identify_languages(table(spark, [mixed, prose(32, 900, LETTERS["aa"])]), *model).collect())
    assert set(rows[0].languages) == {"aa", "bb"} and 0.02 < rows[0].languages["bb"] < 0.1
    assert set(rows[1].languages) == {"aa"}
