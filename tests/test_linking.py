"""Links despite typing errors.  The tests plant the errors themselves."""

from rollcall import jobs
from rollcall.operators.linking import candidate_pairs, link_parents_by_weight, match_weights
from rollcall.sources.tables import Tables


def test_planted_typing_errors_are_linked(spark, sf01):
    quality = jobs.parent_link_quality(spark, sf01).first()
    assert quality.planted > 30 and quality.recall >= 0.9
    assert quality.other_links == 0 or quality.with_contact >= 0.9


def test_pairs_come_once_and_case_does_not_matter(spark, sf01):
    parents = Tables(spark, sf01).parents
    links = {(r[0], r[1]): r[2] for r in link_parents_by_weight(parents).collect()}
    assert all(a < b and 0.5 < p <= 1 for (a, b), p in links.items())
    shouted = parents.selectExpr("parent_id", *[f"concat(' ', upper({c}), '\\t') AS {c}" for c in parents.columns[1:6] if c != "gender"])
    again = link_parents_by_weight(shouted).collect()
    assert len(again) == len(links) and {(r[0], r[1]) for r in again} == set(links)


def test_equal_fields_speak_for_a_match_and_different_ones_against(spark, sf01):
    weights = {(r.field, r.level): r.weight for r in match_weights(Tables(spark, sf01).parents).collect()}
    for field in ("full_name", "phone_number"):
        assert weights[field, "equal"] > 3 and weights[field, "different"] < 0


def test_one_wrong_character_keeps_a_pair_comparable(spark):
    name, phone = "ada lovelace", "08031234567"
    typed = [(name[:i] + "#" + name[i + 1 :], phone) for i in range(len(name))] + [(name, phone[:i] + "#" + phone[i + 1 :]) for i in range(11)]
    rows = [(0, name, phone, None, None)] + [(i, n, p, None, None) for i, (n, p) in enumerate(typed, 1)]
    schema = "parent_id long, full_name string, phone_number string, secondary_phone_number string, email string"
    pairs = candidate_pairs(spark.createDataFrame(rows, schema)).where("parent_id_a = 0")
    assert {r.parent_id_b for r in pairs.collect()} == set(range(1, len(rows)))
