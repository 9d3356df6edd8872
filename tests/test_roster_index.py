"""Misspelt names looked up in the index, against a comparison with every name of the roster."""

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans.reports import children_with_parents
from rollcall.plans.roster_index import TERMS, build_roster_index, errors_allowed, matching_names, roster_lookup
from rollcall.session import run_folder
from rollcall.sources.tables import Tables


def _errors(term, name):
    """Least edits between ``term`` and any part of ``name``, one table row per character of ``term``."""
    row = [0] * (len(name) + 1)
    for i, a in enumerate(term, 1):
        above, row = row, [i]
        for j, b in enumerate(name, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def _search(roster, terms):
    found = set()
    for term in set(terms):
        for r in roster:
            errors = [_errors(term.lower(), n.lower()) for n in (r.child_name, r.parent_name) if n is not None]
            if errors and min(errors) <= errors_allowed(term):
                found.add((term, r.child_id, r.child_name, r.parent_name, r.parent_phone, min(errors)))
    return found


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_lookup_equals_a_search_of_the_whole_roster(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    roster = children_with_parents(t.parents, t.children).collect()
    first = next(r.child_name for r in roster if r.child_name and len(r.child_name) > 8)
    terms = [*TERMS, TERMS[0], "", "a", "KW", "kwa", " de", "%", first, first[:4] + "x" + first[4:], first[1:3] + first[4:]]
    got = [tuple(r) for r in jobs.roster_lookup(spark, folder, terms).collect()]
    assert len(got) == len(set(got)) and set(got) == _search(roster, terms)


def test_names_beyond_ascii_and_missing_names(spark, tmp_path):
    parents = spark.createDataFrame(
        [(1, "Zoë Ångström", True), (2, None, True), (3, "", True)], "parent_id long, full_name string, is_active boolean"
    )
    children = spark.createDataFrame([(1, 1, "Ümit", True), (2, 2, None, True), (3, 3, "𝒜bel 😀", True)], "child_id long, parent_id long, full_name string, is_active boolean")
    blank = {c: "" for c in ("email", "phone_number", "secondary_phone_number", "role_in_church", "department_in_church")}
    more = {c: "" for c in ("age", "age_group", "gender", "date_of_birth", "special_needs", "relationship_to_parent")}
    parents = parents.withColumns({c: F.lit(v) for c, v in blank.items()})
    children = children.withColumns({c: F.lit(v) for c, v in more.items()})
    index = build_roster_index(parents, children, f"{tmp_path}/index")
    terms = ["angström", "ÅNGSTROM", "umit", "", "😀", "𝒜bell"]
    got = {tuple(r) for r in roster_lookup(spark, index, terms).collect()}
    assert got == _search(children_with_parents(parents, children).collect(), terms)
    assert {(g[0], g[1]) for g in got} >= {("angström", 1), ("umit", 1), ("😀", 3), ("", 3)}
    # The index serves any number of look-ups.
    assert roster_lookup(spark, index, ["nobody here"]).count() == 0 == roster_lookup(spark, index, []).count()


def test_a_lookup_reads_only_the_folders_of_its_grams_and_names(spark, sf001):
    t = Tables(spark, sf001)
    index = build_roster_index(t.parents, t.children, run_folder(spark, "roster-index"))
    names = matching_names(spark, index, ["kwadie"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in names and "PushedFilters: [In(gram" in names
    children = roster_lookup(spark, index, ["kwadie"])._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in children
