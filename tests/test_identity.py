import pytest

from rollcall.functions.text import clean
from rollcall.operators import identity as idn
from rollcall.sources.tables import Tables
from tests.compare import assert_matches_sql

CASES = [
    ("parent_phone_conflicts", lambda t: idn.parent_phone_conflicts(t.parents), idn.PARENT_PHONE_CONFLICTS_SQL),
    ("duplicate_child_records", lambda t: idn.duplicate_child_records(t.children), idn.DUPLICATE_CHILD_RECORDS_SQL),
    ("match_sheet_parents_by_contact", lambda t: idn.match_sheet_parents_by_contact(t.service_sheets, t.parents), idn.MATCH_SHEET_PARENTS_BY_CONTACT_SQL),
    ("parent_identity_clusters", lambda t: idn.parent_identity_clusters(t.parents), idn.PARENT_IDENTITY_CLUSTERS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_identity_matches_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(Tables(spark, folder)), folder, sql)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_near_duplicates(rows):
    out = set()
    for i, (pa, ida, na) in enumerate(rows):
        for pb, idb, nb in rows[i + 1:]:
            if pa != pb or na is None or nb is None or ida == idb:
                continue
            d = _levenshtein(na, nb)
            if d <= 2:
                out.add((pa, min(ida, idb), max(ida, idb), d))
    return out


def _keyed_children(children):
    from rollcall.functions.text import name_key

    return [
        (r.parent_id, r.child_id, r.k)
        for r in children.select("parent_id", "child_id", name_key(clean("full_name")).alias("k")).collect()
    ]


def test_near_duplicates_equal_brute_force_on_built_rows(spark):
    # Made-up names for the test, including accents, blanks and long names.
    rows = [
        (1, 1, "Ada"), (1, 2, " ADA "), (1, 3, "Adah"), (1, 4, "Bola"), (1, 5, "Bolaji"),
        (1, 6, "Ọla"), (1, 7, "Ola"), (1, 8, None), (1, 9, "\t"), (2, 10, "Ada"),
        (2, 11, "Ade"), (2, 12, "x" * 220), (2, 13, "x" * 219 + "y"), (3, 14, "ab"), (3, 15, "cd"),
    ]
    children = spark.createDataFrame(rows, "parent_id long, child_id long, full_name string")
    got = {tuple(r) for r in idn.near_duplicate_children(children).collect()}
    assert got == _brute_near_duplicates(_keyed_children(children))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicates_equal_brute_force_on_tables(spark, request, which):
    children = Tables(spark, request.getfixturevalue(which)).children
    got = {tuple(r) for r in idn.near_duplicate_children(children).collect()}
    assert got == _brute_near_duplicates(_keyed_children(children))


def test_probes_of_names_are_not_collected_in_the_driver(spark, sf001):
    """A small file of children holds many times as many probes, so its size says little."""
    found = idn.near_duplicate_children(Tables(spark, sf001).children)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def _sequential_find_or_create(calls, stored):
    """One call at a time: match stored or earlier created parents by phone or email."""
    parents = [(pid, ph or None, em or None) for pid, ph, em in stored]
    next_id = max([p[0] for p in parents], default=0)
    out = {}
    for key, phone, email in calls:
        hits = [pid for pid, ph, em in parents if (phone is not None and ph == phone) or (email is not None and em == email)]
        if hits:
            out[key] = (min(hits), False)
        else:
            next_id += 1
            parents.append((next_id, phone, email))
            out[key] = (next_id, True)
    return out


def _check_multikey(spark, sheets, parents):
    got = {
        (r.workbook, r.sheet_idx, r.row_idx): (r.parent_id, r.created)
        for r in idn.find_or_create_parents_multikey(sheets, parents).collect()
    }
    calls = [
        ((r.workbook, r.sheet_idx, r.row_idx), r.p, r.e)
        for r in sheets.select("workbook", "sheet_idx", "row_idx", clean("phone_number").alias("p"), clean("email").alias("e"))
        .orderBy("workbook", "sheet_idx", "row_idx")
        .collect()
    ]
    stored = [(r.parent_id, r.phone_number, r.email) for r in parents.collect()]
    assert got == _sequential_find_or_create(calls, stored)


def test_multikey_chain_on_built_rows(spark):
    # Made-up contacts for the test: (p1, e1), (p1, e2), (p2, e2) create parents 1 and 2.
    sheets = spark.createDataFrame(
        [("w", 0, 1, "p1", "e1"), ("w", 0, 2, "p1", "e2"), ("w", 0, 3, "p2", "e2"), ("w", 0, 4, None, None),
         ("w", 0, 5, " ", "e3"), ("w", 1, 0, "p9", None), ("w", 1, 1, "p3", "e3")],
        "workbook string, sheet_idx int, row_idx long, phone_number string, email string",
    )
    parents = spark.createDataFrame([(7, "p9", ""), (3, "", "")], "parent_id long, phone_number string, email string")
    _check_multikey(spark, sheets, parents)
    empty = parents.limit(0)
    _check_multikey(spark, sheets, empty)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_multikey_equals_sequential_on_tables(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    _check_multikey(spark, t.service_sheets, t.parents)


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

# Made-up short names over a tiny alphabet so that near matches are frequent.
_names = st.text(alphabet="abé Ọ", min_size=0, max_size=7)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 2), _names), min_size=2, max_size=14))
def test_near_duplicate_blocking_is_exact_on_random_names(spark, pairs):
    rows = [(p, i + 1, n) for i, (p, n) in enumerate(pairs)]
    children = spark.createDataFrame(rows, "parent_id long, child_id long, full_name string")
    got = {tuple(r) for r in idn.near_duplicate_children(children).collect()}
    assert got == _brute_near_duplicates(_keyed_children(children))


_contact = st.sampled_from(["p1", "p2", "p3", "p4", None])
_mail = st.sampled_from(["e1", "e2", "e3", None])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(_contact, _mail), min_size=1, max_size=12),
    st.lists(st.tuples(st.integers(1, 9), _contact, _mail), max_size=3, unique_by=lambda x: x[0]),
)
def test_multikey_rounds_equal_sequential_calls_on_random_input(spark, calls, stored):
    # Made-up contacts for the test, drawn from small pools so chains of shared identifiers form.
    sheets = spark.createDataFrame(
        [("w", 0, i, p, e) for i, (p, e) in enumerate(calls)],
        "workbook string, sheet_idx int, row_idx long, phone_number string, email string",
    )
    parents = spark.createDataFrame(stored, "parent_id long, phone_number string, email string")
    _check_multikey(spark, sheets, parents)
