"""Clusters after several batches, against those found from scratch."""

import random

import pytest

from rollcall import jobs
from rollcall.operators.growing_clusters import add_batch, read_clusters
from rollcall.sources.tables import Tables


def _clean(text):
    return (text or "").strip() or None


def _identifiers(row):
    phones = {f"phone:{p}" for p in (_clean(row.phone_number), _clean(row.secondary_phone_number)) if p}
    return phones | ({f"email:{_clean(row.email).lower()}"} if _clean(row.email) else set())


def _groups(items):
    """``{item: frozenset of its group}`` from ``{item: identifiers}``, by uniting sets one by one."""
    of, members = {}, {}
    for item, identifiers in items.items():
        joined = {of[i] for i in identifiers if i in of}
        group = ("group", item)
        members[group] = {item}.union(*[members.pop(g) for g in joined])
        for i, g in list(of.items()) if joined else ():
            if g in joined:
                of[i] = group
        of |= dict.fromkeys(identifiers, group)
    return {item: frozenset(m) for m in members.values() for item in m}


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_every_row_is_tied_to_the_family_found_from_scratch(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    rows = {(r.workbook, r.sheet_idx, r.row_idx): _identifiers(r) for r in t.service_sheets.collect()}
    groups = _groups({p.parent_id: _identifiers(p) for p in t.parents.collect()} | rows)
    want = set()
    for row in rows:
        parents = [i for i in groups[row] if not isinstance(i, tuple)]
        others = [i for i in groups[row] if isinstance(i, tuple)]
        want.add((*row, min(parents, default=None), len(parents), len(others), "|".join(map(str, min(others)))))
    got = jobs.extend_parent_clusters(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_batches_in_any_order_end_alike_and_rewrite_only_what_they_touch(spark, tmp_path):
    rnd = random.Random(4)
    people = [[(i, f"phone:{rnd.randrange(60)}"), (i, f"email:{rnd.randrange(90)}")][: 1 + i % 3] for i in range(60)]
    ends = []
    for run in range(2):
        rnd.shuffle(people)
        for at in range(0, 60, 25):
            items = [i for p in people[at : at + 25] for i in p]
            add_batch(spark.createDataFrame(items, "item long, identifier string"), f"{tmp_path}/{run}")
        ends.append(sorted(tuple(r) for r in read_clusters(spark, f"{tmp_path}/{run}").collect()))
    assert ends[0] == ends[1]
    # Two new identifiers, one of them linked to a cluster that stays as it is.
    known = ends[0][0][1]
    written = add_batch(spark.createDataFrame([(900, "phone:new"), (901, known), (901, "phone:other")], "item long, identifier string"), f"{tmp_path}/0")
    assert sorted(tuple(r) for r in written.collect()) == [("phone:new", "phone:new"), ("phone:other", known)]
    assert add_batch(spark.createDataFrame(items, "item long, identifier string"), f"{tmp_path}/0").count() == 0
