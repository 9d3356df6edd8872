"""Keys and references against a test of every column set, on small random tables."""

import random
from itertools import combinations

from rollcall import jobs
from rollcall.plans.table_keys import discover_table_keys


def every_key(names, rows):
    """Sets of columns without nulls and without equal rows, of which no part is one."""
    keys = []
    for size in range(1, len(names) + 1):
        for places in combinations(range(len(names)), size):
            values = [tuple(row[i] for i in places) for row in rows]
            smaller = any(set(key) <= set(places) for key in keys)
            if rows and not smaller and len(set(values)) == len(values) and not any(None in v for v in values):
                keys.append(places)
    return [tuple(names[i] for i in key) for key in keys]


def profile(tables):
    """The whole profile of ``{table: (names, rows)}``; all columns have one type."""
    keys = {t: every_key(*table) for t, table in tables.items()}
    found = {("key", t, ",".join(sorted(key)), "", None) for t, listed in keys.items() for key in listed}

    def values(t, column):
        names, rows = tables[t]
        return {row[names.index(column)] for row in rows} - {None}

    for t, (names, _) in tables.items():
        for column in names:
            for other, listed in keys.items():
                for key in listed:
                    if other != t and len(key) == 1 and (mine := values(t, column)):
                        share = len(mine & values(other, key[0])) / len(mine)
                        if share >= 0.9:
                            found.add(("reference", t, column, f"{other}.{key[0]}", round(share, 9)))
    return found


def test_random_tables_give_the_keys_of_a_full_search(spark):
    rnd = random.Random(4)
    for trial in range(4):
        tables = {
            "people": (["z", "a.b", "m", "k"], [(i, rnd.randrange(4), rnd.randrange(5), rnd.randrange(3)) for i in range(9)]),
            "visits": (["b", "a", "c", "d"], [(rnd.randrange(9), rnd.randrange(6), rnd.randrange(6), rnd.choice([1, 2, None]))
                                              for _ in range(5 + trial)]),
            "repeats": (["x", "y"], [(1, 2), (1, 2), (3, None)]),
            "empty": (["x"], []),
        }
        frames = {
            t: spark.createDataFrame(rows, ", ".join(f"`{n}` long" for n in names)) for t, (names, rows) in tables.items()
        }
        rows = discover_table_keys(spark, frames).collect()
        got = {(*r[:4], r.found_share if r.found_share is None else round(r.found_share, 9)) for r in rows}
        assert got == profile(tables) and len(rows) == len(got)


def test_the_registry_has_its_ids_as_keys_and_references(spark, sf001):
    found = {r[:4] for r in jobs.discover_table_keys(spark, sf001).collect()}
    assert {("key", t, c, "") for t, c in (("parents", "parent_id"), ("children", "child_id"), ("attendance", "attendance_id"))} <= found
    assert {("reference", "children", "parent_id", "parents.parent_id"),
            ("reference", "attendance", "child_id", "children.child_id")} <= found
