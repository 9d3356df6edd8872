import pytest

from rollcall.operators.merging import MERGE_DUPLICATE_RECORDS_SQL, DuplicateMerge
from rollcall.sources.tables import Tables
from tests.compare import assert_matches_sql


def _tables(spark, folder):
    t = Tables(spark, folder)
    return {"parents": t.parents, "children": t.children, "attendance": t.attendance}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merged_records_match_sql_and_merge_once(spark, request, which):
    folder = request.getfixturevalue(which)
    merge = DuplicateMerge(_tables(spark, folder))
    assert_matches_sql(merge.merged, folder, MERGE_DUPLICATE_RECORDS_SQL)
    assert DuplicateMerge(merge.new_tables).merged.count() == 0


def test_children_and_attendance_follow(spark):
    # Made-up records: one family registered twice, one without a phone.
    tables = {
        "parents": spark.createDataFrame([(1, " 080 "), (2, "080"), (3, " "), (4, None)], "parent_id long, phone_number string"),
        "children": spark.createDataFrame(
            [(1, 2, "Zoé", 5), (2, 1, " ZOÉ", 5), (3, 2, "Bo", None), (4, 1, "Bo", None), (5, 9, "Cy", 1)],
            "child_id long, parent_id long, full_name string, age int",
        ),
        "attendance": spark.createDataFrame(
            [(1, 1, "S", "d", False), (2, 2, "S", "d", True), (3, 2, "T", "d", None), (4, 5, "S", "d", False)],
            "attendance_id long, child_id long, service_name string, attendance_date string, was_present boolean",
        ),
    }
    merge = DuplicateMerge(tables)
    assert {tuple(r) for r in merge.merged.collect()} == {("parents", 2, 1), ("children", 2, 1), ("attendance", 2, 1)}
    new = {t: sorted(tuple(r) for r in df.collect()) for t, df in merge.new_tables.items()}
    assert [p[0] for p in new["parents"]] == [1, 3, 4]
    assert [c[:2] for c in new["children"]] == [(1, 1), (3, 1), (4, 1), (5, 9)]
    assert new["attendance"] == [(1, 1, "S", "d", True), (3, 1, "T", "d", None), (4, 5, "S", "d", False)]
