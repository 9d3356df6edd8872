import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.plans import loads
from rollcall.sources.tables import Tables
from tests.compare import assert_matches_sql


CASES = [
    ("migrate_history", jobs.migrate_history, loads.MIGRATE_HISTORY_SQL),
    ("weekly_load", jobs.weekly_load, loads.WEEKLY_LOAD_SQL),
    ("load_registry_snapshot", jobs.load_registry_snapshot, loads.LOAD_REGISTRY_SNAPSHOT_SQL),
    ("export_tables_csv", jobs.export_tables_csv, loads.EXPORT_TABLES_CSV_SQL),
    ("persist_attendance_partitioned", jobs.persist_attendance_partitioned, loads.PERSIST_ATTENDANCE_PARTITIONED_SQL),
    ("apply_admin_changes", jobs.apply_admin_changes, loads.APPLY_ADMIN_CHANGES_SQL),
    ("refresh_dashboard", jobs.refresh_dashboard, loads.REFRESH_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_write_jobs_match_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, folder), folder, sql)


def test_weekly_load_rerun_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    registry = loads.seed_registry(
        {"parents": t.parents, "children": t.children, "attendance": t.attendance},
        os.path.join(tempfile.mkdtemp(prefix="registry-"), "r"),
    )
    first = {r.table_name: r for r in loads.weekly_load(spark, t.form_responses, registry, tempfile.mkdtemp() + "/s").collect()}
    assert sum(r.rows_added for r in first.values()) > 0
    second = {r.table_name: r for r in loads.weekly_load(spark, t.form_responses, registry, tempfile.mkdtemp() + "/s").collect()}
    for name, row in second.items():
        assert row.rows_added == 0
        assert row.rows_before == first[name].rows_after


def test_partitioned_attendance_prunes_dates(spark, sf001):
    back = jobs.persist_attendance_partitioned(spark, sf001)
    one_day = back.where(F.col("attendance_date") == F.lit("2025-03-02").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(attendance_date" in plan
    assert back.schema == Tables(spark, sf001).attendance.schema


def test_empty_registry_then_two_loads(spark, sf001):
    t = Tables(spark, sf001)
    registry = loads.create_registry(spark, os.path.join(tempfile.mkdtemp(prefix="registry-"), "r"))
    stored = loads.read_registry(spark, registry)
    assert [stored[n].count() for n in ("parents", "children", "attendance")] == [0, 0, 0]
    first = {r.table_name: r for r in loads.weekly_load(spark, t.form_responses, registry, tempfile.mkdtemp() + "/s").collect()}
    assert first["parents"].rows_before == 0 and first["parents"].rows_added > 0
    again = {r.table_name: r.rows_added for r in loads.weekly_load(spark, t.form_responses, registry, tempfile.mkdtemp() + "/s").collect()}
    assert again == {"parents": 0, "children": 0, "attendance": 0}
    ids = [r.attendance_id for r in loads.read_registry(spark, registry)["attendance"].collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_csv_fingerprint_catches_a_changed_row(spark, sf001):
    t = Tables(spark, sf001)
    a = loads.table_fingerprint(t.children.select("child_id", "full_name")).first()
    changed = t.children.select("child_id", F.when(F.col("child_id") == 1, F.lit("x")).otherwise(F.col("full_name")).alias("full_name"))
    b = loads.table_fingerprint(changed).first()
    assert a["rows"] == b["rows"] and a["hash_sum"] != b["hash_sum"]
