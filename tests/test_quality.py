import pytest

from rollcall.operators import quality as qc
from rollcall.sources.tables import Tables
from tests.compare import assert_matches_sql


def registry(spark, folder):
    t = Tables(spark, folder)
    return {"parents": t.parents, "children": t.children, "attendance": t.attendance}


CASES = [
    ("check_not_null", lambda r: qc.check_not_null(r), qc.CHECK_NOT_NULL_SQL),
    ("check_domains", lambda r: qc.check_domains(r), qc.CHECK_DOMAINS_SQL),
    ("check_lengths", lambda r: qc.check_lengths(r), qc.CHECK_LENGTHS_SQL),
    ("check_contact", lambda r: qc.check_contact(r["parents"]), qc.CHECK_CONTACT_SQL),
    ("audit_missing_contact", lambda r: qc.audit_missing_contact(r["parents"]), qc.AUDIT_MISSING_CONTACT_SQL),
    ("check_age_present", lambda r: qc.check_age_present(r["children"]), qc.CHECK_AGE_PRESENT_SQL),
    ("check_time_order", lambda r: qc.check_time_order(r["attendance"]), qc.CHECK_TIME_ORDER_SQL),
    ("check_unique", lambda r: qc.check_unique(r), qc.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", lambda r: qc.check_foreign_keys(r), qc.CHECK_FOREIGN_KEYS_SQL),
    ("orphan_keys", lambda r: qc.orphan_keys(r), qc.ORPHAN_KEYS_SQL),
    ("validate_tables", lambda r: qc.validate_tables(r), qc.VALIDATE_TABLES_SQL),
    ("load_counts", lambda r: qc.load_counts(r), qc.LOAD_REGISTRY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(registry(spark, folder)), folder, sql)


def test_valid_plus_rejected_is_input(spark, odd):
    r = registry(spark, odd)
    for t, (valid, rejected) in qc.split_valid(r).items():
        assert valid.count() + rejected.count() == r[t].count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_health_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    r = registry(spark, folder)
    assert_matches_sql(qc.rule_violation_summary(r), folder, qc.RULE_VIOLATION_SUMMARY_SQL)
    assert_matches_sql(qc.off_sunday_attendance(r["attendance"]), folder, qc.OFF_SUNDAY_ATTENDANCE_SQL)
