"""Physical plan properties: no Python evaluation, no nested-loop or
cartesian joins, filters and column pruning reaching the scan."""

import pytest

from rollcall import jobs

# Jobs that only read (writers are covered by their read-only parts).
READ_ONLY = [
    "migrate_parents", "sheet_child_slots", "dedupe_parents_by_phone", "stage_form_responses",
    "form_child_slots", "repeat_submissions", "late_submissions", "match_parent_by_phone", "match_child",
    "upsert_attendance", "load_statistics", "apply_field_updates", "cascade_delete", "derive_child_fields",
    "stale_age_groups", "check_not_null", "check_domains", "check_unique", "check_lengths",
    "check_foreign_keys", "validate_tables", "orphan_keys", "children_with_parents", "attendance_detail",
    "age_group_stats", "weekly_attendance", "attendance_rate", "age_group_distribution",
    "service_comparison", "relationship_preview", "special_needs_roster", "weekly_trend",
    "service_attendance_by_date", "parents_without_children", "child_attendance_history",
    "family_attendance_summary", "first_time_attendees_by_week", "lapsed_children", "attendance_streaks",
    "weekly_service_age_matrix", "parent_phone_conflicts", "duplicate_child_records",
    "near_duplicate_children", "match_sheet_parents_by_contact", "approx_weekly_distinct_children",
    "approx_age_quantiles_by_service", "approx_top_phones", "predict_next_attendance",
    "forecast_weekly_attendance",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_pairwise_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_filters_reach_the_scan(spark, sf001):
    plan = _formatted(jobs.weekly_attendance(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed
    assert "EqualTo(was_present,true)" in pushed[0]
    assert "GreaterThanOrEqual(attendance_date," in pushed[0] and "LessThanOrEqual(attendance_date," in pushed[0]


def test_views_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.attendance_detail(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "notes" not in line and "address" not in line and "allergies" not in line


def test_streak_window_is_partitioned_by_child(spark, sf001):
    plan = _plan(jobs.attendance_streaks(spark, sf001))
    assert "Window [row_number()" in plan
    assert "SinglePartition" not in plan
