import pytest

from rollcall.plans import history as h
from rollcall.plans import reports as r
from rollcall.sources.tables import Tables
from tests.compare import assert_matches_sql

CASES = [
    ("children_with_parents", lambda t: r.children_with_parents(t.parents, t.children), r.CHILDREN_WITH_PARENTS_SQL),
    ("attendance_detail", lambda t: r.attendance_detail(t.parents, t.children, t.attendance), r.ATTENDANCE_DETAIL_SQL),
    ("age_group_stats", lambda t: r.age_group_stats(t.children), r.AGE_GROUP_STATS_SQL),
    ("total_children", lambda t: r.total_children(t.children), r.TOTAL_CHILDREN_SQL),
    ("total_parents", lambda t: r.total_parents(t.parents), r.TOTAL_PARENTS_SQL),
    ("weekly_attendance", lambda t: r.weekly_attendance(t.attendance), r.WEEKLY_ATTENDANCE_SQL),
    ("attendance_rate", lambda t: r.attendance_rate(t.children, t.attendance), r.ATTENDANCE_RATE_SQL),
    ("refresh_dashboard", lambda t: r.refresh_dashboard(t.parents, t.children, t.attendance), r.REFRESH_DASHBOARD_SQL),
    ("age_group_distribution", lambda t: r.age_group_distribution(t.children), r.AGE_GROUP_DISTRIBUTION_SQL),
    ("service_comparison", lambda t: r.service_comparison(t.attendance), r.SERVICE_COMPARISON_SQL),
    ("relationship_preview", lambda t: r.relationship_preview(t.children), r.RELATIONSHIP_PREVIEW_SQL),
    ("roster_search", lambda t: r.roster_search(t.parents, t.children), r.ROSTER_SEARCH_SQL),
    ("special_needs_roster", lambda t: r.special_needs_roster(t.parents, t.children), r.SPECIAL_NEEDS_ROSTER_SQL),
    ("weekly_trend", lambda t: r.weekly_trend(t.attendance), r.WEEKLY_TREND_SQL),
    ("service_attendance_by_date", lambda t: r.service_attendance_by_date(t.attendance), r.SERVICE_ATTENDANCE_BY_DATE_SQL),
    ("parents_without_children", lambda t: r.parents_without_children(t.parents, t.children), r.PARENTS_WITHOUT_CHILDREN_SQL),
    ("child_attendance_history", lambda t: h.child_attendance_history(t.attendance), h.CHILD_ATTENDANCE_HISTORY_SQL),
    ("family_attendance_summary", lambda t: h.family_attendance_summary(t.children, t.attendance), h.FAMILY_ATTENDANCE_SUMMARY_SQL),
    ("first_time_attendees_by_week", lambda t: h.first_time_attendees_by_week(t.attendance), h.FIRST_TIME_ATTENDEES_BY_WEEK_SQL),
    ("lapsed_children", lambda t: h.lapsed_children(t.attendance), h.LAPSED_CHILDREN_SQL),
    ("attendance_streaks", lambda t: h.attendance_streaks(t.attendance), h.ATTENDANCE_STREAKS_SQL),
    ("weekly_service_age_matrix", lambda t: h.weekly_service_age_matrix(t.children, t.attendance), h.WEEKLY_SERVICE_AGE_MATRIX_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(fn(Tables(spark, folder)), folder, sql)


SPLIT = {
    "children_with_parents": lambda t: r.children_with_parents(t.parents, t.children),
    "attendance_detail": lambda t: r.attendance_detail(t.parents, t.children, t.attendance),
    "special_needs_roster": lambda t: r.special_needs_roster(t.parents, t.children),
}


@pytest.mark.parametrize("name", sorted(SPLIT))
def test_views_with_split_hot_parents(spark, odd, name):
    # A low threshold sends the desk parent and other large families through the split join.
    sql = dict((c[0], c[2]) for c in CASES)[name]
    assert_matches_sql(SPLIT[name](Tables(spark, odd)), odd, sql)
