import pytest

from rollcall import jobs
from rollcall.plans.reports import ATTENDANCE_DETAIL_SQL
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_buckets_give_the_attendance_detail(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(jobs.attendance_from_buckets(spark, folder), folder, ATTENDANCE_DETAIL_SQL)


def test_stored_buckets_join_without_a_shuffle(spark, sf001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    # As with tables too large to broadcast.
    spark.conf.set(key, "-1")
    try:
        plan = jobs.attendance_from_buckets(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
