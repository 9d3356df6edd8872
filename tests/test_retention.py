import pytest

from rollcall import jobs
from rollcall.plans.history import ATTENDANCE_RETENTION_SQL
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retention_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(jobs.attendance_retention(spark, folder), folder, ATTENDANCE_RETENTION_SQL)
