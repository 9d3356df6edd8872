import pytest

from rollcall.plans import forms as f
from rollcall.sources.tables import read_table
from tests.compare import assert_matches_sql

CASES = [
    ("stage_form_responses", f.stage_form_responses, f.STAGE_FORM_RESPONSES_SQL),
    ("quarantine_submissions", f.quarantine_submissions, f.QUARANTINE_SUBMISSIONS_SQL),
    ("form_child_slots", f.form_child_slots, f.FORM_CHILD_SLOTS_SQL),
    ("repeat_submissions", f.repeat_submissions, f.REPEAT_SUBMISSIONS_SQL),
    ("late_submissions", f.late_submissions, f.LATE_SUBMISSIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forms_match_sql(spark, request, which, name, fn, sql):
    folder = request.getfixturevalue(which)
    forms = read_table(spark, folder, "form_responses")
    assert_matches_sql(fn(forms), folder, sql)
