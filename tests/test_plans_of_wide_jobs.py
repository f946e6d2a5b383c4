"""Plans of jobs whose tables grow with the survey.  All answers are made up."""

from tabulon.plans import analytics
from tests.rows import landed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_resubmissions_keep_no_lists_of_distinct_values(spark):
    rows = [dict(respondent=r, salary=s, src_file=f, survey_too_long="No") for r, s, f in [
        ("1", "5", "a"), ("1", "5", "b"), ("2", None, "a"), ("2", "7", "a"), ("3", None, "a"), ("3", None, "b"), ("4", "1", "a"),
        ("5", "1", "a"), ("5", "2", "b")]]
    got = analytics.respondents_with_resubmissions(landed(spark, rows))
    assert "Expand" not in _plan(got)
    assert {(r.respondent_id, r.lines, r.files, r.salary_changed) for r in got.collect()} == {
        (1, 2, 2, False), (2, 2, 1, True), (3, 2, 2, False), (5, 2, 2, True)}
