"""Respondents with a single line cost no shuffle of their answers.  All answers are made up."""

import pytest

from tabulon.plans import history, landing
from tests.rows import landed


@pytest.fixture()
def survey(spark):
    """300 respondents, two of whom answered twice."""
    return landed(spark, [dict(respondent=str(i % 300), survey_too_long="No") for i in range(302)])


def _others(monkeypatch, module):
    moved, split = [], module.split_by_keys
    monkeypatch.setattr(module, "split_by_keys", lambda *a: moved.append(split(*a)) or moved[-1])
    return moved


def test_current_table(survey, monkeypatch):
    moved = _others(monkeypatch, landing)
    got = landing.merge_responses(survey).collect()
    assert {r.respondent_id: r.resubmissions for r in got} == {i: int(i < 2) for i in range(300)} and len(got) == 300
    assert moved[0][1].count() == 4


def test_history(survey, monkeypatch):
    moved = _others(monkeypatch, history)
    got = history.respondent_history(landing.load_responses(survey)).collect()
    assert sorted((r.respondent_id, r.version) for r in got) == sorted([(i, 1) for i in range(300)] + [(0, 2), (1, 2)])
    assert moved[0][1].count() == 4
