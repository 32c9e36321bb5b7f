"""Hand-made sessions that pin down every rule of the session report."""

from __future__ import annotations

import pytest

from clickscope.operators import cohort, normalize, sessions
from clickscope.params import TaskParams
from clickscope.sources.tables import scan_actions

from tests.helpers import raw_actions, users

ROWS = [
    dict(session_id="s1", user_id=1, action_time="2019-09-01 9:59:58", search_keyword="hotpot set"),
    dict(session_id="s1", user_id=1, action_time="2019-09-01 10:00:00", search_keyword="hotpot"),
    dict(session_id="s1", user_id=1, action_time="2019-09-01 10:00:01", click_category_id=53),
    dict(session_id="s2", user_id=2, action_time="2019-09-02 08:00:00", click_category_id=7),
    dict(session_id="s2", user_id=2, action_time="2019-09-02 08:00:10", click_category_id=7),
    dict(session_id="s2", user_id=2, action_time="2019-09-02 08:00:20", search_keyword=""),
    dict(session_id="s2", user_id=2, action_time="2019-09-02 08:00:30", search_keyword="cake"),
    dict(session_id="s3", user_id=1, action_time="2019-09-30 23:59:59", click_category_id=0),
    dict(session_id="s3", user_id=1, action_time="2019-10-01 00:00:05", click_category_id=9),
    dict(session_id="s4", user_id=3, action_time="2019-09-03 12:00:00", search_keyword="cake"),
    dict(session_id="s5", user_id=9, action_time="2019-09-04 12:00:00", click_category_id=7),
]
USERS = [(1, 20, "p1", "city1", "male"), (2, 50, "p2", "city2", "female"), (3, 51, "p1", "city1", "female")]


@pytest.fixture(scope="module")
def enriched(spark):
    raw = scan_actions(raw_actions(spark, ROWS), "2019-09-01", "2019-09-30")
    summary = sessions.session_summary(normalize.normalize_actions(raw))
    return summary, sessions.sessions_with_users(summary, users(spark, USERS))


def test_summaries(enriched):
    summary, _ = enriched
    got = {r.session_id: (r.visit_length, r.step_length, r.search_keywords, r.click_category_ids) for r in summary.collect()}
    assert got == {
        "s1": (3, 3, ["hotpot", "hotpot set"], [53]),
        "s2": (30, 4, ["cake"], [7]),
        "s3": (0, 1, [], [0]),
        "s4": (0, 1, ["cake"], []),
        "s5": (0, 1, [], [7]),
    }


COHORTS = [
    (dict(), {"s1", "s2", "s3", "s4"}),
    (dict(start_age=20), {"s1", "s2", "s3", "s4"}),
    (dict(start_age=20, end_age=50), {"s1", "s2", "s3"}),
    (dict(professionals="p1"), {"s1", "s3", "s4"}),
    (dict(cities="city2,city9"), {"s2"}),
    (dict(sex="female"), {"s2", "s4"}),
    (dict(keywords="hotpot"), {"s1"}),
    (dict(category_ids="7,53"), {"s1", "s2"}),
    (dict(start_age=20, end_age=50, sex="female", keywords="cake"), {"s2"}),
    (dict(start_age=100, end_age=120), set()),
    (dict(sex="Female"), set()),
    (dict(cities=" city1"), set()),
]


@pytest.mark.parametrize("extra,expected", COHORTS)
def test_cohorts(enriched, extra, expected):
    _, rich = enriched
    params = TaskParams(start_date="2019-09-01", end_date="2019-09-30", **extra)
    assert {r.session_id for r in cohort.session_cohort(rich, params).collect()} == expected


def test_unparsable_times_are_quarantined(spark):
    # Made-up rows with broken times and dates.
    bad = [
        dict(session_id="q1", action_time="2019-09-03T12:00:00Z"),
        dict(session_id="q2", action_time=None, date="2019-09-03"),
        dict(session_id="q3", action_time="2019-02-30 1:00:00"),
        dict(session_id="q4", action_time="2019-09-03 24:00:00"),
        dict(session_id="q5", action_time="2019-09-03 12:00:00", date="2019-9-3"),
        dict(session_id="q6", action_time="2019-09-03 5:07:09"),
        dict(session_id="q7", action_time="2019-09-03 12:00"),
        dict(session_id="q8", action_time="", date="2019-09-03"),
    ]
    raw = raw_actions(spark, bad)
    typed = normalize.normalize_actions(raw)
    rejected = {r.session_id: r.reason for r in normalize.quarantine_actions(raw).collect()}
    assert [r.session_id for r in typed.collect()] == ["q6"]
    assert typed.first().action_ts.hour == 5
    assert rejected == {"q1": "bad_time", "q2": "null_time", "q3": "bad_time", "q4": "bad_time",
                        "q5": "bad_date", "q7": "bad_time", "q8": "bad_time"}
    assert typed.count() + len(rejected) == raw.count()


def test_id_lists_and_absent_markers(spark):
    raw = raw_actions(spark, [
        dict(session_id="a", action_time="2019-09-03 12:00:00", order_category_ids="3, 5,,3,", pay_category_ids="",
             user_id=-1, click_category_id=None, search_keyword="  Café "),
    ])
    row = normalize.normalize_actions(raw).first()
    assert row.order_category_ids == [3, 5, 3]
    assert row.pay_category_ids == [] and row.pay_product_ids == []
    assert row.user_id is None and row.click_category_id is None
    assert row.search_keyword == "  Café "


def test_missing_dates_fail_before_reading():
    with pytest.raises(ValueError):
        TaskParams.from_mapping({"endDate": "2019-09-30"})
    with pytest.raises(ValueError):
        TaskParams(start_date="2019-09-31", end_date="2019-10-01")
    with pytest.raises(ValueError):
        scan_actions(None, "2019-09-01", "not a date")


def test_null_session_id_is_one_session(spark):
    raw = raw_actions(spark, [
        dict(session_id=None, user_id=5, action_time="2019-09-03 12:00:00"),
        dict(session_id=None, user_id=4, action_time="2019-09-04 12:00:00"),
    ])
    rows = sessions.session_summary(normalize.normalize_actions(raw)).collect()
    assert len(rows) == 1 and rows[0].session_id is None and rows[0].user_id == 4 and rows[0].step_length == 2


def test_duplicate_profiles_multiply_sessions(spark):
    raw = raw_actions(spark, [dict(session_id="d", user_id=1, action_time="2019-09-03 12:00:00")])
    summary = sessions.session_summary(normalize.normalize_actions(raw))
    dup = users(spark, [(1, 30, "p", "c", "male"), (1, 30, "p", "c", "male"), (1, 31, "p", "d", "male")])
    assert sessions.sessions_with_users(summary, dup).count() == 3
