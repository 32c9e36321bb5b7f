"""Laws tying the session reports together, checked on the real small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickscope.params import default_params
from clickscope.plans import common, session_report


@pytest.fixture(scope="module")
def cohort(spark, small_dir):
    return common.cohort(spark, small_dir, default_params()).cache()


def test_adding_a_predicate_never_grows_the_cohort(spark, small_dir):
    base = common.cohort(spark, small_dir, default_params()).count()
    for extra in (dict(sex="female"), dict(keywords="air fryer"), dict(category_ids="7"), dict(cities="Norhaven")):
        assert common.cohort(spark, small_dir, default_params(**extra)).count() <= base


def test_by_city_adds_up(spark, small_dir, cohort):
    rows = session_report.session_report_by_city(spark, small_dir).collect()
    assert sum(r.session_count for r in rows) == cohort.count()


def test_by_day_equals_single_day_runs(spark, small_dir):
    params = default_params(start_date="2019-09-01", end_date="2019-09-05")
    daily = {r.date.isoformat(): r.asDict() for r in session_report.session_aggr_stat_by_day(spark, small_dir, params).collect()}
    assert sorted(daily) == ["2019-09-0%d" % d for d in range(1, 6)]
    for day, row in daily.items():
        single = session_report.session_aggr_stat_frame(spark, small_dir, params.with_dates(day, day)).first().asDict()
        assert {k: v for k, v in row.items() if k != "date"} == single


def test_tasks_equal_single_runs(spark, small_dir, scratch):
    tasks = session_report.default_tasks()
    rows = {r.taskid: r.asDict() for r in session_report.session_reports_for_tasks(spark, small_dir, tasks, out_dir=f"{scratch}/tasks").collect()}
    assert set(rows) == {t.taskid for t in tasks}
    for t in tasks:
        assert rows[t.taskid] == session_report.session_aggr_stat_frame(spark, small_dir, t).first().asDict()
    # Removing tasks leaves the others unchanged.
    fewer = session_report.session_reports_for_tasks(spark, small_dir, tasks[:2], out_dir=f"{scratch}/tasks2").collect()
    assert {r.taskid: r.asDict() for r in fewer} == {t.taskid: rows[t.taskid] for t in tasks[:2]}


def test_empty_task_gets_a_zero_row(spark, small_dir, scratch):
    t = default_params(taskid="nobody", start_age=100, end_age=101)
    rows = session_report.session_reports_for_tasks(spark, small_dir, [t], out_dir=f"{scratch}/tasks3").collect()
    assert len(rows) == 1 and rows[0].session_count == 0


@pytest.mark.parametrize("pct", [10, 33, 100])
def test_random_extract_takes_the_ceiling_per_hour(spark, small_dir, scratch, pct):
    from clickscope.functions.times import time_key

    sample = session_report.session_random_extract(spark, small_dir, pct=pct, seed=5, out_dir=f"{scratch}/sample{pct}")
    rows = sample.collect()
    cohort = common.cohort(spark, small_dir, default_params()).dropDuplicates(["session_id"])
    per_hour = {r.h: r.n for r in cohort.groupBy(time_key(F.col("start_time"), "hour").alias("h")).agg(F.count("*").alias("n")).collect()}
    got: dict[str, int] = {}
    ids = {r.session_id for r in cohort.select("session_id").collect()}
    for r in rows:
        hour = r.startTime[:10] + "_" + r.startTime[11:13]
        got[hour] = got.get(hour, 0) + 1
        assert r.sessionid in ids
    assert got == {h: math.ceil(n * pct / 100) for h, n in per_hour.items()}
    again = session_report.session_random_extract(spark, small_dir, pct=pct, seed=5, out_dir=f"{scratch}/sample{pct}b").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_session_detail_rows_belong_to_the_sample(spark, small_dir, scratch):
    sample = session_report.session_random_extract(spark, small_dir, pct=20, seed=9, out_dir=f"{scratch}/d1")
    ids = {r.sessionid for r in sample.collect()}
    detail = session_report.session_detail(spark, small_dir, pct=20, seed=9, out_dir=f"{scratch}/d2").collect()
    assert {r.sessionid for r in detail} == ids
    actions = common.actions_in_range(spark, small_dir, "2019-09-01", "2019-09-30")
    assert len(detail) == actions.where(F.col("session_id").isin(list(ids))).count()
