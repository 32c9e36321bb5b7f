"""Streaming jobs survive a stop: input arriving in pieces gives the one-shot result."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from clickscope.plans import insights_sql, streams, streams_sql
from clickscope.plans.session_report import session_aggr_stat_frame

from tests.conftest import assert_same_rows, rows_of


def _pieces(src: str, table: str, dest: str, n: int) -> list[str]:
    """Cut one table file into n consecutive row ranges, as files that arrive one by one."""
    data = pq.read_table(f"{src}/{table}.parquet")
    size = -(-data.num_rows // n)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(n):
        path = f"{dest}/{table}-{i}.parquet.pending"
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _arrive(path: str) -> None:
    os.rename(path, path[: -len(".pending")])


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.ad_click_ingest, streams_sql.READ_AD_CLICKS_SQL),
        (streams.ad_click_dedupe, streams_sql.AD_CLICK_DEDUPE_SQL),
        (streams.ad_click_daily_counts, streams_sql.AD_CLICK_DAILY_COUNTS_SQL),
        (streams.ad_click_minute_counts, streams_sql.AD_CLICK_MINUTE_COUNTS_SQL),
    ],
)
def test_ad_click_jobs_resume(spark, small_dir, scratch, job, sql):
    name = job.__name__
    src = f"{scratch}/pieces-{name}"
    out = f"{scratch}/out-{name}"
    pending = _pieces(small_dir, "ad_click_log", src, 3)
    _arrive(pending[0])
    first = job(spark, src, out_dir=out).count()
    for path in pending[1:]:
        _arrive(path)
    result = job(spark, src, out_dir=out)
    assert first <= result.count()
    assert_same_rows(result, sql, small_dir)
    # Running again with nothing new changes nothing.
    assert rows_of(job(spark, src, out_dir=out)) == rows_of(result)


def test_session_jobs_resume(spark, small_dir, scratch):
    src = f"{scratch}/pieces-actions"
    pending = _pieces(small_dir, "user_visit_action", src, 3)
    pq.write_table(pq.read_table(f"{small_dir}/user_info.parquet"), f"{src}/user_info.parquet")
    _arrive(pending[0])
    streams.stream_session_summary(spark, src, out_dir=f"{scratch}/live-sessions").count()
    streams.stream_session_aggr_stat(spark, src, out_dir=f"{scratch}/live-report").count()
    streams.stream_ingest_actions(spark, src, out_dir=f"{scratch}/live-ingest").count()
    for path in pending[1:]:
        _arrive(path)
    summary = streams.stream_session_summary(spark, src, out_dir=f"{scratch}/live-sessions")
    assert_same_rows(summary, streams_sql.STREAM_SESSION_SUMMARY_SQL, small_dir)
    ingested = streams.stream_ingest_actions(spark, src, out_dir=f"{scratch}/live-ingest")
    assert_same_rows(ingested, streams_sql.STREAM_INGEST_ACTIONS_SQL, small_dir)
    report = streams.stream_session_aggr_stat(spark, src, out_dir=f"{scratch}/live-report")
    assert rows_of(report) == rows_of(session_aggr_stat_frame(spark, small_dir))


def test_partial_sessions_keep_exact_ids():
    import pandas as pd

    from clickscope.streaming.actions import _partial_sessions

    big = 2**62 + 1
    chunk = pd.DataFrame({
        "session_id": ["s", "s", None, None, "t"],
        "has_user": [True, False, False, False, True],
        "user_id": [big, 0, 0, 0, big + 2],
        "search_keyword": ["a", None, "b", "b", None],
        "click_category_id": [None, 3.0, None, 1.0, None],
        "t": [10, 5, 7, 9, 1],
    })
    out = pd.concat(list(_partial_sessions(iter([chunk]))))
    got = {
        r.session_id: (bool(r.has_user), int(r.user_id), r.first_s, r.last_s, r.steps, list(r.keywords), list(r.categories))
        for r in out.itertuples()
    }
    assert got == {
        "s": (True, big, 5, 10, 2, ["a"], [3]),
        None: (False, 0, 7, 9, 2, ["b"], [1]),
        "t": (True, big + 2, 1, 1, 1, [], []),
    }


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_alerts_and_conversions_do_not_depend_on_arrival(spark, small_dir, scratch, order):
    src, out = f"{scratch}/mixed-{order[0]}", f"{scratch}/mixed-out-{order[0]}"
    actions, clicks = (_pieces(small_dir, table, src, 3) for table in ("user_visit_action", "ad_click_log"))
    for n in order:
        _arrive(actions[n])
        _arrive(clicks[2 - n])
        alerts = streams.unpaid_order_alerts(spark, src, out_dir=f"{out}/alerts")
        pairs = streams.live_ad_conversions(spark, src, out_dir=f"{out}/pairs")
    assert_same_rows(alerts, insights_sql.UNPAID_ORDER_ALERTS_SQL, small_dir)
    assert_same_rows(pairs, insights_sql.LIVE_AD_CONVERSIONS_SQL, small_dir)


def test_minute_windows_are_appended_once(spark, small_dir, scratch):
    src, out = f"{scratch}/minutes", f"{scratch}/minutes-out"
    for path in _pieces(small_dir, "ad_click_log", src, 3):
        _arrive(path)
        streams.ad_click_minute_counts(spark, src, out_dir=out).count()
    final = spark.read.parquet(f"{out}/minute_counts")
    assert final.select("batch_id").distinct().count() == 3
    assert final.count() == final.select("window_start", "ad_id").distinct().count() > 0


def test_changed_sessions_replace_their_earlier_summaries(spark, scratch):
    from clickscope.streaming.actions import _signed_changes

    log, columns = f"{scratch}/signed", "session_id string, step_length long"
    for batch, rows in enumerate([[("a", 1), (None, 2), ("b", 3)], [("a", 4)], [("a", 5), (None, 6), ("c", 7)], [("a", 8)]]):
        spark.createDataFrame(rows, columns).write.parquet(f"{log}/batch_id={batch}")
    got = {(r.session_id, r.step_length, r.sign) for r in _signed_changes(spark, log, 2).collect()}
    assert got == {("a", 5, 1), (None, 6, 1), ("c", 7, 1), ("a", 4, -1), (None, 2, -1)}


def _peak_memory_by_stage(spark) -> dict[int, int]:
    """The most memory that tasks of each stage used for sorting and aggregating."""
    jvm, sc = spark._jvm, spark.sparkContext
    none = jvm.java.util.ArrayList()
    stages = sc._jsc.sc().statusStore().stageList(none, False, False, sc._gateway.new_array(jvm.double, 0), none)
    return {stages.apply(i).stageId(): stages.apply(i).peakExecutionMemory() for i in range(stages.size())}


def test_ingestion_does_not_hold_actions_in_memory_to_sort_them_by_date(spark, small_dir, tmp_path):
    earlier = _peak_memory_by_stage(spark)
    found = streams.stream_ingest_actions(spark, small_dir, out_dir=str(tmp_path))
    peaks = {stage: peak for stage, peak in _peak_memory_by_stage(spark).items() if stage not in earlier}
    assert peaks and max(peaks.values()) == 0
    assert found.select("date").distinct().count() > 20
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
