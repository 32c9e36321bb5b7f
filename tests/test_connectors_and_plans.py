"""Catalog and JDBC round trips, and the physical plans the jobs should get."""

from __future__ import annotations

from pyspark.sql import functions as F
from clickscope.plans import analytics, session_report
from clickscope.sources.catalog import replace_table
from clickscope.sources.tables import read_table

from tests.conftest import rows_of

URL = "jdbc:derby:memory:clickscope_tests;create=true"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replace_table_replaces_and_prunes(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "user_visit_action")
    first = replace_table(raw.limit(10), "t_actions", partition_by=["date"], path=f"{scratch}/t_actions")
    assert first.count() == 10
    table = replace_table(raw, "t_actions", partition_by=["date"], path=f"{scratch}/t_actions")
    assert rows_of(table) == rows_of(raw)
    in_range = spark.table("t_actions").where(F.col("date").between("2019-09-02", "2019-09-03"))
    plan = in_range._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert in_range.inputFiles() and all("date=2019-09-0" in f for f in in_range.inputFiles())


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    import pytest

    replace_table(spark.range(3), "t_kept", path=f"{scratch}/t_kept")
    with pytest.raises(Exception):
        replace_table(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")), "t_kept", path=f"{scratch}/t_kept")
    assert spark.table("t_kept").count() == 3
    assert replace_table(spark.table("t_kept").where("id > 0"), "t_kept").count() == 2


def test_report_plan_is_one_exchange_on_session(spark, small_dir):
    plan = _plan(session_report.session_aggr_stat_frame(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning(session_id") == 1
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2019-09-01), LessThanOrEqual(date,2019-09-30)]" in plan
    assert "GreaterThanOrEqual(age,20)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(analytics.daily_active_users(spark, small_dir))
    assert "ReadSchema: struct<date:string,user_id:bigint,session_id:string,action_time:string>" in plan


def test_top_k_keeps_a_partial_limit_before_the_exchange(spark, small_dir):
    df = analytics.top_products_per_category(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_in_session_jobs(spark, small_dir):
    for job in (analytics.session_summary, analytics.category_co_click, analytics.user_retention, analytics.page_conversion):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan, job.__name__


def test_early_actions_are_limited_before_the_exchange(spark, small_dir):
    from clickscope.operators.models import session_early_features
    from clickscope.plans import common

    df = session_early_features(common.all_actions(spark, small_dir), 5)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_page_moves_share_one_shuffle_of_the_runs(spark, small_dir):
    from clickscope.operators import pages
    from clickscope.plans import common

    df = pages.page_transition_counts(common.all_actions(spark, small_dir))
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet") == 1
