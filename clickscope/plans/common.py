"""Building blocks shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import cohort as cohort_ops
from clickscope.operators import normalize as norm
from clickscope.operators import sessions as sess
from clickscope.params import TaskParams
from clickscope.sources.tables import read_table, scan_actions


def raw_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def all_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical actions of the whole table, whatever their date."""
    return norm.normalize_actions(raw_actions(spark, data_dir))


def actions_in_range(spark: SparkSession, data_dir: str, start_date: str, end_date: str) -> DataFrame:
    """Canonical actions filed in the inclusive range; the range filter runs on the scan."""
    return norm.normalize_actions(scan_actions(raw_actions(spark, data_dir), start_date, end_date))


def sessions_in_range(spark: SparkSession, data_dir: str, start_date: str, end_date: str) -> DataFrame:
    return sess.session_summary(actions_in_range(spark, data_dir, start_date, end_date))


def enriched_sessions(spark: SparkSession, data_dir: str, params: TaskParams) -> DataFrame:
    return sess.sessions_with_users(
        sessions_in_range(spark, data_dir, params.start_date, params.end_date), users(spark, data_dir)
    )


def cohort(spark: SparkSession, data_dir: str, params: TaskParams) -> DataFrame:
    return cohort_ops.session_cohort(enriched_sessions(spark, data_dir, params), params)
