"""The session report and the jobs around it.

The report answers: among the sessions of a date range whose owner matches a
cohort, what share falls in each duration bucket and each action-count bucket?
Its plan is one lazy chain - range scan, typing, one aggregate per session
(partial aggregation, one exchange on ``session_id``), profile join, cohort
filter, one global aggregate - with no cache and no collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import cohort as cohort_ops
from clickscope.operators import explore
from clickscope.operators import normalize as norm
from clickscope.operators import report
from clickscope.operators import sessions as sess
from clickscope.params import TaskParams, default_params
from clickscope.plans import common
from clickscope.sources.tables import scan_actions
from clickscope.storage import cut_lineage, job_dir


def _params(params: TaskParams | dict | None) -> TaskParams:
    if params is None:
        return default_params()
    if isinstance(params, dict):
        return TaskParams.from_mapping(params)
    return params


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else job_dir(spark, job)


def write_quarantine(spark: SparkSession, data_dir: str, params: TaskParams, out_dir: str) -> None:
    """Replace the task's quarantine partition with the range's untypable rows."""
    rejected = norm.quarantine_actions(scan_actions(common.raw_actions(spark, data_dir), params.start_date, params.end_date))
    (
        rejected.withColumn("taskid", F.lit(params.taskid))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("taskid")
        .parquet(f"{out_dir}/quarantine_actions")
    )


def session_aggr_stat(
    spark: SparkSession,
    data_dir: str,
    params: TaskParams | dict | None = None,
    out_dir: str | None = None,
    quarantine: bool = True,
) -> DataFrame:
    """Run the session report for one task and append its row to ``session_aggr_stat``.

    The range's untypable action rows go to ``quarantine_actions`` first.  The
    returned row is the one appended, read from reliable checkpoint storage so
    that it is not recomputed.
    """
    params = _params(params)
    out = _out(spark, out_dir, "session_report")
    if quarantine:
        write_quarantine(spark, data_dir, params, out)
    row = cut_lineage(report.session_aggr_stat(common.cohort(spark, data_dir, params), params.taskid))
    row.write.mode("append").parquet(f"{out}/session_aggr_stat")
    return row


def session_aggr_stat_frame(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    """The report row as a lazy DataFrame, without writing anything."""
    params = _params(params)
    return report.session_aggr_stat(common.cohort(spark, data_dir, params), params.taskid)


def session_cohort(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    return common.cohort(spark, data_dir, _params(params))


def visit_length_histogram(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    return report.visit_length_histogram(common.cohort(spark, data_dir, _params(params)))


def step_length_histogram(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    return report.step_length_histogram(common.cohort(spark, data_dir, _params(params)))


def session_counters(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    return report.session_counters(common.cohort(spark, data_dir, _params(params)))


def visit_step_joint_histogram(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    return report.visit_step_joint_histogram(common.cohort(spark, data_dir, _params(params)))


def session_report_by_city(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    """The report within each home city of the cohort (NULL city is one group)."""
    params = _params(params)
    return report.grouped_session_aggr_stat(common.cohort(spark, data_dir, params), ["city"], params.taskid)


def session_aggr_stat_by_day(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    """The report of each single day of the range, sessions cut at midnight.

    Sessions are keyed by (date, session_id), so all days run in one aggregate
    instead of one job per day.  Every day of the range has a row, with count 0
    and shares 0.0 when empty.
    """
    params = _params(params)
    actions = common.actions_in_range(spark, data_dir, params.start_date, params.end_date)
    daily = sess.session_summary_by(actions, ["date"])
    enriched = daily.join(common.users(spark, data_dir).select("user_id", "age", "professional", "city", "sex"), "user_id")
    cohort = cohort_ops.session_cohort(enriched, params)
    counts = cohort.groupBy("date").agg(*report.bucket_counts())
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(params.start_date).cast("date"), F.lit(params.end_date).cast("date"))).alias("date")
    )
    filled = report.empty_counts_filled(calendar.join(counts, "date", "left"))
    return report.report_from_counts(filled.withColumn("taskid", F.lit(params.taskid)), ["date", "taskid"])


def session_reports_for_tasks(
    spark: SparkSession,
    data_dir: str,
    tasks: list[TaskParams | dict] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One report row per task, all tasks in one pass, appended to ``session_aggr_stat``.

    Tasks sharing a date range share their sessions: actions are summarised once per
    (day, session), these summaries are merged per (range, session), enriched once, then
    paired with the tasks of their range and filtered by each task's own
    predicates, held as columns.  A task's row depends only on its own
    parameters.  Days and tasks are few and go to the sessions, as a shuffle by them
    would gather a whole range in one task.
    """
    tasks = [_params(t) for t in (tasks if tasks is not None else default_tasks())]
    ids = [t.taskid for t in tasks]
    if len(set(ids)) != len(ids):
        raise ValueError("task ids must be distinct")
    if not tasks:
        raise ValueError("at least one task is required")
    ranges = sorted({(t.start_date, t.end_date) for t in tasks})
    range_id = {r: i for i, r in enumerate(ranges)}
    bounds = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(ranges)], "range_id int, first string, last string")
    days = F.sequence(F.col("first").cast("date"), F.col("last").cast("date"))
    calendar = bounds.select("range_id", F.explode(days).alias("date"))
    lo = min(s for s, _ in ranges)
    hi = max(e for _, e in ranges)
    raw = scan_actions(common.raw_actions(spark, data_dir), lo, hi)
    daily = sess.session_summary_by(norm.normalize_actions(raw), ["date"])
    sessions = sess.merge_summaries(daily.join(F.broadcast(calendar), "date"), ["range_id"])
    enriched = sessions.join(common.users(spark, data_dir).select("user_id", "age", "professional", "city", "sex"), "user_id")
    task_rows = [
        (
            t.taskid,
            range_id[(t.start_date, t.end_date)],
            t.start_age if t.age_active else None,
            t.end_age if t.age_active else None,
            list(t.professionals),
            list(t.cities),
            t.sex,
            list(t.keywords),
            [int(c) for c in t.category_ids],
        )
        for t in tasks
    ]
    task_df = spark.createDataFrame(
        task_rows,
        "taskid string, range_id int, t_start_age int, t_end_age int, t_professionals array<string>, "
        "t_cities array<string>, t_sex string, t_keywords array<string>, t_category_ids array<bigint>",
    )
    paired = enriched.join(F.broadcast(task_df), "range_id")
    keep = (
        (F.col("t_start_age").isNull() | F.col("age").between(F.col("t_start_age"), F.col("t_end_age")))
        & ((F.size("t_professionals") == 0) | F.array_contains("t_professionals", F.col("professional")))
        & ((F.size("t_cities") == 0) | F.array_contains("t_cities", F.col("city")))
        & (F.col("t_sex").isNull() | (F.col("sex") == F.col("t_sex")))
        & ((F.size("t_keywords") == 0) | F.coalesce(F.arrays_overlap("t_keywords", "search_keywords"), F.lit(False)))
        & ((F.size("t_category_ids") == 0) | F.coalesce(F.arrays_overlap("t_category_ids", "click_category_ids"), F.lit(False)))
    )
    counts = paired.where(F.coalesce(keep, F.lit(False))).groupBy("taskid").agg(*report.bucket_counts())
    all_tasks = task_df.select("taskid")
    filled = report.empty_counts_filled(all_tasks.join(counts, "taskid", "left"))
    rows = cut_lineage(report.report_from_counts(filled, ["taskid"]))
    rows.write.mode("append").parquet(f"{_out(spark, out_dir, 'session_report')}/session_aggr_stat")
    return rows


def default_tasks() -> list[TaskParams]:
    """A scheduled set of tasks: the shipped task, each week of September, and cohorts."""
    weeks = [("2019-09-01", "2019-09-07"), ("2019-09-08", "2019-09-14"), ("2019-09-15", "2019-09-21"), ("2019-09-22", "2019-09-30")]
    tasks = [default_params(taskid="september")]
    tasks += [default_params(taskid=f"week-{i + 1}", start_date=s, end_date=e) for i, (s, e) in enumerate(weeks)]
    tasks.append(default_params(taskid="september-female", sex="female"))
    tasks.append(default_params(taskid="september-all-ages", start_age=None, end_age=None))
    tasks.append(default_params(taskid="september-young", start_age=18, end_age=29))
    return tasks


def session_random_extract(
    spark: SparkSession,
    data_dir: str,
    params: TaskParams | dict | None = None,
    pct: float = 10.0,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample cohort sessions in proportion to their start hour and write the sample."""
    params = _params(params)
    sample = cut_lineage(explore.session_random_extract(common.cohort(spark, data_dir, params), params.taskid, pct, seed))
    sample.write.mode("append").parquet(f"{_out(spark, out_dir, 'session_report')}/session_random_extract")
    return sample


def session_detail(
    spark: SparkSession,
    data_dir: str,
    params: TaskParams | dict | None = None,
    pct: float = 10.0,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Every in-range action of the sessions chosen by ``session_random_extract``.

    Written to ``session_detail``; the sample is taken with the same parameters,
    so the detail rows belong to exactly the sampled sessions.
    """
    params = _params(params)
    sample = cut_lineage(explore.session_random_extract(common.cohort(spark, data_dir, params), params.taskid, pct, seed))
    actions = common.actions_in_range(spark, data_dir, params.start_date, params.end_date)
    detail = cut_lineage(explore.session_detail(actions, sample, params.taskid))
    detail.write.mode("append").parquet(f"{_out(spark, out_dir, 'session_report')}/session_detail")
    return detail


def top10_categories(
    spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None, out_dir: str | None = None
) -> DataFrame:
    """Top ten categories of the cohort's actions; written to ``top10_category``."""
    params = _params(params)
    actions = common.actions_in_range(spark, data_dir, params.start_date, params.end_date)
    cohort_actions = explore.cohort_actions(actions, common.cohort(spark, data_dir, params))
    top = cut_lineage(explore.top10_categories(cohort_actions, params.taskid))
    top.write.mode("append").parquet(f"{_out(spark, out_dir, 'session_report')}/top10_category")
    return top


def top10_sessions(
    spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None, out_dir: str | None = None
) -> DataFrame:
    """For each top category, the ten cohort sessions clicking it most; written to ``top10_session``.

    Counts per (category, session) are computed once and written; the top
    categories and the per-category session ranking both read them.
    """
    params = _params(params)
    actions = common.actions_in_range(spark, data_dir, params.start_date, params.end_date)
    cohort_actions = explore.cohort_actions(actions, common.cohort(spark, data_dir, params))
    per_session = cut_lineage(explore.category_session_counts(cohort_actions))
    top = cut_lineage(explore.top10_of_counts(explore.counts_by_category(per_session), params.taskid))
    rows = cut_lineage(explore.top10_sessions(per_session, top, params.taskid))
    rows.write.mode("append").parquet(f"{_out(spark, out_dir, 'session_report')}/top10_session")
    return rows


def session_start_hour_counts(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None) -> DataFrame:
    return explore.session_start_hour_counts(common.cohort(spark, data_dir, _params(params)))


def cohort_top_keywords(spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None, k: int = 10) -> DataFrame:
    return explore.cohort_top_keywords(common.cohort(spark, data_dir, _params(params)), k)

