"""Streaming ingestion of raw actions and live session state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.times import seconds_between
from clickscope.operators import cohort as cohort_ops
from clickscope.operators import normalize as norm
from clickscope.operators import report
from clickscope.params import TaskParams
from clickscope.schemas import ACTIONS, SESSIONS
from clickscope.sources.tables import scan_actions
from clickscope.streaming.common import BATCH_COLUMN, read_upsert_log, start, upsert_log_writer



def start_ingest(raw: DataFrame, out_dir: str, available_now: bool = True):
    """Type a stream of raw actions into a date-partitioned table plus a quarantine table.

    Both are file sinks: their commit logs make every input row land exactly
    once, in one of the two, across stops and restarts.
    """
    typed = norm.normalize_actions(raw)
    rejected = norm.quarantine_actions(raw)
    q1 = start(
        typed.writeStream.format("parquet").partitionBy("date").option("path", f"{out_dir}/actions"),
        f"{out_dir}/_checkpoints/actions",
        available_now,
    )
    q2 = start(
        rejected.writeStream.format("parquet").option("path", f"{out_dir}/quarantine_actions"),
        f"{out_dir}/_checkpoints/quarantine_actions",
        available_now,
    )
    return q1, q2


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed action table written by ``start_ingest``; filters on ``date`` prune partitions."""
    return spark.read.schema(ACTIONS).parquet(f"{out_dir}/actions").select(*[f.name for f in ACTIONS.fields])


def session_state(actions: DataFrame) -> DataFrame:
    """Streaming per-session aggregate of canonical actions (update mode)."""
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_ts").alias("start_time"),
        F.max("action_ts").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"),
    )


def _as_summary(state: DataFrame) -> DataFrame:
    return state.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_length"),
        "step_length",
        F.array_sort("search_keywords").alias("search_keywords"),
        F.array_sort("click_category_ids").alias("click_category_ids"),
    )


def start_session_summary(raw: DataFrame, out_dir: str, available_now: bool = True, name: str = "sessions"):
    """Keep per-session summaries current as actions arrive, late rows included.

    The state is keyed by session only, with no watermark: a row arriving after
    any pause still updates its session.  Changed sessions are upserted each batch.
    """
    state = session_state(norm.normalize_actions(raw))
    writer = state.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{out_dir}/{name}", _as_summary))
    return start(writer, f"{out_dir}/_checkpoints/{name}", available_now)


def read_session_summary(spark: SparkSession, out_dir: str, name: str = "sessions") -> DataFrame:
    return read_upsert_log(spark, f"{out_dir}/{name}", ["session_id"], SESSIONS)


# Folder of the live report's tables and name of its checkpoint.
_REPORT = "session_report"
# One partial summary of a session's rows within one input chunk.
_SESSION_PARTIAL = (
    "session_id string, has_user boolean, user_id long, first_s long, last_s long, steps long, "
    "keywords array<string>, categories array<long>"
)
# Stands for an absent user id while taking a minimum over exact 64-bit ids.
_NO_USER = 2**63 - 1


def _partial_sessions(batches):
    """Combine the rows of each Arrow chunk per session.  User ids arrive
    with absent ones as 0 plus a ``has_user`` flag, so pandas keeps them as exact
    64-bit integers.
    """
    for pdf in batches:
        if pdf.empty:
            continue
        known = pdf["user_id"].where(pdf["has_user"], _NO_USER)
        out = (
            pdf.assign(user_id=known)
            .groupby("session_id", dropna=False, sort=False)
            .agg(
                has_user=("has_user", "any"),
                user_id=("user_id", "min"),
                first_s=("t", "min"),
                last_s=("t", "max"),
                steps=("t", "size"),
                keywords=("search_keyword", lambda v: sorted(set(v.dropna()))),
                categories=("click_category_id", lambda v: sorted({int(c) for c in v.dropna()})),
            )
            .reset_index()
        )
        out["session_id"] = out["session_id"].astype(object).where(out["session_id"].notna(), None)
        out["user_id"] = out["user_id"].where(out["has_user"], 0)
        yield out[["session_id", "has_user", "user_id", "first_s", "last_s", "steps", "keywords", "categories"]]


def _signed_changes(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The session summaries that batch ``batch_id`` wrote under ``path`` with sign 1, and those they replace with sign -1."""
    log = spark.read.parquet(path)
    values = F.struct(*[c for c in log.columns if c not in ("session_id", BATCH_COLUMN)])
    new = log.where(F.col(BATCH_COLUMN) == F.lit(batch_id)).select("session_id", values.alias("v"))
    changed = new.select(F.col("session_id").alias("changed"))
    replaced = (
        log.where(F.col(BATCH_COLUMN) < F.lit(batch_id))
        .join(changed.hint("merge"), F.col("session_id").eqNullSafe(F.col("changed")), "left_semi")
        .groupBy("session_id")
        .agg(F.max_by(values, F.col(BATCH_COLUMN)).alias("v"))
    )
    return new.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1))).select("session_id", "v.*", "sign")


def start_session_report(raw: DataFrame, users: DataFrame, params: TaskParams, out_dir: str, available_now: bool = True):
    """Keep the session report of ``params`` current while actions stream in.

    Only actions dated in the task range enter the session state.  Each batch writes
    the new summaries of its changed sessions, counts them in their buckets, takes the
    summaries that they replace out again, and adds the difference to the totals of the
    previous batch.  Totals and report row are written under the batch id.  A replayed
    batch reads the same earlier batches and rewrites the same rows.
    """
    in_range = scan_actions(raw, params.start_date, params.end_date)
    state = session_state(norm.normalize_actions(in_range))
    profile = users.select("user_id", "age", "professional", "city", "sex")
    base = f"{out_dir}/{_REPORT}"
    sessions_path, totals_path, report_path = f"{base}/sessions", f"{base}/counts", f"{base}/report"
    write_sessions = upsert_log_writer(sessions_path, _as_summary)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_sessions(batch, batch_id)
        enriched = _signed_changes(spark, sessions_path, int(batch_id)).join(profile, "user_id")
        delta = cohort_ops.session_cohort(enriched, params).agg(*report.signed_bucket_counts("sign"))
        previous = _previous_totals(spark, totals_path, batch_id)
        totals = delta if previous is None else report.add_counts(previous, delta)
        totals = totals.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
        totals.write.mode("overwrite").parquet(f"{totals_path}/{BATCH_COLUMN}={int(batch_id)}")
        written = spark.read.parquet(f"{totals_path}/{BATCH_COLUMN}={int(batch_id)}")
        row = report.report_from_counts(written.withColumn("taskid", F.lit(params.taskid)), ["taskid"])
        row.write.mode("overwrite").parquet(f"{report_path}/{BATCH_COLUMN}={int(batch_id)}")

    writer = state.writeStream.outputMode("update").foreachBatch(write)
    return start(writer, f"{out_dir}/_checkpoints/{_REPORT}", available_now)


def _previous_totals(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Cumulative counts written by the latest batch before ``batch_id``, if any."""
    from pyspark.errors import AnalysisException

    try:
        log = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    earlier = log.where(F.col(BATCH_COLUMN) < F.lit(int(batch_id)))
    last = earlier.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    return earlier.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)


def read_session_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest report row written by ``start_session_report``."""
    rows = spark.read.parquet(f"{out_dir}/{_REPORT}/report")
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    return rows.where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)


