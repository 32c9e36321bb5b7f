"""Ad-click message log: parsing, ingestion, publishing and live aggregates.

A message is ``ts_ms province city user_id ad_id``.  A click is a distinct
``(ts, province, city, user_id, ad_id)``, so a redelivered message counts once;
its day is the UTC date of ``ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.messages import format_message, parse_message
from clickscope.schemas import AD_CLICKS
from pyspark.sql.types import StructType
from clickscope.streaming.common import BATCH_COLUMN, read_batches, read_upsert_log, run_to_end, start, upsert_log_writer

CLICK_FIELDS = ["ts", "province", "city", "user_id", "ad_id"]
# A click counts in minute windows only if first delivered at most this late.
MINUTE_COUNT_MAX_DELAY = "1 hour"


def _parsed(log: DataFrame) -> DataFrame:
    return log.withColumn("__msg", parse_message(F.col("value")))


def valid_clicks(log: DataFrame) -> DataFrame:
    """Typed clicks of the well-formed messages, one per message, with ``ingest_ts``."""
    return _parsed(log).where(F.col("__msg").isNotNull()).select(
        "log_partition", "log_offset", *[F.col(f"__msg.{c}").alias(c) for c in CLICK_FIELDS], "ingest_ts"
    )


def rejected_messages(log: DataFrame) -> DataFrame:
    """Malformed messages (NULL included) with their position and raw value."""
    return _parsed(log).where(F.col("__msg").isNull()).select("log_partition", "log_offset", "ingest_ts", "value")


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Collapse redeliveries: one row per click with deliveries and first ingest time."""
    return clicks.groupBy(*CLICK_FIELDS).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("ingest_ts").alias("first_ingest_ts")
    )


def ingest(log: DataFrame, out_dir: str, available_now: bool = True) -> tuple:
    """Start the ingestion of a message stream into a click table and a reject table.

    Both sinks are file sinks whose commit log makes every message land once,
    in exactly one of them, across stops and restarts.
    """
    clicks = valid_clicks(log).drop("ingest_ts")
    rejects = rejected_messages(log)
    q1 = start(clicks.writeStream.format("parquet").option("path", f"{out_dir}/clicks"), f"{out_dir}/_checkpoints/clicks", available_now)
    q2 = start(rejects.writeStream.format("parquet").option("path", f"{out_dir}/rejects"), f"{out_dir}/_checkpoints/rejects", available_now)
    return q1, q2


def read_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(AD_CLICKS).parquet(f"{out_dir}/clicks")


def publish(clicks: DataFrame, sink: str, out_dir: str, topic: str | None = None, bootstrap_servers: str | None = None,
            interval: str = "5 seconds", available_now: bool = False):
    """Publish typed clicks as five-field text messages with a NULL key.

    ``sink`` is ``kafka`` (needs the connector, a topic and servers) or a file
    format such as ``text`` or ``parquet`` writing under ``out_dir/messages``.
    Delivery is at least once for Kafka and exactly once for file sinks.
    """
    messages = clicks.select(F.lit(None).cast("string").alias("key"), format_message(*[F.col(c) for c in CLICK_FIELDS]).alias("value"))
    if sink == "kafka":
        if not topic or not bootstrap_servers:
            raise ValueError("kafka publishing needs a topic and bootstrap servers")
        writer = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    else:
        writer = messages.select("value").writeStream.format(sink).option("path", f"{out_dir}/messages")
    return start(writer, f"{out_dir}/_checkpoints/publish", available_now, interval)


# Live aggregates ---------------------------------------------------------------

def _running(stream: DataFrame, out_dir: str, name: str, available_now: bool):
    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{out_dir}/{name}"))
    return start(writer, f"{out_dir}/_checkpoints/{name}", available_now)


def start_dedupe(log: DataFrame, out_dir: str, available_now: bool = True):
    """Distinct clicks with their delivery counts, kept current in an upsert log."""
    return _running(distinct_clicks(valid_clicks(log)), out_dir, "distinct_clicks", available_now)


def read_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType.fromDDL(
        "ts timestamp, province int, city int, user_id bigint, ad_id bigint, deliveries bigint, first_ingest_ts timestamp"
    )
    return read_upsert_log(spark, f"{out_dir}/distinct_clicks", CLICK_FIELDS, schema)


def _unique_clicks(log: DataFrame) -> DataFrame:
    return valid_clicks(log).select(*CLICK_FIELDS, "ingest_ts").dropDuplicates(CLICK_FIELDS)


def start_daily_counts(log: DataFrame, out_dir: str, available_now: bool = True, name: str = "daily_counts",
                       keys: tuple[str, ...] = ("province", "city", "ad_id")):
    """Distinct clicks per (UTC day, keys), upserted as they change; late clicks count on their own day."""
    counts = _unique_clicks(log).groupBy(utc_day().alias("day"), *keys).agg(F.count(F.lit(1)).alias("clicks"))
    return _running(counts, out_dir, name, available_now)


def utc_day():
    """UTC calendar date of the click time ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis("ts") / F.lit(86_400_000)).cast("int"))


def start_frequent_users(log: DataFrame, out_dir: str, threshold: int = 100, available_now: bool = True):
    """(day, user, ad) click counts; only rows reaching ``threshold`` are upserted."""
    counts = _unique_clicks(log).groupBy(utc_day().alias("day"), "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        upsert_log_writer(f"{out_dir}/frequent_users", lambda b: b.where(F.col("clicks") >= F.lit(int(threshold))))
    )
    return start(writer, f"{out_dir}/_checkpoints/frequent_users", available_now)


def _minute_counts(clicks: DataFrame) -> DataFrame:
    counts = clicks.distinct().groupBy(F.window("ts", "1 minute").alias("w"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id", "clicks")


def _closed_until(progress: DataFrame, log_partitions: int) -> dt.datetime | None:
    """The minute before which no click can count any more: all partitions are past it by the allowed delay."""
    minute = F.date_trunc("minute", F.min("ingest_ts") - F.expr(f"INTERVAL {MINUTE_COUNT_MAX_DELAY}"))
    seen, until = progress.agg(F.count(F.lit(1)), minute).first()
    return until if seen >= log_partitions else None


def start_minute_counts(log: DataFrame, out_dir: str, available_now: bool = True, log_partitions: int = 8):
    """Counted clicks per (one-minute window of ts, ad), each window appended once it can no longer change.

    A click counts only if a delivery arrived at most an hour after ``ts``; since later
    deliveries arrive later still, testing each delivery on its own decides this exactly.
    Within a log partition messages arrive in order of ``ingest_ts``, so a window is final
    once all ``log_partitions`` are an hour past its end.  Clicks wait in files until then,
    and those of final windows are not read again: no state grows with the stream.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, at = batch.sparkSession, lambda part, n: f"{out_dir}/{part}/{BATCH_COLUMN}={int(n)}"
        batch.persist()
        on_time = valid_clicks(batch).where(F.col("ingest_ts") <= F.col("ts") + F.expr(f"INTERVAL {MINUTE_COUNT_MAX_DELAY}"))
        on_time.select(CLICK_FIELDS).distinct().write.mode("overwrite").parquet(at("minute_clicks", batch_id))
        reached, before = batch.select("log_partition", "ingest_ts"), None
        if batch_id:
            earlier = spark.read.parquet(at("minute_progress", batch_id - 1))
            before, reached = _closed_until(earlier, log_partitions), reached.unionByName(earlier)
        reached.groupBy("log_partition").agg(F.max("ingest_ts").alias("ingest_ts")).coalesce(1).write.mode("overwrite").parquet(at("minute_progress", batch_id))
        batch.unpersist()
        until = _closed_until(spark.read.parquet(at("minute_progress", batch_id)), log_partitions)
        if until is not None and until != before:
            final = spark.read.parquet(f"{out_dir}/minute_clicks").where(F.col("ts") < F.lit(until))
            final = final if before is None else final.where(F.col("ts") >= F.lit(before))
            _minute_counts(final.select(CLICK_FIELDS)).write.mode("overwrite").parquet(at("minute_counts", batch_id))

    return start(log.writeStream.foreachBatch(write), f"{out_dir}/_checkpoints/minute_counts", available_now)


def read_minute_counts(spark: SparkSession, out_dir: str, log_partitions: int = 8) -> DataFrame:
    """The final windows, and the counts so far of those that are still open."""
    schema = "window_start timestamp, window_end timestamp, ad_id bigint, clicks bigint"
    progress = read_batches(spark, f"{out_dir}/minute_progress", f"log_partition int, ingest_ts timestamp, {BATCH_COLUMN} bigint")
    last = progress.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    until = _closed_until(progress.where(F.col(BATCH_COLUMN) == last), log_partitions)
    clicks = spark.read.parquet(f"{out_dir}/minute_clicks")
    if until is None:
        return _minute_counts(clicks.select(CLICK_FIELDS))
    still_open = _minute_counts(clicks.where(F.col("ts") >= F.lit(until)).select(CLICK_FIELDS))
    return read_batches(spark, f"{out_dir}/minute_counts", schema).drop(BATCH_COLUMN).unionByName(still_open)


def start_province_trend(log: DataFrame, out_dir: str, slide_minutes: int = 10, available_now: bool = True):
    """Distinct clicks per (sliding one-hour window of ts, province), upserted as they change."""
    if slide_minutes < 1 or 60 % slide_minutes:
        raise ValueError("slide_minutes must divide 60")
    window = F.window("ts", "60 minutes", f"{int(slide_minutes)} minutes").alias("w")
    counts = _unique_clicks(log).groupBy(window, "province").agg(F.count(F.lit(1)).alias("clicks"))
    counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "province", "clicks")
    return _running(counts, out_dir, "province_trend", available_now)


def start_distinct_users_per_ad(log: DataFrame, out_dir: str, rsd: float = 0.01, available_now: bool = True):
    """HyperLogLog++ estimate of distinct users per ad; redeliveries never inflate it."""
    est = valid_clicks(log).groupBy("ad_id").agg(F.approx_count_distinct("user_id", rsd).alias("est_users"))
    return _running(est, out_dir, "ad_distinct_users", available_now)


def top_ads_by_province(daily_province_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked ads per (day, province), ties by ad id."""
    w = Window.partitionBy("day", "province").orderBy(F.col("clicks").desc(), F.col("ad_id").asc())
    return (
        daily_province_counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select("day", "province", "rank", "ad_id", "clicks")
    )


__all__ = [
    "valid_clicks",
    "rejected_messages",
    "distinct_clicks",
    "ingest",
    "read_clicks",
    "publish",
    "start_dedupe",
    "read_dedupe",
    "start_daily_counts",
    "start_frequent_users",
    "start_minute_counts",
    "read_minute_counts",
    "start_province_trend",
    "start_distinct_users_per_ad",
    "top_ads_by_province",
    "run_to_end",
]
