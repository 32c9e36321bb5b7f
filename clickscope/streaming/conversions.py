"""Ad clicks and the payments that follow them, while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.attribution import _floor_div, _utc_second
from clickscope.operators.normalize import normalize_actions
from clickscope.streaming.ad_clicks import CLICK_FIELDS, utc_day, valid_clicks
from clickscope.streaming.common import BATCH_COLUMN, read_batches, start

_EVENTS = "ts timestamp, province int, city int, user_id bigint, ad_id bigint, second bigint, payment boolean"


def _events(log: DataFrame, actions: DataFrame, max_days_late: int) -> DataFrame:
    """Clicks and payments that arrived in time, in one stream; ``second`` is rounded up."""
    ms = F.unix_millis("ts")
    arrived = F.date_from_unix_date(F.floor(F.unix_millis("ingest_ts") / F.lit(86_400_000)).cast("int"))
    clicks = valid_clicks(log).where(F.datediff(arrived, utc_day()) <= max_days_late).select(
        *CLICK_FIELDS, _floor_div(ms + F.pmod(-ms, F.lit(1000)), 1000).alias("second"), F.lit(False).alias("payment")
    )
    paid = (F.size("pay_category_ids") > 0) & F.col("user_id").isNotNull()
    payments = normalize_actions(actions).where(paid & (F.datediff("date", F.to_date("action_ts")) <= max_days_late))
    return clicks.unionByName(
        payments.select("user_id", _utc_second(F.col("action_ts")).alias("second"), F.lit(True).alias("payment")), allowMissingColumns=True
    )


def first_payments(events: DataFrame, window_ms: int) -> DataFrame:
    """Each distinct click of ``events`` that its user followed with a payment in time, and the first such payment.

    Time is cut into blocks as long as the window.  A payment visits its own block and the
    one before, so a click meets all payments of its window inside its own block, where
    both count once per user and second.
    """
    width = max(1, -(-window_ms // 1000))
    block = _floor_div(F.col("second"), width)
    seconds = events.groupBy("user_id", "second").agg(F.max(F.when(F.col("payment"), F.col("second"))).alias("paid"))
    seconds = seconds.withColumn("block", F.explode(F.when(F.col("paid").isNull(), F.array(block)).otherwise(F.array(block, block - 1))))
    following = F.last("paid", ignorenulls=True).over(Window.partitionBy("user_id", "block").orderBy(F.desc("second")))
    answers = seconds.withColumn("paid", following).where((F.col("block") == block) & F.col("paid").isNotNull()).select("user_id", "second", "paid")
    clicks = events.where(~F.col("payment")).select(*CLICK_FIELDS, "second").distinct()
    return clicks.join(answers, ["user_id", "second"]).where(F.col("paid") * 1000 - F.unix_millis("ts") <= window_ms).select(
        *CLICK_FIELDS, F.timestamp_seconds("paid").alias("first_payment_ts")
    )


def start_ad_conversions(
    log: DataFrame, actions: DataFrame, out_dir: str, window_hours: float = 24, max_days_late: int = 7, available_now: bool = True
):
    """Pair clicks with payments as either arrives; each batch writes what it found.

    Every batch keeps its events and joins them with those earlier ones that lie within the
    window around its own times.  Events further back can no longer matter and are not
    read, so the work of a batch follows the lateness of its rows, not the age of the
    stream.  Rows in any order give the same pairs, and a replayed batch rewrites its own.
    """
    if window_hours < 0 or max_days_late < 0:
        raise ValueError("window_hours and max_days_late must not be negative")
    window_ms = round(window_hours * 3_600_000)
    reach = -(-window_ms // 1000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{out_dir}/events/{BATCH_COLUMN}={int(batch_id)}"
        batch.distinct().write.mode("overwrite").parquet(own)
        new = spark.read.schema(_EVENTS).parquet(own)
        first, last = new.agg(F.min("second"), F.max("second")).first()
        if first is None:
            return
        near = F.col("second").between(first - reach, last + reach)
        earlier = spark.read.schema(_EVENTS + f", {BATCH_COLUMN} bigint").parquet(f"{out_dir}/events").where(near & (F.col(BATCH_COLUMN) < batch_id))
        users = new.select("user_id").distinct()
        events = new.unionByName(earlier.drop(BATCH_COLUMN).join(users, "user_id", "left_semi"))
        first_payments(events, window_ms).write.mode("overwrite").parquet(f"{out_dir}/pairs/{BATCH_COLUMN}={int(batch_id)}")

    writer = _events(log, actions, max_days_late).writeStream.foreachBatch(write)
    return start(writer, f"{out_dir}/_checkpoints/pairs", available_now)


def read_ad_conversions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clicks paired so far, each with its earliest payment."""
    schema = ", ".join(_EVENTS.split(", ")[:5]) + ", first_payment_ts timestamp"
    pairs = read_batches(spark, f"{out_dir}/pairs", schema)
    return pairs.groupBy(*CLICK_FIELDS).agg(F.min("first_payment_ts").alias("first_payment_ts"))
