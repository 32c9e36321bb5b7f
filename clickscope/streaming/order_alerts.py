"""Orders that their session did not pay in time, while actions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickscope.operators.normalize import normalize_actions
from clickscope.streaming.common import read_upsert_log, start, upsert_log_writer

_ORDER = "struct<order_time: timestamp_ntz, user_id: bigint, product_ids: array<bigint>>"
_SESSIONS = f"session_id string, orders array<{_ORDER}>, payments array<timestamp_ntz>, last_ts timestamp_ntz"


def start_order_alerts(raw: DataFrame, out_dir: str, available_now: bool = True):
    """Keep the orders and payment times of every session current.

    Repeated rows fall together.  Rows without a session id only move the clock.
    """
    session = F.col("session_id").isNotNull()
    order = F.struct(F.col("action_ts").alias("order_time"), "user_id", F.col("order_product_ids").alias("product_ids"))
    state = normalize_actions(raw).groupBy("session_id").agg(
        F.collect_set(F.when(session & (F.size("order_category_ids") > 0), order)).alias("orders"),
        F.collect_set(F.when(session & (F.size("pay_category_ids") > 0), F.col("action_ts"))).alias("payments"),
        F.max("action_ts").alias("last_ts"),
    )
    writer = state.writeStream.outputMode("update").foreachBatch(upsert_log_writer(f"{out_dir}/session_orders"))
    return start(writer, f"{out_dir}/_checkpoints/session_orders", available_now)


def read_order_alerts(spark: SparkSession, out_dir: str, minutes: float = 30) -> DataFrame:
    """Orders without a payment by their deadline, which the latest action of any session has passed.

    So an alert needs no further action of its own session, and a payment that arrives late
    withdraws it.
    """
    if minutes < 0:
        raise ValueError("minutes must not be negative")
    sessions = read_upsert_log(spark, f"{out_dir}/session_orders", ["session_id"], StructType.fromDDL(_SESSIONS))
    now = sessions.agg(F.max("last_ts").alias("now"))  # one row
    orders = sessions.select("session_id", "payments", F.explode("orders").alias("o")).groupBy("session_id", F.col("o.order_time").alias("order_time")).agg(
        F.min("o.user_id").alias("user_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("o.product_ids", F.array().cast("array<bigint>")))))).alias("order_product_ids"),
        F.first("payments").alias("payments"),
    )
    orders = orders.withColumn("deadline", F.col("order_time") + F.make_dt_interval(secs=F.lit(60 * minutes).cast("decimal(18, 6)")))
    paid = F.exists("payments", lambda p: p.between(F.col("order_time"), F.col("deadline")))
    return orders.where(~paid).join(F.broadcast(now), F.col("deadline") < F.col("now")).select(
        "session_id", "order_time", "deadline", "user_id", "order_product_ids"
    )
