"""Credit later actions to what came before them: ad clicks and searches.

Both jobs look up the latest earlier event of a user or session.  Events are first
combined per second and ordered only within a bounded stretch of time, so the work
of one task does not grow with the activity of a single user or session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.streaming.ad_clicks import CLICK_FIELDS


def _utc_second(ts: Column) -> Column:
    """Seconds since 1970 of a time without zone, read as UTC whatever the session's zone."""
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _floor_div(value: Column, width: int) -> Column:
    return ((value - F.pmod(value, F.lit(width))) / F.lit(width)).cast("long")


def ad_conversions(clicks: DataFrame, actions: DataFrame, window_hours: float = 24) -> DataFrame:
    """Per ad: distinct clicks, payments credited to it, their users, and payments per click.

    A payment goes to the ad that its user clicked last at or before it, if at most
    ``window_hours`` earlier; of ads clicked at that same time, the smallest id.
    Time is cut into blocks as long as the window.  A click visits its own block and
    the next, so every payment meets all clicks of its window inside its own block.
    """
    if window_hours < 0:
        raise ValueError("window_hours must not be negative")
    window_ms = round(window_hours * 3_600_000)
    width = max(1, -(-window_ms // 1000))
    distinct = clicks.select(*CLICK_FIELDS).distinct()
    ms = F.unix_millis("ts")
    # Payments fall on whole seconds: of the clicks since the second before, only the last can matter.
    # ~ad_id reverses the order of ids, so the greatest pair holds the smallest id.
    last = F.max(F.struct(ms.alias("ms"), F.bitwise_not("ad_id").alias("ad"))).alias("click")
    second = _floor_div(ms + F.pmod(-ms, F.lit(1000)), 1000).alias("second")
    seen = distinct.groupBy("user_id", second).agg(last).withColumn("payments", F.lit(0).cast("long"))
    block = _floor_div(F.col("second"), width)
    seen = seen.withColumn("block", F.explode(F.array(block, block + 1)))
    paid = (
        actions.where(F.col("user_id").isNotNull() & (F.size("pay_category_ids") > 0))
        .groupBy("user_id", _utc_second(F.col("action_ts")).alias("second"))
        .agg(F.count(F.lit(1)).alias("payments"))
        .withColumn("block", block)
    )
    order = Window.partitionBy("user_id", "block").orderBy("second", "payments")  # clicks have 0 payments: first
    credited = (
        seen.unionByName(paid, allowMissingColumns=True)
        .withColumn("click", F.last("click", ignorenulls=True).over(order))
        .where((F.col("payments") > 0) & (F.col("second") * 1000 - F.col("click.ms") <= window_ms))
        .groupBy(F.bitwise_not("click.ad").alias("ad_id"), "user_id")
        .agg(F.sum("payments").alias("payments"))
        .groupBy("ad_id")
        .agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("paying_users"))
    )
    counts = distinct.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    none = F.lit(0).cast("long")
    return counts.join(credited, "ad_id", "left").select(
        "ad_id",
        "clicks",
        F.coalesce("payments", none).alias("payments"),
        F.coalesce("paying_users", none).alias("paying_users"),
        (F.coalesce("payments", none) / F.col("clicks")).alias("payments_per_click"),
    )


def search_conversions(actions: DataFrame) -> DataFrame:
    """Per keyword: its searches, and the clicks, orders and payments that followed them.

    An action belongs to the latest search time of its session at or before it, and
    counts once for every distinct keyword searched at that time.  Rows without a
    session id form one session.  The latest search is looked up within the hour, and
    hours pass it on over one row each.
    """
    session = F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit("")).alias("session")
    per_second = actions.groupBy(session, "action_ts").agg(
        F.max(F.when(F.col("search_keyword").isNotNull(), F.col("action_ts"))).alias("search_ts"),
        F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
        F.count_if(F.size("order_category_ids") > 0).alias("orders"),
        F.count_if(F.size("pay_category_ids") > 0).alias("payments"),
    ).withColumn("hour", _floor_div(_utc_second(F.col("action_ts")), 3600))
    within = Window.partitionBy("session", "hour").orderBy("action_ts")
    before = Window.partitionBy("session").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = per_second.groupBy("session", "hour").agg(F.max("search_ts").alias("latest")).select(
        "session", "hour", F.max("latest").over(before).alias("earlier")
    )
    credit = (
        per_second.withColumn("search_ts", F.last("search_ts", ignorenulls=True).over(within))
        .join(hours, ["session", "hour"])
        .groupBy("session", F.coalesce("search_ts", "earlier").alias("action_ts"))
        .agg(*[F.sum(c).alias(c) for c in ("clicks", "orders", "payments")])
    )
    searches = actions.where(F.col("search_keyword").isNotNull()).groupBy(session, "action_ts", "search_keyword").agg(
        F.count(F.lit(1)).alias("searches")
    )
    return searches.join(credit, ["session", "action_ts"]).groupBy("search_keyword").agg(
        *[F.sum(c).alias(c) for c in ("searches", "clicks", "orders", "payments")]
    )
