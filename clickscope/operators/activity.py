"""Activity reports over canonical actions: categories, keywords, users, days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.times import seconds_between
from clickscope.operators.explore import category_counts
from clickscope.storage import cut_lineage


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category id occurring in ``actions``."""
    return category_counts(actions)


def category_conversion_rates(actions: DataFrame) -> DataFrame:
    """Category counts plus orders per click and payments per order (NULL over 0)."""
    counts = category_counts(actions)
    return counts.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.col("click_count")).alias("order_per_click"),
        F.try_divide(F.col("pay_count").cast("double"), F.col("order_count")).alias("pay_per_order"),
    )


def keyword_search_counts(actions: DataFrame) -> DataFrame:
    """Searches and distinct searching sessions per (day of action, exact keyword)."""
    return (
        actions.where(F.col("search_keyword").isNotNull())
        .groupBy(F.to_date("action_ts").alias("day"), "search_keyword")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions"))
    )


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Distinct users, distinct sessions, actions and anonymous actions per day of action."""
    return actions.groupBy(F.to_date("action_ts").alias("day")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_actions"),
    )


def user_activity_summary(actions: DataFrame) -> DataFrame:
    """Per-user profile: sessions, actions, first and last action, and counts per kind."""
    return (
        actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("actions"),
            F.min("action_ts").alias("first_ts"),
            F.max("action_ts").alias("last_ts"),
            F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
            F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
            F.count_if(F.size("order_category_ids") > 0).alias("orders"),
            F.count_if(F.size("pay_category_ids") > 0).alias("payments"),
        )
    )


def session_action_funnel(actions: DataFrame) -> DataFrame:
    """Per day of session start: sessions, and those that searched, clicked, ordered, paid."""
    per_session = actions.groupBy("session_id").agg(
        F.min("action_ts").alias("start_time"),
        F.max(F.col("search_keyword").isNotNull().cast("int")).alias("s"),
        F.max(F.col("click_category_id").isNotNull().cast("int")).alias("c"),
        F.max((F.size("order_category_ids") > 0).cast("int")).alias("o"),
        F.max((F.size("pay_category_ids") > 0).cast("int")).alias("p"),
    )
    return per_session.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("s").cast("bigint").alias("with_search"),
        F.sum("c").cast("bigint").alias("with_click"),
        F.sum("o").cast("bigint").alias("with_order"),
        F.sum("p").cast("bigint").alias("with_payment"),
    )


def category_co_click(session_categories: DataFrame) -> DataFrame:
    """Sessions sharing each pair of clicked categories ``a < b``.

    Sessions are first counted per distinct category list, so a popular list
    (for instance the scripted account's) is expanded into pairs once, with a
    weight, rather than once per session.
    """
    lists = (
        session_categories.where(F.size("click_category_ids") > 1)
        .groupBy("click_category_ids")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    pairs = F.flatten(
        F.transform(
            F.col("click_category_ids"),
            lambda a, i: F.transform(
                F.slice(F.col("click_category_ids"), i + 2, F.size("click_category_ids") - i - 1),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    return (
        lists.select(F.explode(pairs).alias("pair"), "w")
        .groupBy(F.col("pair.category_a").alias("category_a"), F.col("pair.category_b").alias("category_b"))
        .agg(F.sum("w").cast("bigint").alias("sessions"))
    )


def top_products_per_category(actions: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked products of each clicked category (ties by product id).

    ``row_number() <= k`` lets Spark keep a partial top-k per task before the
    exchange, so a hot category does not ship all its products.
    """
    clicks = (
        actions.where(F.col("click_category_id").isNotNull() & F.col("click_product_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy(F.col("clicks").desc(), F.col("product_id").asc())
    return (
        clicks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select("category_id", "rank", "product_id", "clicks")
    )


def user_retention(actions: DataFrame, days: int = 7) -> DataFrame:
    """Users first active on each day, and how many are active 1..days later.

    Works on distinct (user, day) pairs; every first day has a row for each
    offset 0..days, 0 when nobody returned.
    """
    days_active = actions.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("action_ts").alias("day")).distinct()
    active = cut_lineage(days_active)  # read three times below
    first = active.groupBy("user_id").agg(F.min("day").alias("first_day"))
    returns = (
        active.join(first, "user_id")
        .withColumn("day_offset", F.datediff("day", "first_day"))
        .where(F.col("day_offset").between(0, int(days)))
        .groupBy("first_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    grid = first.select("first_day").distinct().select(
        "first_day", F.explode(F.sequence(F.lit(0), F.lit(int(days)))).alias("day_offset")
    )
    return grid.join(returns, ["first_day", "day_offset"], "left").select(
        "first_day", F.col("day_offset").cast("int").alias("day_offset"), F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )


def session_gap_split(actions: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Parts of each session separated by inactivity longer than ``gap_minutes``.

    Rows are first counted per (session, time), then ordered in two levels so
    that no task orders a whole session.  Within each (session, hour) an
    ordered window finds the gaps and cuts the hour into pieces.  A per-hour
    summary (first and last time, gaps inside), ordered over the session's
    hours with one row per hour, links each hour to the one before and gives
    the part number at the start of every hour.  Pieces, about as many as the
    parts returned, are written once, so both levels read them without
    scanning the actions again.
    """
    gap_seconds = F.lit(float(gap_minutes) * 60.0)
    points = actions.groupBy("session_id", "action_ts").agg(F.count(F.lit(1)).alias("c")).withColumn(
        "hour", F.date_trunc("hour", F.col("action_ts"))
    )
    in_hour = Window.partitionBy("session_id", "hour").orderBy("action_ts")
    prev = F.lag("action_ts").over(in_hour)
    gapped = points.withColumn("gap", F.when(seconds_between(prev, F.col("action_ts")) > gap_seconds, 1).otherwise(0))
    gapped = gapped.withColumn("within", F.sum("gap").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut_lineage(
        gapped.groupBy("session_id", "hour", "within").agg(
            F.min("action_ts").alias("start_time"), F.max("action_ts").alias("end_time"), F.sum("c").alias("actions")
        )
    )
    hours = pieces.groupBy("session_id", "hour").agg(
        F.min("start_time").alias("first_ts"), F.max("end_time").alias("last_ts"), F.max("within").alias("hour_gaps")
    )
    over_hours = Window.partitionBy("session_id").orderBy("hour")
    opens = F.when(seconds_between(F.lag("last_ts").over(over_hours), F.col("first_ts")) > gap_seconds, 1).otherwise(0)
    hours = hours.withColumn("opens", opens).withColumn(
        "start_part",
        F.coalesce(F.sum(F.col("opens") + F.col("hour_gaps")).over(over_hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        + F.col("opens")
        + 1,
    )
    starts = hours.select(F.col("session_id").alias("h_session"), F.col("hour").alias("h_hour"), "start_part")
    joined = pieces.join(
        starts, pieces["session_id"].eqNullSafe(starts["h_session"]) & pieces["hour"].eqNullSafe(starts["h_hour"])
    )
    parts = joined.select(
        "session_id", "start_time", "end_time", "actions", (F.col("start_part") + F.col("within")).cast("int").alias("part")
    )
    return parts.groupBy("session_id", "part").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("actions").cast("bigint").alias("actions"),
    )
