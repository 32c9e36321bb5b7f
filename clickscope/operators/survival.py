"""When users pay for the first time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_first_payment(actions: DataFrame) -> DataFrame:
    """Share of users who have paid within n days of their first action (Kaplan-Meier estimate).

    Users who have not paid yet count for as long as they were observed: up to the last
    day of ``actions``.  One row for each number of days after which somebody first paid:
    days, at_risk (users observed that long without an earlier payment), payers, paid_share.
    """
    day = F.to_date("action_ts")
    users = actions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(day).alias("entered"), F.max(day).alias("seen"), F.min(F.when(F.size("pay_category_ids") > 0, day)).alias("paid")
    )
    # Users per (entry, payment) day: as many rows as pairs of days, whatever the number of users.
    groups = users.groupBy("entered", "paid").agg(F.count(F.lit(1)).alias("users"), F.max("seen").alias("seen"))
    end = F.max("seen").over(Window.partitionBy())
    spans = groups.withColumn("days", F.datediff(F.coalesce("paid", end), "entered")).groupBy("days").agg(
        F.sum("users").alias("users"), F.sum(F.when(F.col("paid").isNotNull(), F.col("users")).otherwise(0)).alias("payers")
    )
    later = Window.orderBy(F.desc("days"))
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = spans.withColumn("at_risk", F.sum("users").over(later)).where("payers > 0")
    left = F.product(1 - F.col("payers") / F.col("at_risk")).over(earlier)
    return at_risk.select("days", "at_risk", "payers", (1 - left).alias("paid_share"))
