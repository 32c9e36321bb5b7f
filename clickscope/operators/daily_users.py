"""Distinct users of any range of days, from small stored summaries.

Each load of actions adds one HyperLogLog sketch per day to a table.  Sketches of the
same or different days merge without counting a user twice, so late and repeated
actions need no earlier ones to be read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.params import check_day

# 2**14 registers: a standard error of 0.8 %, and at most 16 KB a day.
PRECISION = 14


def add_daily_users(actions: DataFrame, path: str) -> None:
    """Append the sketches of the days found in ``actions`` to the summaries in ``path``."""
    users = actions.where(F.col("user_id").isNotNull()).groupBy(F.to_date("action_ts").alias("day"))
    users.agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users")).write.mode("append").parquet(path)


def fold_daily_users(spark: SparkSession, path: str, to: str) -> None:
    """Write the summaries of many loads to ``to`` as one sketch per day."""
    spark.read.parquet(path).groupBy("day").agg(F.hll_union_agg("users").alias("users")).write.parquet(to)


def check_ranges(ranges: list[tuple[str, str]]) -> list[tuple[dt.date, dt.date]]:
    days = [tuple(dt.date.fromisoformat(check_day(day, "range day")) for day in r) for r in ranges]
    for start, end in days:
        if end < start:
            raise ValueError(f"range {start} to {end} ends before it starts")
    return sorted(set(days))


def distinct_users_any_range(spark: SparkSession, path: str, ranges: list[tuple[str, str]]) -> DataFrame:
    """(start_day, end_day, est_users) of each distinct range, from the summaries in ``path`` alone."""
    wanted = spark.createDataFrame(check_ranges(ranges), "start_day date, end_day date")
    days = wanted.withColumn("day", F.explode(F.sequence("start_day", "end_day")))
    merged = days.join(spark.read.parquet(path), "day", "left").groupBy("start_day", "end_day").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("start_day", "end_day", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("long").alias("est_users"))
