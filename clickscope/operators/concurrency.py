"""How many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400


def _second_of_day(ts: str) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def peak_concurrent_sessions(actions: DataFrame) -> DataFrame:
    """Per day: the most sessions open in one same second, and the first second with that many.

    A session is open from its first to its last action, both seconds included, on every
    day that it touches.  Sessions are cut at midnight, and openings and closings are
    summed per second before they are put in order, so a day is at most 86,400 rows.
    """
    spans = actions.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("action_ts").alias("start_time"), F.max("action_ts").alias("end_time")
    )
    first, last = F.to_date("start_time"), F.to_date("end_time")
    days = spans.select("start_time", "end_time", F.explode(F.sequence(first, last)).alias("day")).select(
        "day",
        F.when(F.col("day") == first, _second_of_day("start_time")).otherwise(0).alias("opens"),
        F.when(F.col("day") == last, _second_of_day("end_time") + 1).otherwise(_DAY).alias("closes"),
    )
    changes = days.select("day", F.explode(F.array(
        F.struct(F.col("opens").alias("second"), F.lit(1).alias("change")), F.struct(F.col("closes").alias("second"), F.lit(-1).alias("change"))
    )).alias("c")).groupBy("day", "c.second").agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    peak = F.max(F.struct("open", (-F.col("second")).alias("earliest"))).alias("peak")
    return changes.withColumn("open", running).groupBy("day").agg(peak).select(
        "day",
        F.col("peak.open").alias("peak_sessions"),
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.earliest"))).alias("peak_time"),
    )
