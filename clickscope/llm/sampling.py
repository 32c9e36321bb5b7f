"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, by: str, most: int, *ties: str) -> DataFrame:
    """At most ``most`` rows of each value of ``by``: those with the smallest ``draw``, then ``ties``.

    ``draw`` is a 64-bit hash.  Rows are counted first, and each value only keeps draws
    below a level that about twice the wanted rows meet.  So a value with a third of all
    rows sends no more of them to one task than any other.  Adds ``nth``, from 1.
    """
    sizes = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n")).withColumnRenamed(by, "of")
    level = F.lit(float(2 * most + 100)) / F.col("n")
    # One row per value, fewer than the sample itself, so the sizes can be broadcast.
    likely = rows.join(F.broadcast(sizes), F.col(by) == F.col("of")).where(F.col("draw") / F.lit(2.0**64) + 0.5 <= level).drop("of", "n")
    nth = F.row_number().over(Window.partitionBy(by).orderBy("draw", *ties))
    return likely.withColumn("nth", nth).where(F.col("nth") <= most)
