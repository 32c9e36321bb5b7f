"""Bounded-error summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts (1%), which
# keeps estimates well within a 5% relative error.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_by_day(actions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active users per day of action (HyperLogLog++)."""
    return (
        actions.where(F.col("user_id").isNotNull())
        .groupBy(F.to_date("action_ts").alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("est_users"))
    )


def approx_visit_length_quantiles(
    sessions: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of ``visit_length`` (Greenwald-Khanna sketch), one row per p."""
    probs = [float(p) for p in probabilities]
    q = sessions.agg(F.percentile_approx("visit_length", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("visit_length_q"))
    return q.select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("visit_length_q").cast("bigint").alias("visit_length_q")
    )


def approx_top_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The k most-searched exact keywords with their counts.

    Counts are exact (map-side partial counts, one exchange), which meets any
    error bound; the top k are picked with a bounded top-k sort.
    """
    counts = (
        actions.where(F.col("search_keyword").isNotNull())
        .groupBy("search_keyword")
        .agg(F.count(F.lit(1)).alias("est_searches"))
    )
    return counts.orderBy(F.col("est_searches").desc(), F.col("search_keyword").asc()).limit(int(k))
