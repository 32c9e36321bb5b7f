"""Cross-selling rules between the categories that sessions order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage


def order_baskets(actions: DataFrame) -> DataFrame:
    """(session_id, items): the distinct categories that each session ordered; sessions without orders have no row."""
    ordered = actions.select("session_id", F.explode("order_category_ids").alias("category_id")).distinct()
    return ordered.groupBy("session_id").agg(F.collect_set("category_id").alias("items"))


def category_order_rules(actions: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Rules "sessions that order all of ``antecedent`` also order ``consequent``", with their measures.

    ``support`` is the share of all baskets that hold both sides, ``confidence`` their
    share among baskets with the antecedent, ``lift`` the confidence over the
    consequent's own share.  Rules that just reach a minimum are included.
    """
    baskets = cut_lineage(order_baskets(actions))
    n = baskets.count()
    # Mined slightly below the minimum, as rounding it to a basket count could lose rules that just reach it.
    miner = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence)
    rules = miner.fit(baskets).associationRules
    return rules.where(F.col("support") >= min_support).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.round(F.col("support") * n).cast("long").alias("sessions"),
        "support",
        "confidence",
        "lift",
    )
