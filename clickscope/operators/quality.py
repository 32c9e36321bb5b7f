"""Data-quality reports: repeats, late filing, cut sessions, profile and catalogue gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.schemas import RAW_ACTIONS, USERS


def repeated_actions(raw: DataFrame) -> DataFrame:
    """Raw action rows occurring more than once (NULL equals NULL), with their copies.

    Rows are first counted by a hash of theirs, so that tasks keep whole rows only where the hash repeats.
    """
    cols = [f.name for f in RAW_ACTIONS.fields]
    row_hash = F.xxhash64(*cols)
    repeated = raw.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = raw.join(repeated, row_hash == F.col("row_hash"), "left_semi")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_actions(actions: DataFrame) -> DataFrame:
    """Rows per (filed date, action date) pair where the two differ, with the lag in days."""
    return (
        actions.select("date", F.to_date("action_ts").alias("action_date"))
        .where(F.col("date") != F.col("action_date"))
        .groupBy("date", "action_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("date", "action_date", F.datediff("date", "action_date").alias("days_late"), "rows")
    )


def sessions_cut_by_range(actions: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Sessions with rows both inside and outside the inclusive date range."""
    inside = F.col("date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    return (
        actions.groupBy("session_id")
        .agg(F.count_if(inside).alias("rows_in"), F.count_if(~inside).alias("rows_out"))
        .where((F.col("rows_in") > 0) & (F.col("rows_out") > 0))
    )


def duplicate_users(users: DataFrame) -> DataFrame:
    """User ids with several profile rows, and how many distinct rows they have."""
    whole_row = F.struct(*[F.col(f.name) for f in USERS.fields])
    return (
        users.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def orphan_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions the profile join drops: no owner, or an owner without a profile."""
    known = users.select("user_id").distinct()
    return sessions.join(known, "user_id", "left_anti").select(
        "session_id",
        "user_id",
        "step_length",
        F.when(F.col("user_id").isNull(), F.lit("no_owner")).otherwise(F.lit("unknown_user")).alias("reason"),
    )


def _product_clicks(actions: DataFrame) -> DataFrame:
    return (
        actions.where(F.col("click_product_id").isNotNull())
        .groupBy(F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def unknown_product_clicks(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per clicked product id that the catalogue lacks (counted before the join)."""
    return _product_clicks(actions).join(products.select("product_id"), "product_id", "left_anti")


def product_clicks_by_status(actions: DataFrame, product_status: DataFrame) -> DataFrame:
    """Clicks and distinct clicked products per product status; NULL holds unknown products."""
    per_product = _product_clicks(actions).join(product_status.select("product_id", "product_status"), "product_id", "left")
    return per_product.groupBy("product_status").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("products")
    )
