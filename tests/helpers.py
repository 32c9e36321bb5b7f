"""Builders of small raw tables for hand-made cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.schemas import RAW_ACTIONS, USERS


def raw_actions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw action rows; unspecified columns get the marker a real row has for them."""
    defaults = {
        "date": None, "user_id": -1, "session_id": None, "page_id": 0, "action_time": None,
        "search_keyword": None, "click_category_id": -1, "click_product_id": -1,
        "order_category_ids": None, "order_product_ids": None, "pay_category_ids": None,
        "pay_product_ids": None, "city_id": 0,
    }
    full = []
    for r in rows:
        row = dict(defaults, **r)
        if row["date"] is None and row["action_time"]:
            row["date"] = row["action_time"][:10]
        full.append(tuple(row[f.name] for f in RAW_ACTIONS.fields))
    return spark.createDataFrame(full, RAW_ACTIONS)


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Profiles from (user_id, age, professional, city, sex) tuples."""
    full = [(u, f"user{u}", f"name{u}", age, prof, city, sex) for u, age, prof, city, sex in rows]
    return spark.createDataFrame(full, USERS)
