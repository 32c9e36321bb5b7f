"""Sessions: all actions that share a site-given ``session_id``.

There is no inactivity-gap sessionisation here; ``session_gap_split`` exposes
gaps separately.  Rows with a NULL ``session_id`` form one session with a NULL id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.times import seconds_between


def session_summary_by(actions: DataFrame, keys: list[str]) -> DataFrame:
    """``session_summary`` with extra grouping ``keys`` before ``session_id``.

    Grouping by ``date`` as well cuts sessions at midnight, as a daily run sees them.
    """
    return (
        actions.groupBy(*keys, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_ts").alias("start_time"),
            F.max("action_ts").alias("end_time"),
            F.count(F.lit(1)).alias("step_length"),
            F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
            F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        )
        .select(
            *keys,
            "session_id",
            "user_id",
            "start_time",
            "end_time",
            seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_length"),
            "step_length",
            "search_keywords",
            "click_category_ids",
        )
    )


def merge_summaries(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Summaries per ``keys`` and session from summaries of the sessions' parts, such as their days."""
    distinct = lambda lists: F.array_sort(F.array_distinct(F.flatten(F.collect_list(lists)))).alias(lists)
    merged = parts.groupBy(*keys, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("step_length").alias("step_length"),
        distinct("search_keywords"),
        distinct("click_category_ids"),
    )
    return merged.withColumn("visit_length", seconds_between(F.col("start_time"), F.col("end_time")))


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session of canonical actions.

    Owner = smallest non-NULL user id; start/end = earliest/latest action time;
    visit_length = whole seconds between them; step_length = rows, repeats
    included; distinct keywords (code-point order) and clicked categories
    (ascending).  A single aggregate: partial aggregation on the map side, then
    one exchange on ``session_id``, so a hot session costs no more than a cold one.
    """
    return session_summary_by(actions, [])


def session_keywords(actions: DataFrame) -> DataFrame:
    """Distinct non-empty search keywords of each session, code-point order."""
    return actions.groupBy("session_id").agg(
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords")
    )


def session_categories(actions: DataFrame) -> DataFrame:
    """Distinct clicked category ids of each session, ascending."""
    return actions.groupBy("session_id").agg(
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids")
    )


def sessions_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with their owner's age, profession, city and sex (inner join).

    Sessions without an owner or with an unknown owner drop out; an owner with k
    profile rows yields k rows per session.  No join hint: Catalyst broadcasts
    the profile side when its measured size is under the broadcast threshold and
    AQE splits a hot owner's partition otherwise.
    """
    profile = users.select("user_id", "age", "professional", "city", "sex")
    return sessions.join(profile, on="user_id", how="inner").select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        "visit_length",
        "step_length",
        "search_keywords",
        "click_category_ids",
        "age",
        "professional",
        "city",
        "sex",
    )
