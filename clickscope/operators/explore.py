"""Inspection outputs of a session report: samples and top-k rankings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.times import time_key
from clickscope.storage import cut_lineage

# Sessions are ordered for sampling by a 64-bit seeded hash; its top bits bucket
# the order so that the cut within each start hour is found without sorting
# an hour's sessions in one task.
_HASH_BUCKET_SHIFT = 48


def distinct_cohort_sessions(cohort: DataFrame) -> DataFrame:
    """Each cohort session once, whatever the number of owner profile rows."""
    return cohort.select("session_id", "user_id", "start_time", "end_time", "visit_length", "step_length",
                         "search_keywords", "click_category_ids").dropDuplicates(["session_id"])


def session_random_extract(cohort: DataFrame, taskid: str, pct: float = 10.0, seed: int = 0) -> DataFrame:
    """From each start hour with n cohort sessions, exactly ceil(n * pct / 100) sessions.

    The choice is the sessions with the smallest seeded hash of their id (ties
    by id), so the same parameters and input always give the same sample.  The
    cut per hour is exact: hash buckets below the cut are taken whole, and only
    the one bucket that holds the cut is ranked, so no task ever sorts a whole
    hour.
    """
    if not 0 <= pct <= 100:
        raise ValueError("pct must be between 0 and 100")
    share = Fraction(str(pct)) / 100  # exact, unlike a binary floating-point product
    sessions = cut_lineage(  # read for the counts and for the choice
        distinct_cohort_sessions(cohort)
        .select(
            "session_id",
            "start_time",
            "search_keywords",
            "click_category_ids",
            time_key(F.col("start_time"), "hour").alias("hour"),
            F.xxhash64(F.lit(int(seed)), F.col("session_id")).alias("h"),
        )
        .withColumn("b", F.shiftright(F.col("h"), _HASH_BUCKET_SHIFT))
    )
    per_bucket = sessions.groupBy("hour", "b").agg(F.count(F.lit(1)).alias("cnt"))
    hour_w = Window.partitionBy("hour")
    cum_w = hour_w.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        per_bucket.withColumn("n", F.sum("cnt").over(hour_w))
        .withColumn("before", F.coalesce(F.sum("cnt").over(cum_w), F.lit(0)))
        .withColumn("k", F.expr(f"(n * {share.numerator} + {share.denominator - 1}) div {share.denominator}"))
        .withColumn("take", F.least(F.col("cnt"), F.greatest(F.col("k") - F.col("before"), F.lit(0))))
        .where(F.col("take") > 0)
        .select("hour", "b", "cnt", "take")
    )
    marked = sessions.join(cuts, on=["hour", "b"], how="inner")
    whole = marked.where(F.col("take") == F.col("cnt"))
    partial = marked.where(F.col("take") < F.col("cnt"))
    rank_w = Window.partitionBy("hour", "b").orderBy("h", "session_id")
    partial = partial.withColumn("r", F.row_number().over(rank_w)).where(F.col("r") <= F.col("take")).drop("r")
    chosen = whole.unionByName(partial)
    return chosen.select(
        F.lit(taskid).alias("taskid"),
        F.col("session_id").alias("sessionid"),
        F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("startTime"),
        F.array_join("search_keywords", ",").alias("searchKeywords"),
        F.array_join(F.transform("click_category_ids", lambda x: x.cast("string")), ",").alias("clickCategoryIds"),
    )


def session_detail(actions: DataFrame, sample: DataFrame, taskid: str) -> DataFrame:
    """Every in-range action of the sampled sessions."""
    chosen = sample.select(F.col("sessionid").alias("session_id"))
    rows = actions.join(chosen, on=actions["session_id"].eqNullSafe(chosen["session_id"]), how="left_semi")
    return rows.select(
        F.lit(taskid).alias("taskid"),
        F.col("user_id").alias("userid"),
        F.col("session_id").alias("sessionid"),
        F.col("page_id").alias("pageid"),
        F.date_format("action_ts", "yyyy-MM-dd HH:mm:ss").alias("actionTime"),
        F.col("search_keyword").alias("searchKeyword"),
        F.col("click_category_id").alias("clickCategoryId"),
        F.col("click_product_id").alias("clickProductId"),
        F.array_join(F.transform("order_category_ids", lambda x: x.cast("string")), ",").alias("orderCategoryIds"),
        F.array_join(F.transform("order_product_ids", lambda x: x.cast("string")), ",").alias("orderProductIds"),
        F.array_join(F.transform("pay_category_ids", lambda x: x.cast("string")), ",").alias("payCategoryIds"),
        F.array_join(F.transform("pay_product_ids", lambda x: x.cast("string")), ",").alias("payProductIds"),
    )


def cohort_actions(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Actions whose session is in the cohort (each session once; NULL id matches NULL)."""
    ids = cohort.select("session_id").distinct()
    return actions.join(ids, on=actions["session_id"].eqNullSafe(ids["session_id"]), how="left_semi")


def category_events(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per (action, category, kind): a click, or each distinct ordered or paid id.

    ``keep`` names action columns carried onto every event row.
    """
    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit(1).alias("k"))),
    ).otherwise(F.array().cast("array<struct<category_id:bigint,k:int>>"))
    order = F.transform(F.array_distinct("order_category_ids"), lambda x: F.struct(x.alias("category_id"), F.lit(2).alias("k")))
    pay = F.transform(F.array_distinct("pay_category_ids"), lambda x: F.struct(x.alias("category_id"), F.lit(3).alias("k")))
    return actions.select(*keep, F.inline(F.concat(click, order, pay)))


def _kind_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    k = F.col("k")
    return events.groupBy(*keys).agg(
        F.count_if(k == 1).alias("click_count"),
        F.count_if(k == 2).alias("order_count"),
        F.count_if(k == 3).alias("pay_count"),
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category id (partial counts per task)."""
    return _kind_counts(category_events(actions), ["category_id"])


def category_session_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per (category, session): both top-10 rankings
    derive from this one table, so the actions are read once for the two."""
    return _kind_counts(category_events(actions, "session_id"), ["category_id", "session_id"])


def counts_by_category(category_sessions: DataFrame) -> DataFrame:
    """Per-category totals of a ``category_session_counts`` table."""
    return category_sessions.groupBy("category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("click_count", "order_count", "pay_count")]
    )


def top10_categories(actions: DataFrame, taskid: str) -> DataFrame:
    """The ten categories with most clicks, then orders, then payments (ties by id)."""
    return top10_of_counts(category_counts(actions), taskid)


def top10_of_counts(counts: DataFrame, taskid: str) -> DataFrame:
    """The ten rows of per-category counts with most clicks, then orders, then payments (ties by id)."""
    top = counts.orderBy(
        F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(), F.col("category_id").asc()
    ).limit(10)
    return top.select(
        F.lit(taskid).alias("taskid"),
        F.col("category_id").alias("categoryid"),
        F.col("click_count").alias("clickCount"),
        F.col("order_count").alias("orderCount"),
        F.col("pay_count").alias("payCount"),
    )


def top10_sessions(category_sessions: DataFrame, top_categories: DataFrame, taskid: str) -> DataFrame:
    """For each given category, the ten sessions with most clicks on it.

    ``category_sessions`` holds click counts per (category, session), as made
    by ``category_session_counts``.  Ties are broken by session id, a session
    without an id ranking last.

    The category list has at most ten rows, so it is broadcast.  The per-category
    ranking is a ``row_number() <= 10`` filter, which Spark evaluates as a
    partial top-10 on the map side before the exchange.
    """
    cats = F.broadcast(top_categories.select(F.col("categoryid").alias("category_id")))
    clicks = category_sessions.join(cats, on="category_id", how="inner").where(F.col("click_count") > 0)
    w = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id").asc_nulls_last())
    return (
        clicks.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= 10)
        .select(
            F.lit(taskid).alias("taskid"),
            F.col("category_id").alias("categoryid"),
            F.col("session_id").alias("sessionid"),
            F.col("click_count").alias("clickCount"),
        )
    )


def cohort_top_keywords(cohort: DataFrame, k: int = 10) -> DataFrame:
    """The k keywords searched by most cohort sessions (ties in code-point order)."""
    per_keyword = (
        distinct_cohort_sessions(cohort)
        .select(F.explode("search_keywords").alias("search_keyword"))
        .groupBy("search_keyword")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    top = per_keyword.orderBy(F.col("sessions").desc(), F.col("search_keyword").asc()).limit(int(k))
    w = Window.orderBy(F.col("sessions").desc(), F.col("search_keyword").asc())
    return top.select(F.row_number().over(w).alias("rank"), "search_keyword", "sessions")


def session_start_hour_counts(cohort: DataFrame) -> DataFrame:
    """Distinct cohort sessions per start hour ``yyyy-MM-dd_HH``."""
    return (
        distinct_cohort_sessions(cohort)
        .groupBy(time_key(F.col("start_time"), "hour").alias("start_hour"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


