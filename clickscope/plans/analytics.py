"""Named batch jobs over actions, profiles and the catalogue.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame; date-ranged jobs
default to September 2019, like the scheduled session report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import (
    activity, ad_paths, approx, attribution, concurrency, daily_users, erasure, page_paths, pages, products, quality, spelling, survival,
)
from clickscope.operators import cohort as cohort_ops
from clickscope.operators import normalize as norm
from clickscope.operators import sessions as sess
from clickscope.params import check_day
from clickscope.plans import common
from clickscope.sources.tables import read_table, scan_actions
from clickscope.storage import run_dir
from clickscope.streaming.ad_clicks import valid_clicks

START = "2019-09-01"
END = "2019-09-30"
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


# Typing and scans -----------------------------------------------------------

def scan_actions_job(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    """Raw actions filed under the inclusive date range, columns unchanged."""
    return scan_actions(common.raw_actions(spark, data_dir), start_date, end_date)


def scan_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.users(spark, data_dir)


def normalize_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed actions; rows that cannot be typed go to a quarantine table first."""
    quarantine_actions(spark, data_dir, out_dir)
    return common.all_actions(spark, data_dir)


def quarantine_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the untypable rows to the quarantine table of ``out_dir`` (default: of this run) and read it."""
    path = f"{out_dir or run_dir(spark, 'quarantine')}/quarantine_actions"
    norm.quarantine_actions(common.raw_actions(spark, data_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def actions_for_relative_day(
    spark: SparkSession, data_dir: str, as_of: str | _dt.date | None = None, days_back: int = 0
) -> DataFrame:
    """Actions filed ``days_back`` days before ``as_of`` (default: today); the raw scan is pruned to that day."""
    if as_of is None:
        as_of = spark.range(1).select(F.current_date()).first()[0]
    day = (_dt.date.fromisoformat(check_day(as_of, "as_of")) - _dt.timedelta(days=int(days_back))).isoformat()
    return norm.actions_for_relative_day(common.actions_in_range(spark, data_dir, day, day), as_of, days_back)


def actions_of_replayed_day(spark: SparkSession, data_dir: str, as_of: str = "2019-09-15") -> DataFrame:
    """What the daily run of ``as_of`` selected: the actions of the day before."""
    return actions_for_relative_day(spark, data_dir, as_of, days_back=1)


def actions_in_time_range(
    spark: SparkSession, data_dir: str, lo: str = "2019-09-10 08:00:00", hi: str = "2019-09-12 20:00:00"
) -> DataFrame:
    """Actions between two times.  Time texts sort by their day, so the scan is pruned to the days in question."""
    after = (_dt.date.fromisoformat(str(hi)[:10]) + _dt.timedelta(days=1)).isoformat()
    raw = common.raw_actions(spark, data_dir).where((F.col("action_time") >= str(lo)[:10]) & (F.col("action_time") < after))
    return norm.actions_in_time_range(norm.normalize_actions(raw), lo, hi)


def actions_by_time_key(spark: SparkSession, data_dir: str, granularity: str = "hour") -> DataFrame:
    return norm.actions_by_time_key(common.all_actions(spark, data_dir), granularity)


# Sessions and cohort parts ----------------------------------------------------

def session_summary(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return common.sessions_in_range(spark, data_dir, start_date, end_date)


def session_keywords(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return sess.session_keywords(common.actions_in_range(spark, data_dir, start_date, end_date))


def session_categories(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return sess.session_categories(common.actions_in_range(spark, data_dir, start_date, end_date))


def sessions_with_users(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return sess.sessions_with_users(common.sessions_in_range(spark, data_dir, start_date, end_date), common.users(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_with_users(spark, data_dir)


def filter_age_range(spark: SparkSession, data_dir: str, start_age: int | None = 20, end_age: int | None = 50) -> DataFrame:
    return cohort_ops.filter_age_range(_enriched(spark, data_dir), start_age, end_age)


def filter_professionals(spark: SparkSession, data_dir: str, professionals: str = "engineer,teacher,clerk") -> DataFrame:
    return cohort_ops.filter_professionals(_enriched(spark, data_dir), professionals)


def filter_cities(spark: SparkSession, data_dir: str, cities: str = "Norhaven,Miraval,Pennick") -> DataFrame:
    return cohort_ops.filter_cities(_enriched(spark, data_dir), cities)


def filter_sex(spark: SparkSession, data_dir: str, sex: str = "female") -> DataFrame:
    return cohort_ops.filter_sex(_enriched(spark, data_dir), sex)


def filter_keywords(spark: SparkSession, data_dir: str, keywords: str = "air fryer,sunscreen,winter jacket") -> DataFrame:
    return cohort_ops.filter_keywords(_enriched(spark, data_dir), keywords)


def filter_categories(spark: SparkSession, data_dir: str, category_ids: str = "7,53,120") -> DataFrame:
    return cohort_ops.filter_categories(_enriched(spark, data_dir), category_ids)


# Activity ---------------------------------------------------------------------

def category_action_counts(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return activity.category_action_counts(common.actions_in_range(spark, data_dir, start_date, end_date))


def category_conversion_rates(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return activity.category_conversion_rates(common.actions_in_range(spark, data_dir, start_date, end_date))


def keyword_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.keyword_search_counts(common.all_actions(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(common.all_actions(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity_summary(common.all_actions(spark, data_dir))


def session_action_funnel(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return activity.session_action_funnel(common.actions_in_range(spark, data_dir, start_date, end_date))


def category_co_click(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return activity.category_co_click(session_categories(spark, data_dir, start_date, end_date))


def top_products_per_category(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return activity.top_products_per_category(common.actions_in_range(spark, data_dir, start_date, end_date))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_retention(common.all_actions(spark, data_dir))


def session_gap_split(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    return activity.session_gap_split(common.all_actions(spark, data_dir), gap_minutes)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sessions open at the same moment on each day, and when."""
    return concurrency.peak_concurrent_sessions(common.all_actions(spark, data_dir))


def time_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users who have paid within n days of their first action."""
    return survival.time_to_first_payment(common.all_actions(spark, data_dir))


def keyword_spelling_groups(spark: SparkSession, data_dir: str, min_ratio: float = 10) -> DataFrame:
    """Every search keyword with the spelling that most searches use for it."""
    return spelling.keyword_spelling_groups(common.all_actions(spark, data_dir), min_ratio)


# Attribution and erasure ------------------------------------------------------

def ad_conversions(spark: SparkSession, data_dir: str, window_hours: float = 24) -> DataFrame:
    """Clicks of every ad and the payments credited to it as its users' last click."""
    clicks = valid_clicks(read_table(spark, data_dir, "ad_click_log"))
    return attribution.ad_conversions(clicks, common.all_actions(spark, data_dir), window_hours)


def ad_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad's share in the payments that follow whole paths of ad clicks."""
    clicks = valid_clicks(read_table(spark, data_dir, "ad_click_log"))
    return ad_paths.ad_path_attribution(clicks, common.all_actions(spark, data_dir))


def search_conversions(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    """What sessions clicked, ordered and paid after searching each keyword."""
    return attribution.search_conversions(common.actions_in_range(spark, data_dir, start_date, end_date))


def erase_users(spark: SparkSession, data_dir: str, user_ids: int | tuple[int, ...] = 100017, out_dir: str | None = None) -> DataFrame:
    """Write all three tables that know users without the given ones; return how many rows went.

    The cleaned tables lie in ``out_dir`` (default: a new folder) under their own names.
    """
    ids, out = erasure.check_user_ids(user_ids), (out_dir or run_dir(spark, "erase_users")).rstrip("/")
    steps = {
        "user_info": erasure.users_without,
        "user_visit_action": erasure.actions_without,
        "ad_click_log": erasure.ad_clicks_without,
    }
    counts = []
    for name, step in steps.items():
        table = read_table(spark, data_dir, name)
        step(table, ids).write.parquet(f"{out}/{name}.parquet")
        before, left = table.count(), read_table(spark, out, name).count()
        counts.append((name, before, before - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long, rows_left long")


# Page flows -------------------------------------------------------------------

def page_conversion(
    spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END, target_page_flow: tuple[int, ...] = DEFAULT_FLOW
) -> DataFrame:
    return pages.page_conversion(common.actions_in_range(spark, data_dir, start_date, end_date), tuple(target_page_flow))


def page_transition_counts(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return pages.page_transition_counts(common.actions_in_range(spark, data_dir, start_date, end_date))


def page_flow_funnel(
    spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END, target_page_flow: tuple[int, ...] = DEFAULT_FLOW
) -> DataFrame:
    return pages.page_flow_funnel(common.actions_in_range(spark, data_dir, start_date, end_date), tuple(target_page_flow))


def page_flow_funnel_by_day(
    spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END, target_page_flow: tuple[int, ...] = DEFAULT_FLOW
) -> DataFrame:
    return pages.page_flow_funnel_by_day(common.actions_in_range(spark, data_dir, start_date, end_date), tuple(target_page_flow))


def frequent_page_paths(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END, min_support: float = 0.2) -> DataFrame:
    """Ordered page paths that at least ``min_support`` of the sessions share."""
    return page_paths.frequent_page_paths(common.actions_in_range(spark, data_dir, start_date, end_date), min_support)


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_transition_rank(common.all_actions(spark, data_dir))


# Data quality -------------------------------------------------------------------

def repeated_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_actions(common.raw_actions(spark, data_dir))


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_actions(common.all_actions(spark, data_dir))


def sessions_cut_by_range(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return quality.sessions_cut_by_range(common.all_actions(spark, data_dir), check_day(start_date, "start_date"), check_day(end_date, "end_date"))


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_users(common.users(spark, data_dir))


def orphan_sessions(spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END) -> DataFrame:
    return quality.orphan_sessions(common.sessions_in_range(spark, data_dir, start_date, end_date), common.users(spark, data_dir))


def unknown_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_product_clicks(common.all_actions(spark, data_dir), read_table(spark, data_dir, "product_info"))


def product_clicks_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    status = products.product_status(read_table(spark, data_dir, "product_info"))
    return quality.product_clicks_by_status(common.all_actions(spark, data_dir), status)


# Catalogue and legacy export ---------------------------------------------------------

def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_status(read_table(spark, data_dir, "product_info"))


def unpack_session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.unpack_session_records(read_table(spark, data_dir, "packed_sessions"))


# Bounded-error summaries ---------------------------------------------------------------

def approx_distinct_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users_by_day(common.all_actions(spark, data_dir))


def distinct_users_any_range(
    spark: SparkSession, data_dir: str,
    ranges: tuple[tuple[str, str], ...] = (("2019-09-01", "2019-09-07"), ("2019-09-01", "2019-09-30"), ("2019-08-26", "2019-10-06")),
    out_dir: str | None = None,
) -> DataFrame:
    """Take the actions into the daily summaries of ``out_dir`` (default: new ones), then answer from those."""
    daily_users.check_ranges(ranges)
    path = f"{out_dir or run_dir(spark, 'distinct_users_any_range')}/daily_users"
    daily_users.add_daily_users(common.all_actions(spark, data_dir), path)
    return daily_users.distinct_users_any_range(spark, path, ranges)


def approx_visit_length_quantiles(
    spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END,
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
) -> DataFrame:
    return approx.approx_visit_length_quantiles(common.sessions_in_range(spark, data_dir, start_date, end_date), probabilities)


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return approx.approx_top_keywords(common.all_actions(spark, data_dir), k)


# Learned models -------------------------------------------------------------------------

def user_behavior_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    from clickscope.operators import models

    return models.user_behavior_clusters(common.all_actions(spark, data_dir), common.users(spark, data_dir), k)


def category_order_rules(
    spark: SparkSession, data_dir: str, start_date: str = START, end_date: str = END, min_support: float = 0.01, min_confidence: float = 0.1
) -> DataFrame:
    """Which category sessions also order when they order a given set of categories."""
    from clickscope.operators import baskets

    return baskets.category_order_rules(common.actions_in_range(spark, data_dir, start_date, end_date), min_support, min_confidence)


def pay_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from clickscope.operators import models

    return models.pay_propensity_model(common.all_actions(spark, data_dir), common.users(spark, data_dir))


def category_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from clickscope.operators import models

    return models.category_recommendations(common.all_actions(spark, data_dir), k)
