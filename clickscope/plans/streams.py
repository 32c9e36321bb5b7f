"""Named streaming jobs: each runs its query over the files available now and
returns the final result read back from its sink.

Queries resume from their checkpoint under ``out_dir`` (by default a folder
keyed by the data folder and parameters under ``spark.checkpoint.dir``), so
running a job again continues where it stopped and yields the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickscope.params import TaskParams
from clickscope.plans import common
from clickscope.plans.session_report import _params
from clickscope.storage import job_dir
from clickscope.streaming import actions as live_actions
from clickscope.streaming import ad_clicks as ads
from clickscope.streaming import conversions, order_alerts
from clickscope.streaming.common import file_stream, read_upsert_log, run_to_end, session_setting

# Dates whose files one task of the ingestion writes side by side; only rows of further dates are sorted.
_OPEN_DATES = 100


def _dir(spark: SparkSession, out_dir: str | None, job: str, *key: object) -> str:
    return out_dir.rstrip("/") if out_dir else job_dir(spark, job, *key)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, data_dir, "ad_click_log")


def _raw_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, data_dir, "user_visit_action")


def read_ad_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed clicks of the message log read as a stream; malformed messages go to ``rejects``."""
    out = _dir(spark, out_dir, "read_ad_clicks", data_dir)
    run_to_end(*ads.ingest(_log(spark, data_dir), out))
    return ads.read_clicks(spark, out)


def ad_click_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Restart-safe ingestion into a click table and a reject table; returns the click table."""
    out = _dir(spark, out_dir, "ad_click_ingest", data_dir)
    run_to_end(*ads.ingest(_log(spark, data_dir), out))
    return ads.read_clicks(spark, out)


def ad_click_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rejects")


def publish_ad_clicks(spark: SparkSession, data_dir: str, out_dir: str | None = None, sink: str = "parquet") -> DataFrame:
    """Publish the valid clicks as five-field messages and read the messages back."""
    out = _dir(spark, out_dir, "publish_ad_clicks", data_dir, sink)
    clicks = ads.valid_clicks(_log(spark, data_dir))
    query = ads.publish(clicks, sink, out)  # at its fixed interval, until all that is there is out
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("value string").format(sink).load(f"{out}/messages").select("value")


def ad_click_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _dir(spark, out_dir, "ad_click_dedupe", data_dir)
    run_to_end(ads.start_dedupe(_log(spark, data_dir), out))
    return ads.read_dedupe(spark, out)


def ad_click_daily_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _dir(spark, out_dir, "ad_click_daily_counts", data_dir)
    run_to_end(ads.start_daily_counts(_log(spark, data_dir), out))
    schema = "day date, province int, city int, ad_id bigint, clicks bigint"
    return read_upsert_log(spark, f"{out}/daily_counts", ["day", "province", "city", "ad_id"], _schema(spark, schema))


def ad_click_top_ads_by_province(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """Live distinct-click counts per (day, province, ad); the top k per day and province."""
    out = _dir(spark, out_dir, "ad_click_top_ads_by_province", data_dir)
    run_to_end(ads.start_daily_counts(_log(spark, data_dir), out, name="province_counts", keys=("province", "ad_id")))
    counts = read_upsert_log(
        spark, f"{out}/province_counts", ["day", "province", "ad_id"], _schema(spark, "day date, province int, ad_id bigint, clicks bigint")
    )
    return ads.top_ads_by_province(counts, k)


def ad_click_frequent_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: int = 100) -> DataFrame:
    out = _dir(spark, out_dir, "ad_click_frequent_users", data_dir, threshold)
    run_to_end(ads.start_frequent_users(_log(spark, data_dir), out, threshold))
    return read_upsert_log(
        spark, f"{out}/frequent_users", ["day", "user_id", "ad_id"], _schema(spark, "day date, user_id bigint, ad_id bigint, clicks bigint")
    )


def ad_click_minute_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _dir(spark, out_dir, "ad_click_minute_counts", data_dir)
    run_to_end(ads.start_minute_counts(_log(spark, data_dir), out))
    return ads.read_minute_counts(spark, out)


def ad_click_province_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None, slide_minutes: int = 10) -> DataFrame:
    """Distinct clicks per province in one-hour windows, one starting every ``slide_minutes``."""
    out = _dir(spark, out_dir, "ad_click_province_trend", data_dir, slide_minutes)
    run_to_end(ads.start_province_trend(_log(spark, data_dir), out, slide_minutes))
    schema = "window_start timestamp, window_end timestamp, province int, clicks bigint"
    return read_upsert_log(spark, f"{out}/province_trend", ["window_start", "province"], _schema(spark, schema))


def approx_ad_distinct_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _dir(spark, out_dir, "approx_ad_distinct_users", data_dir)
    run_to_end(ads.start_distinct_users_per_ad(_log(spark, data_dir), out))
    return read_upsert_log(spark, f"{out}/ad_distinct_users", ["ad_id"], _schema(spark, "ad_id bigint, est_users bigint"))


def live_ad_conversions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, window_hours: float = 24, max_days_late: int = 7
) -> DataFrame:
    """Each ad click that its user followed with a payment, and the first such payment."""
    out = _dir(spark, out_dir, "live_ad_conversions", data_dir, window_hours, max_days_late)
    run_to_end(conversions.start_ad_conversions(_log(spark, data_dir), _raw_actions(spark, data_dir), out, window_hours, max_days_late))
    return conversions.read_ad_conversions(spark, out)


def unpaid_order_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, minutes: float = 30) -> DataFrame:
    """Orders that their session did not pay within ``minutes``."""
    out = _dir(spark, out_dir, "unpaid_order_alerts", data_dir)
    run_to_end(order_alerts.start_order_alerts(_raw_actions(spark, data_dir), out))
    return order_alerts.read_order_alerts(spark, out, minutes)


def stream_ingest_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed actions ingested from the raw action files, read back from the partitioned table.

    Tasks keep a file open for each date instead of sorting all their rows by date in memory.
    """
    out = _dir(spark, out_dir, "stream_ingest_actions", data_dir)
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(_OPEN_DATES)):
        run_to_end(*live_actions.start_ingest(_raw_actions(spark, data_dir), out))
    return live_actions.read_ingested(spark, out)


def stream_session_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _dir(spark, out_dir, "stream_session_summary", data_dir)
    run_to_end(live_actions.start_session_summary(_raw_actions(spark, data_dir), out))
    return live_actions.read_session_summary(spark, out)


def stream_session_aggr_stat(
    spark: SparkSession, data_dir: str, params: TaskParams | dict | None = None, out_dir: str | None = None
) -> DataFrame:
    params = _params(params)
    out = _dir(spark, out_dir, "stream_session_aggr_stat", data_dir, params)
    run_to_end(live_actions.start_session_report(_raw_actions(spark, data_dir), common.users(spark, data_dir), params, out))
    return live_actions.read_session_report(spark, out)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
