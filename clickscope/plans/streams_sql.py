"""Reference SQL of the streaming jobs' final results, for DuckDB over the raw tables."""

from clickscope.plans.session_report_sql import ACTIONS_CTE, SESSION_AGGR_STAT_SQL

# Well-formed messages: five unsigned integers separated by single spaces; province and
# city fit 32 bits, the rest 64 bits.
CLICKS_CTE = r"""
parts AS (
  SELECT log_partition, log_offset, ingest_ts, value, string_split(value, ' ') AS f
  FROM ad_click_log
),
checked AS (
  SELECT *, try_cast(f[1] AS BIGINT) AS ts_ms, try_cast(f[2] AS INTEGER) AS province, try_cast(f[3] AS INTEGER) AS city,
    try_cast(f[4] AS BIGINT) AS user_id, try_cast(f[5] AS BIGINT) AS ad_id
  FROM parts
),
valid AS (
  SELECT log_partition, log_offset, make_timestamp(ts_ms * 1000) AS ts, province, city, user_id, ad_id, ingest_ts
  FROM checked
  WHERE regexp_full_match(value, '[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+')
    AND ts_ms IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
    AND ts_ms <= 9223372036854775
),
clicks AS (
  SELECT ts, province, city, user_id, ad_id, count(*)::BIGINT AS deliveries, min(ingest_ts) AS first_ingest_ts,
    CAST(ts AS DATE) AS day
  FROM valid GROUP BY ts, province, city, user_id, ad_id
)"""

READ_AD_CLICKS_SQL = f"""
WITH {CLICKS_CTE}
SELECT log_partition, log_offset, ts, province, city, user_id, ad_id FROM valid
"""

PUBLISH_AD_CLICKS_SQL = f"""
WITH {CLICKS_CTE}
SELECT concat_ws(' ', (epoch_us(ts) // 1000)::VARCHAR, province::VARCHAR, city::VARCHAR, user_id::VARCHAR, ad_id::VARCHAR) AS value
FROM valid
"""

AD_CLICK_DEDUPE_SQL = f"""
WITH {CLICKS_CTE}
SELECT ts, province, city, user_id, ad_id, deliveries, first_ingest_ts FROM clicks
"""

AD_CLICK_DAILY_COUNTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT day, province, city, ad_id, count(*)::BIGINT AS clicks FROM clicks GROUP BY 1, 2, 3, 4
"""

AD_CLICK_TOP_ADS_BY_PROVINCE_SQL = f"""
WITH {CLICKS_CTE},
counts AS (SELECT day, province, ad_id, count(*)::BIGINT AS clicks FROM clicks GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY clicks DESC, ad_id)::INT AS rank FROM counts)
SELECT day, province, rank, ad_id, clicks FROM ranked WHERE rank <= 3
"""

AD_CLICK_FREQUENT_USERS_SQL = f"""
WITH {CLICKS_CTE}
SELECT day, user_id, ad_id, count(*)::BIGINT AS clicks FROM clicks GROUP BY 1, 2, 3 HAVING count(*) >= 100
"""

AD_CLICK_MINUTE_COUNTS_SQL = f"""
WITH {CLICKS_CTE}
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
  ad_id, count(*)::BIGINT AS clicks
FROM clicks WHERE first_ingest_ts <= ts + INTERVAL 1 HOUR GROUP BY 1, 2, 3
"""

STREAM_INGEST_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT * FROM actions
"""

STREAM_SESSION_SUMMARY_SQL = f"""
WITH {ACTIONS_CTE}
SELECT session_id,
  min(user_id) AS user_id,
  min(action_ts) AS start_time,
  max(action_ts) AS end_time,
  date_diff('second', min(action_ts), max(action_ts)) AS visit_length,
  count(*) AS step_length,
  coalesce(list_sort(list_distinct(list(search_keyword))), []::VARCHAR[]) AS search_keywords,
  coalesce(list_sort(list_distinct(list(click_category_id))), []::BIGINT[]) AS click_category_ids
FROM actions GROUP BY session_id
"""

STREAM_SESSION_AGGR_STAT_SQL = SESSION_AGGR_STAT_SQL

ORACLES = {
    "read_ad_clicks": READ_AD_CLICKS_SQL,
    "ad_click_ingest": READ_AD_CLICKS_SQL,
    "publish_ad_clicks": PUBLISH_AD_CLICKS_SQL,
    "ad_click_dedupe": AD_CLICK_DEDUPE_SQL,
    "ad_click_daily_counts": AD_CLICK_DAILY_COUNTS_SQL,
    "ad_click_top_ads_by_province": AD_CLICK_TOP_ADS_BY_PROVINCE_SQL,
    "ad_click_frequent_users": AD_CLICK_FREQUENT_USERS_SQL,
    "ad_click_minute_counts": AD_CLICK_MINUTE_COUNTS_SQL,
    "stream_ingest_actions": STREAM_INGEST_ACTIONS_SQL,
    "stream_session_summary": STREAM_SESSION_SUMMARY_SQL,
    "stream_session_aggr_stat": STREAM_SESSION_AGGR_STAT_SQL,
}
