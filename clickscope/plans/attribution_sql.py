"""Reference SQL of the attribution and erasure jobs, for DuckDB over the raw tables."""

from clickscope.plans.session_report_sql import ACTIONS_CTE
from clickscope.plans.streams_sql import CLICKS_CTE

AD_CONVERSIONS_SQL = f"""
WITH {ACTIONS_CTE}, {CLICKS_CTE},
payments AS (
  SELECT row_number() OVER () AS id, user_id, action_ts FROM actions WHERE user_id IS NOT NULL AND len(pay_category_ids) > 0
),
latest AS (
  SELECT p.id, p.user_id, max(c.ts) AS ts
  FROM payments p JOIN clicks c ON c.user_id = p.user_id AND c.ts BETWEEN p.action_ts - INTERVAL 24 HOUR AND p.action_ts
  GROUP BY p.id, p.user_id
),
credited AS (
  SELECT l.id, l.user_id, min(c.ad_id) AS ad_id FROM latest l JOIN clicks c ON c.user_id = l.user_id AND c.ts = l.ts GROUP BY l.id, l.user_id
),
per_ad AS (SELECT ad_id, count(*) AS payments, count(DISTINCT user_id) AS paying_users FROM credited GROUP BY ad_id),
clicked AS (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(payments, 0) AS payments, coalesce(paying_users, 0) AS paying_users,
  coalesce(payments, 0) / clicks AS payments_per_click
FROM clicked LEFT JOIN per_ad USING (ad_id)
"""

SEARCH_CONVERSIONS_SQL = f"""
WITH {ACTIONS_CTE},
rows_ AS (
  SELECT *, coalesce('s' || session_id, '') AS session FROM actions WHERE date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
),
searches AS (
  SELECT session, action_ts, search_keyword, count(*) AS n FROM rows_ WHERE search_keyword IS NOT NULL GROUP BY ALL
),
credit AS (
  SELECT r.session, s.action_ts, count_if(r.click_category_id IS NOT NULL) AS clicks,
    count_if(len(r.order_category_ids) > 0) AS orders, count_if(len(r.pay_category_ids) > 0) AS payments
  FROM rows_ r ASOF JOIN (SELECT DISTINCT session, action_ts FROM searches) s ON r.session = s.session AND r.action_ts >= s.action_ts
  GROUP BY r.session, s.action_ts
)
SELECT search_keyword, sum(n)::BIGINT AS searches, sum(clicks)::BIGINT AS clicks, sum(orders)::BIGINT AS orders, sum(payments)::BIGINT AS payments
FROM searches JOIN credit USING (session, action_ts) GROUP BY search_keyword
"""

ERASE_USERS_SQL = f"""
WITH {CLICKS_CTE},
sessions AS (SELECT DISTINCT session_id FROM user_visit_action WHERE user_id = 100017 AND session_id IS NOT NULL),
removed AS (
  SELECT 'user_info' AS table_name, count(*) AS before, count_if(user_id = 100017) AS gone FROM user_info
  UNION ALL
  SELECT 'user_visit_action', count(*),
    count_if(a.user_id = 100017 OR (a.user_id = -1 AND s.session_id IS NOT NULL))
  FROM user_visit_action a LEFT JOIN sessions s ON a.session_id = s.session_id
  UNION ALL
  SELECT 'ad_click_log', count(*),
    count_if(CASE WHEN v.log_offset IS NOT NULL THEN v.user_id = 100017 ELSE regexp_matches(l.value, '(^|[^0-9])100017([^0-9]|$)') END)
  FROM ad_click_log l LEFT JOIN (SELECT DISTINCT log_partition, log_offset, user_id FROM valid) v
    ON l.log_partition = v.log_partition AND l.log_offset = v.log_offset
)
SELECT table_name, before AS rows_before, gone::BIGINT AS rows_removed, (before - gone)::BIGINT AS rows_left FROM removed
"""
