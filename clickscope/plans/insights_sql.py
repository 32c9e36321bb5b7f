"""Reference SQL of the jobs on capacity, first payments and unpaid orders, for DuckDB over the raw tables."""

from clickscope.plans.session_report_sql import ACTIONS_CTE
from clickscope.plans.streams_sql import CLICKS_CTE

# The number of open sessions only rises when one starts, or at midnight.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH {ACTIONS_CTE},
spans AS (SELECT session_id, min(action_ts) AS s, max(action_ts) AS e FROM actions WHERE session_id IS NOT NULL GROUP BY 1),
moments AS (
  SELECT s AS t FROM spans
  UNION SELECT unnest(generate_series(date_trunc('day', s)::TIMESTAMP, e, INTERVAL 1 DAY)) FROM spans
),
counts AS (SELECT t, count(*) AS n FROM moments JOIN spans ON t BETWEEN s AND e GROUP BY t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) AS nth FROM counts)
SELECT CAST(t AS DATE) AS day, n AS peak_sessions, t AS peak_time FROM ranked WHERE nth = 1
"""

TIME_TO_FIRST_PAYMENT_SQL = f"""
WITH {ACTIONS_CTE},
known AS (SELECT user_id, CAST(action_ts AS DATE) AS day, len(pay_category_ids) > 0 AS pays FROM actions WHERE user_id IS NOT NULL),
users AS (SELECT user_id, min(day) AS entered, min(day) FILTER (pays) AS paid FROM known GROUP BY 1),
spans AS (
  SELECT date_diff('day', entered, coalesce(paid, (SELECT max(day) FROM known))) AS days, paid IS NOT NULL AS payer FROM users
),
steps AS (
  SELECT p.days, (SELECT count(*) FROM spans s WHERE s.days >= p.days) AS at_risk, count(*) AS payers
  FROM spans p WHERE payer GROUP BY p.days
)
SELECT days::INT AS days, at_risk, payers, 1 - product(1 - payers / at_risk) OVER (ORDER BY days) AS paid_share FROM steps
"""

LIVE_AD_CONVERSIONS_SQL = f"""
WITH {ACTIONS_CTE}, {CLICKS_CTE},
in_time AS (SELECT * FROM clicks WHERE date_diff('day', day, CAST(first_ingest_ts AS DATE)) <= 7),
payments AS (
  SELECT DISTINCT user_id, action_ts FROM actions
  WHERE user_id IS NOT NULL AND len(pay_category_ids) > 0 AND date_diff('day', CAST(action_ts AS DATE), date) <= 7
)
SELECT c.ts, c.province, c.city, c.user_id, c.ad_id, min(p.action_ts) AS first_payment_ts
FROM in_time c JOIN payments p ON p.user_id = c.user_id AND p.action_ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
GROUP BY ALL
"""

UNPAID_ORDER_ALERTS_SQL = f"""
WITH {ACTIONS_CTE},
orders AS (
  SELECT session_id, action_ts AS order_time, action_ts + INTERVAL 30 MINUTE AS deadline, min(user_id) AS user_id,
    list_sort(list_distinct(flatten(list(order_product_ids)))) AS order_product_ids
  FROM actions WHERE session_id IS NOT NULL AND len(order_category_ids) > 0 GROUP BY session_id, action_ts
)
SELECT * FROM orders o
WHERE deadline < (SELECT max(action_ts) FROM actions) AND NOT EXISTS (
  SELECT 1 FROM actions p
  WHERE p.session_id = o.session_id AND len(p.pay_category_ids) > 0 AND p.action_ts BETWEEN o.order_time AND o.deadline
)
"""
