"""Reference SQL of the batch analytics jobs, for DuckDB over the raw tables.

Each statement restates one job with its default parameters, independently of
the DataFrame code, so tests can compare the two.
"""

from clickscope.plans.session_report_sql import ACTIONS_CTE, SESSIONS_CTE

NORMALIZE_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT * FROM actions
"""

QUARANTINE_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
  order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
  CASE WHEN action_time IS NULL THEN 'null_time' WHEN ts_ IS NULL THEN 'bad_time' ELSE 'bad_date' END AS reason
FROM typed WHERE ts_ IS NULL OR day_ IS NULL
"""

SCAN_ACTIONS_SQL = """
SELECT * FROM user_visit_action
WHERE date >= '2019-09-01' AND date <= '2019-09-30'
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
"""

SCAN_USERS_SQL = "SELECT * FROM user_info"

ACTIONS_BY_TIME_KEY_SQL = f"""
WITH {ACTIONS_CTE}
SELECT strftime(action_ts, '%Y-%m-%d_%H') AS time_key, count(*)::BIGINT AS actions FROM actions GROUP BY 1
"""

ACTIONS_FOR_RELATIVE_DAY_SQL = f"""
WITH {ACTIONS_CTE}
SELECT * FROM actions WHERE date = DATE '2019-09-14'
"""

ACTIONS_IN_TIME_RANGE_SQL = f"""
WITH {ACTIONS_CTE}
SELECT *, date_diff('second', TIMESTAMP '2019-09-10 08:00:00', action_ts) AS seconds_from_start
FROM actions WHERE action_ts > TIMESTAMP '2019-09-10 08:00:00' AND action_ts < TIMESTAMP '2019-09-12 20:00:00'
"""

SESSION_KEYWORDS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT session_id, search_keywords FROM sessions
"""

SESSION_CATEGORIES_SQL = f"""
WITH {SESSIONS_CTE}
SELECT session_id, click_category_ids FROM sessions
"""

FILTER_AGE_RANGE_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched WHERE age BETWEEN 20 AND 50
"""

FILTER_PROFESSIONALS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched WHERE professional IN ('engineer', 'teacher', 'clerk')
"""

FILTER_CITIES_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched WHERE city IN ('Norhaven', 'Miraval', 'Pennick')
"""

FILTER_SEX_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched WHERE sex = 'female'
"""

FILTER_KEYWORDS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched WHERE list_has_any(search_keywords, ['air fryer', 'sunscreen', 'winter jacket'])
"""

FILTER_CATEGORIES_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched WHERE list_has_any(click_category_ids, [7, 53, 120]::BIGINT[])
"""

_CATEGORY_COUNTS_CTE = f"""{SESSIONS_CTE},
events AS (
  SELECT click_category_id AS category_id, 1 AS k FROM in_range WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT unnest(list_distinct(order_category_ids)) AS category_id, 2 AS k FROM in_range
  UNION ALL
  SELECT unnest(list_distinct(pay_category_ids)) AS category_id, 3 AS k FROM in_range
),
counts AS (
  SELECT category_id, count_if(k = 1)::BIGINT AS click_count, count_if(k = 2)::BIGINT AS order_count,
    count_if(k = 3)::BIGINT AS pay_count
  FROM events GROUP BY category_id
)"""

CATEGORY_ACTION_COUNTS_SQL = f"""
WITH {_CATEGORY_COUNTS_CTE}
SELECT * FROM counts
"""

CATEGORY_CONVERSION_RATES_SQL = f"""
WITH {_CATEGORY_COUNTS_CTE}
SELECT *, CASE WHEN click_count > 0 THEN order_count / click_count END AS order_per_click,
  CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_per_order
FROM counts
"""

KEYWORD_SEARCH_COUNTS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT CAST(action_ts AS DATE) AS day, search_keyword, count(*)::BIGINT AS searches,
  count(DISTINCT session_id)::BIGINT AS sessions
FROM actions WHERE search_keyword IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT CAST(action_ts AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS users,
  count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS actions,
  count_if(user_id IS NULL)::BIGINT AS anonymous_actions
FROM actions GROUP BY 1
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {ACTIONS_CTE}
SELECT user_id, count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS actions,
  min(action_ts) AS first_ts, max(action_ts) AS last_ts,
  count_if(search_keyword IS NOT NULL)::BIGINT AS searches,
  count_if(click_category_id IS NOT NULL)::BIGINT AS clicks,
  count_if(len(order_category_ids) > 0)::BIGINT AS orders,
  count_if(len(pay_category_ids) > 0)::BIGINT AS payments
FROM actions WHERE user_id IS NOT NULL GROUP BY user_id
"""

SESSION_ACTION_FUNNEL_SQL = f"""
WITH {SESSIONS_CTE},
flags AS (
  SELECT session_id, min(action_ts) AS start_time,
    bool_or(search_keyword IS NOT NULL) AS s, bool_or(click_category_id IS NOT NULL) AS c,
    bool_or(len(order_category_ids) > 0) AS o, bool_or(len(pay_category_ids) > 0) AS p
  FROM in_range GROUP BY session_id
)
SELECT CAST(start_time AS DATE) AS day, count(*)::BIGINT AS sessions, count_if(s)::BIGINT AS with_search,
  count_if(c)::BIGINT AS with_click, count_if(o)::BIGINT AS with_order, count_if(p)::BIGINT AS with_payment
FROM flags GROUP BY 1
"""

CATEGORY_CO_CLICK_SQL = f"""
WITH {SESSIONS_CTE},
items AS (
  SELECT row_number() OVER () AS sid, unnest(click_category_ids) AS c FROM sessions
)
SELECT a.c AS category_a, b.c AS category_b, count(*)::BIGINT AS sessions
FROM items a JOIN items b ON a.sid = b.sid AND a.c < b.c
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {SESSIONS_CTE},
clicks AS (
  SELECT click_category_id AS category_id, click_product_id AS product_id, count(*)::BIGINT AS clicks
  FROM in_range WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, product_id)::INT AS rank FROM clicks
)
SELECT category_id, rank, product_id, clicks FROM ranked WHERE rank <= 3
"""

USER_RETENTION_SQL = f"""
WITH {ACTIONS_CTE},
active AS (SELECT DISTINCT user_id, CAST(action_ts AS DATE) AS day FROM actions WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id),
grid AS (SELECT DISTINCT first_day, unnest(range(0, 8)) AS day_offset FROM firsts)
SELECT g.first_day, g.day_offset::INT AS day_offset,
  (SELECT count(*) FROM firsts f JOIN active a USING (user_id)
   WHERE f.first_day = g.first_day AND a.day = g.first_day + g.day_offset::INT)::BIGINT AS users
FROM grid g
"""

SESSION_GAP_SPLIT_SQL = f"""
WITH {ACTIONS_CTE},
marked AS (
  SELECT session_id, action_ts,
    CASE WHEN date_diff('second', lag(action_ts) OVER w, action_ts) > 1800 THEN 1 ELSE 0 END AS brk
  FROM actions WINDOW w AS (PARTITION BY session_id ORDER BY action_ts)
),
parts AS (
  SELECT session_id, action_ts,
    (sum(brk) OVER (PARTITION BY session_id ORDER BY action_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1)::INT AS part
  FROM marked
)
SELECT session_id, part, min(action_ts) AS start_time, max(action_ts) AS end_time, count(*)::BIGINT AS actions
FROM parts GROUP BY 1, 2
"""

_MOVES_CTE = f"""{SESSIONS_CTE},
moves AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_ts, page_id) AS to_page
  FROM in_range
)"""

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH {_MOVES_CTE}
SELECT from_page, to_page, count(*)::BIGINT AS moves FROM moves WHERE to_page IS NOT NULL GROUP BY 1, 2
"""

PAGE_CONVERSION_SQL = f"""
WITH {_MOVES_CTE},
flow(page_flow, from_page, to_page) AS (VALUES ('1_2', 1, 2), ('2_3', 2, 3), ('3_4', 3, 4), ('4_5', 4, 5), ('5_6', 5, 6), ('6_7', 6, 7)),
m AS (SELECT from_page, to_page, count(*) AS moves FROM moves WHERE to_page IS NOT NULL GROUP BY 1, 2),
v AS (SELECT page_id AS from_page, count(*) AS views FROM in_range GROUP BY 1)
SELECT f.page_flow, f.from_page::BIGINT AS from_page, f.to_page::BIGINT AS to_page,
  coalesce(m.moves, 0)::BIGINT AS moves, coalesce(v.views, 0)::BIGINT AS views,
  CASE WHEN coalesce(v.views, 0) = 0 THEN 0.0 ELSE coalesce(m.moves, 0) / v.views END AS conversion_rate
FROM flow f LEFT JOIN m ON m.from_page = f.from_page AND m.to_page = f.to_page LEFT JOIN v ON v.from_page = f.from_page
"""

REPEATED_ACTIONS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM user_visit_action GROUP BY ALL HAVING count(*) > 1
"""

LATE_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT date, CAST(action_ts AS DATE) AS action_date, (date - CAST(action_ts AS DATE))::INT AS days_late,
  count(*)::BIGINT AS rows
FROM actions WHERE date <> CAST(action_ts AS DATE) GROUP BY 1, 2, 3
"""

SESSIONS_CUT_BY_RANGE_SQL = f"""
WITH {ACTIONS_CTE}
SELECT session_id, count_if(date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30')::BIGINT AS rows_in,
  count_if(NOT (date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'))::BIGINT AS rows_out
FROM actions GROUP BY session_id HAVING rows_in > 0 AND rows_out > 0
"""

DUPLICATE_USERS_SQL = """
SELECT user_id, count(*)::BIGINT AS rows,
  count(DISTINCT (user_id, username, name, age, professional, city, sex))::BIGINT AS distinct_rows
FROM user_info GROUP BY user_id HAVING count(*) > 1
"""

ORPHAN_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT session_id, user_id, step_length, CASE WHEN user_id IS NULL THEN 'no_owner' ELSE 'unknown_user' END AS reason
FROM sessions s WHERE user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = s.user_id)
"""

UNKNOWN_PRODUCT_CLICKS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT click_product_id AS product_id, count(*)::BIGINT AS clicks FROM actions a
WHERE click_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_info p WHERE p.product_id = a.click_product_id)
GROUP BY 1
"""

REPLACE_TABLE_SQL = "SELECT * FROM user_visit_action"

WRITE_JDBC_BATCHED_SQL = "SELECT * FROM user_visit_action WHERE date = '2019-09-15'"

# Status of a product: a JSON integer under product_status in a well-formed JSON object.
PRODUCT_STATUS_CTE = """
status AS (
  SELECT product_id, product_name,
    CASE WHEN json_valid(extend_info) AND json_type(extend_info) = 'OBJECT'
          AND json_type(extend_info, '$.product_status') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(extend_info, '$.product_status') AS INTEGER) END AS product_status
  FROM product_info
)"""

PRODUCT_STATUS_SQL = f"""
WITH {PRODUCT_STATUS_CTE}
SELECT * FROM status
"""

PRODUCT_CLICKS_BY_STATUS_SQL = f"""
WITH {ACTIONS_CTE}, {PRODUCT_STATUS_CTE},
per_product AS (
  SELECT click_product_id AS product_id, count(*) AS clicks FROM actions WHERE click_product_id IS NOT NULL GROUP BY 1
)
SELECT s.product_status, sum(p.clicks)::BIGINT AS clicks, count(*)::BIGINT AS products
FROM per_product p LEFT JOIN status s USING (product_id)
GROUP BY s.product_status
"""

# Packed records: the first well-formed pair (two parts, non-empty value) of a key wins; 'null' is NULL.
UNPACK_SESSION_RECORDS_SQL = r"""
WITH pairs AS (
  SELECT export_id,
    list_filter(list_transform(string_split(record, '|'), lambda p: string_split(p, '=')),
                lambda a: len(a) = 2 AND a[2] <> '') AS kv
  FROM packed_sessions
),
fields AS (
  SELECT export_id,
    nullif(list_filter(kv, lambda a: a[1] = 'sessionid')[1][2], 'null') AS session_id,
    nullif(list_filter(kv, lambda a: a[1] = 'searchKeywords')[1][2], 'null') AS kw,
    nullif(list_filter(kv, lambda a: a[1] = 'clickCategoryIds')[1][2], 'null') AS ids,
    nullif(list_filter(kv, lambda a: a[1] = 'visitLength')[1][2], 'null') AS visit,
    nullif(list_filter(kv, lambda a: a[1] = 'stepLength')[1][2], 'null') AS step,
    nullif(list_filter(kv, lambda a: a[1] = 'startTime')[1][2], 'null') AS start_time,
    nullif(list_filter(kv, lambda a: a[1] = 'age')[1][2], 'null') AS age,
    nullif(list_filter(kv, lambda a: a[1] = 'professional')[1][2], 'null') AS professional,
    nullif(list_filter(kv, lambda a: a[1] = 'sex')[1][2], 'null') AS sex,
    nullif(list_filter(kv, lambda a: a[1] = 'city')[1][2], 'null') AS city
  FROM pairs
)
SELECT export_id, session_id,
  CASE WHEN kw IS NULL THEN []::VARCHAR[] ELSE string_split(kw, ',') END AS search_keywords,
  list_filter(list_transform(string_split(coalesce(ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS click_category_ids,
  try_cast(trim(visit) AS BIGINT) AS visit_length, try_cast(trim(step) AS BIGINT) AS step_length,
  start_time, try_cast(trim(age) AS INTEGER) AS age, professional, sex, city
FROM fields
"""

ORACLES = {
    "normalize_actions": NORMALIZE_ACTIONS_SQL,
    "quarantine_actions": QUARANTINE_ACTIONS_SQL,
    "scan_actions": SCAN_ACTIONS_SQL,
    "scan_users": SCAN_USERS_SQL,
    "actions_by_time_key": ACTIONS_BY_TIME_KEY_SQL,
    "actions_for_relative_day": ACTIONS_FOR_RELATIVE_DAY_SQL,
    "actions_in_time_range": ACTIONS_IN_TIME_RANGE_SQL,
    "session_keywords": SESSION_KEYWORDS_SQL,
    "session_categories": SESSION_CATEGORIES_SQL,
    "filter_age_range": FILTER_AGE_RANGE_SQL,
    "filter_professionals": FILTER_PROFESSIONALS_SQL,
    "filter_cities": FILTER_CITIES_SQL,
    "filter_sex": FILTER_SEX_SQL,
    "filter_keywords": FILTER_KEYWORDS_SQL,
    "filter_categories": FILTER_CATEGORIES_SQL,
    "category_action_counts": CATEGORY_ACTION_COUNTS_SQL,
    "category_conversion_rates": CATEGORY_CONVERSION_RATES_SQL,
    "keyword_search_counts": KEYWORD_SEARCH_COUNTS_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "user_activity_summary": USER_ACTIVITY_SUMMARY_SQL,
    "session_action_funnel": SESSION_ACTION_FUNNEL_SQL,
    "category_co_click": CATEGORY_CO_CLICK_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "user_retention": USER_RETENTION_SQL,
    "session_gap_split": SESSION_GAP_SPLIT_SQL,
    "page_transition_counts": PAGE_TRANSITION_COUNTS_SQL,
    "page_conversion": PAGE_CONVERSION_SQL,
    "repeated_actions": REPEATED_ACTIONS_SQL,
    "late_actions": LATE_ACTIONS_SQL,
    "sessions_cut_by_range": SESSIONS_CUT_BY_RANGE_SQL,
    "duplicate_users": DUPLICATE_USERS_SQL,
    "orphan_sessions": ORPHAN_SESSIONS_SQL,
    "unknown_product_clicks": UNKNOWN_PRODUCT_CLICKS_SQL,
    "product_status": PRODUCT_STATUS_SQL,
    "product_clicks_by_status": PRODUCT_CLICKS_BY_STATUS_SQL,
    "unpack_session_records": UNPACK_SESSION_RECORDS_SQL,
}
