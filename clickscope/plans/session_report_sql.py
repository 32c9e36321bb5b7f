"""Reference SQL of the session jobs, for DuckDB over the raw tables.

Each constant states, independently of the DataFrame code, what one job
returns with its default parameters (September 2019, ages 20 to 50).  The
tests run these statements on DuckDB and compare the rows.
"""

# Canonical actions: rows whose date is a real yyyy-MM-dd day and whose time is
# yyyy-MM-dd H:mm:ss (hour 0-23, one or two digits) on a real day.
ACTIONS_CTE = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS day_,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts_
  FROM user_visit_action
),
actions AS (
  SELECT day_ AS date,
    CASE WHEN user_id <> -1 THEN user_id END AS user_id,
    session_id, page_id, ts_ AS action_ts,
    CASE WHEN search_keyword <> '' THEN search_keyword END AS search_keyword,
    CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
    CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
    list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS order_category_ids,
    list_filter(list_transform(string_split(coalesce(order_product_ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS order_product_ids,
    list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS pay_category_ids,
    list_filter(list_transform(string_split(coalesce(pay_product_ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS pay_product_ids,
    city_id
  FROM typed
  WHERE day_ IS NOT NULL AND ts_ IS NOT NULL
)"""

# Sessions of September 2019 and their owners' profiles, ages 20 to 50.
SESSIONS_CTE = ACTIONS_CTE + r""",
in_range AS (
  SELECT * FROM actions WHERE date BETWEEN DATE '2019-09-01' AND DATE '2019-09-30'
),
sessions AS (
  SELECT session_id,
    min(user_id) AS user_id,
    min(action_ts) AS start_time,
    max(action_ts) AS end_time,
    date_diff('second', min(action_ts), max(action_ts)) AS visit_length,
    count(*) AS step_length,
    coalesce(list_sort(list_distinct(list(search_keyword))), []::VARCHAR[]) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id))), []::BIGINT[]) AS click_category_ids
  FROM in_range GROUP BY session_id
),
enriched AS (
  SELECT s.*, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
),
cohort AS (
  SELECT * FROM enriched WHERE age BETWEEN 20 AND 50
)"""


def _share(cond: str) -> str:
    return f"CASE WHEN count(*) = 0 THEN 0.0 ELSE ((200 * count_if({cond}) + count(*)) // (2 * count(*))) / 100.0 END"


# Duration buckets in seconds and action-count buckets, as literal SQL conditions.
_REPORT_COLUMNS = ",\n  ".join(
    f"{_share(cond)} AS {name}"
    for name, cond in [
        ("visit_length_1s_3s_ratio", "visit_length BETWEEN 1 AND 3"),
        ("visit_length_4s_6s_ratio", "visit_length BETWEEN 4 AND 6"),
        ("visit_length_7s_9s_ratio", "visit_length BETWEEN 7 AND 9"),
        ("visit_length_10s_30s_ratio", "visit_length BETWEEN 10 AND 30"),
        ("visit_length_30s_60s_ratio", "visit_length BETWEEN 31 AND 60"),
        ("visit_length_1m_3m_ratio", "visit_length BETWEEN 61 AND 180"),
        ("visit_length_3m_10m_ratio", "visit_length BETWEEN 181 AND 600"),
        ("visit_length_10m_30m_ratio", "visit_length BETWEEN 601 AND 1800"),
        ("visit_length_30m_ratio", "visit_length >= 1801"),
        ("step_length_1_3_ratio", "step_length BETWEEN 1 AND 3"),
        ("step_length_4_6_ratio", "step_length BETWEEN 4 AND 6"),
        ("step_length_7_9_ratio", "step_length BETWEEN 7 AND 9"),
        ("step_length_10_30_ratio", "step_length BETWEEN 10 AND 30"),
        ("step_length_30_60_ratio", "step_length BETWEEN 31 AND 60"),
        ("step_length_60_ratio", "step_length >= 61"),
    ]
)

SESSION_AGGR_STAT_SQL = f"""
WITH {SESSIONS_CTE}
SELECT 'session-report' AS taskid, count(*)::BIGINT AS session_count,
  {_REPORT_COLUMNS}
FROM cohort
"""

SESSION_REPORT_BY_CITY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT city, 'session-report' AS taskid, count(*)::BIGINT AS session_count,
  {_REPORT_COLUMNS}
FROM cohort GROUP BY city
"""

SESSION_COHORT_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM cohort
"""

VISIT_LENGTH_HISTOGRAM_SQL = f"""
WITH {SESSIONS_CTE},
buckets(bucket, lower_s, upper_s) AS (VALUES
  ('1s_3s', 1, 3), ('4s_6s', 4, 6), ('7s_9s', 7, 9), ('10s_30s', 10, 30), ('30s_60s', 31, 60),
  ('1m_3m', 61, 180), ('3m_10m', 181, 600), ('10m_30m', 601, 1800), ('30m', 1801, NULL))
SELECT b.bucket, b.lower_s::BIGINT AS lower_s, b.upper_s::BIGINT AS upper_s,
  (SELECT count(*) FROM cohort c WHERE c.visit_length >= b.lower_s AND (b.upper_s IS NULL OR c.visit_length <= b.upper_s))::BIGINT AS sessions
FROM buckets b
"""

STEP_LENGTH_HISTOGRAM_SQL = f"""
WITH {SESSIONS_CTE},
buckets(bucket, lower, upper) AS (VALUES
  ('1_3', 1, 3), ('4_6', 4, 6), ('7_9', 7, 9), ('10_30', 10, 30), ('30_60', 31, 60), ('60', 61, NULL))
SELECT b.bucket, b.lower::BIGINT AS lower, b.upper::BIGINT AS upper,
  (SELECT count(*) FROM cohort c WHERE c.step_length >= b.lower AND (b.upper IS NULL OR c.step_length <= b.upper))::BIGINT AS sessions
FROM buckets b
"""

SESSION_START_HOUR_COUNTS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT strftime(start_time, '%Y-%m-%d_%H') AS start_hour, count(DISTINCT coalesce(session_id, '<none>'))::BIGINT AS sessions
FROM cohort GROUP BY 1
"""

TOP10_CATEGORIES_SQL = f"""
WITH {SESSIONS_CTE},
cohort_actions AS (
  SELECT * FROM in_range a WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.session_id IS NOT DISTINCT FROM a.session_id)
),
events AS (
  SELECT click_category_id AS category_id, 1 AS k FROM cohort_actions WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT unnest(list_distinct(order_category_ids)) AS category_id, 2 AS k FROM cohort_actions
  UNION ALL
  SELECT unnest(list_distinct(pay_category_ids)) AS category_id, 3 AS k FROM cohort_actions
),
counts AS (
  SELECT category_id, count_if(k = 1)::BIGINT AS c, count_if(k = 2)::BIGINT AS o, count_if(k = 3)::BIGINT AS p
  FROM events GROUP BY category_id
)
SELECT 'session-report' AS taskid, category_id AS categoryid, c AS clickCount, o AS orderCount, p AS payCount
FROM counts ORDER BY c DESC, o DESC, p DESC, category_id LIMIT 10
"""

SESSION_SUMMARY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM sessions
"""

SESSIONS_WITH_USERS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT * FROM enriched
"""

COHORT_TOP_KEYWORDS_SQL = f"""
WITH {SESSIONS_CTE},
distinct_sessions AS (
  SELECT DISTINCT ON (session_id) session_id, search_keywords FROM cohort
),
per_keyword AS (
  SELECT kw AS search_keyword, count(*)::BIGINT AS sessions
  FROM (SELECT unnest(search_keywords) AS kw FROM distinct_sessions) GROUP BY kw
)
SELECT row_number() OVER (ORDER BY sessions DESC, search_keyword)::INT AS rank, search_keyword, sessions
FROM per_keyword ORDER BY sessions DESC, search_keyword LIMIT 10
"""

_VISIT_LABELS = """CASE WHEN visit_length BETWEEN 1 AND 3 THEN '1s_3s' WHEN visit_length BETWEEN 4 AND 6 THEN '4s_6s'
  WHEN visit_length BETWEEN 7 AND 9 THEN '7s_9s' WHEN visit_length BETWEEN 10 AND 30 THEN '10s_30s'
  WHEN visit_length BETWEEN 31 AND 60 THEN '30s_60s' WHEN visit_length BETWEEN 61 AND 180 THEN '1m_3m'
  WHEN visit_length BETWEEN 181 AND 600 THEN '3m_10m' WHEN visit_length BETWEEN 601 AND 1800 THEN '10m_30m'
  WHEN visit_length >= 1801 THEN '30m' END"""

_STEP_LABELS = """CASE WHEN step_length BETWEEN 1 AND 3 THEN '1_3' WHEN step_length BETWEEN 4 AND 6 THEN '4_6'
  WHEN step_length BETWEEN 7 AND 9 THEN '7_9' WHEN step_length BETWEEN 10 AND 30 THEN '10_30'
  WHEN step_length BETWEEN 31 AND 60 THEN '30_60' WHEN step_length >= 61 THEN '60' END"""

SESSION_COUNTERS_SQL = f"""
WITH {SESSIONS_CTE},
labels AS (
  SELECT 'session_count' AS key FROM cohort
  UNION ALL SELECT {_VISIT_LABELS} FROM cohort
  UNION ALL SELECT {_STEP_LABELS} FROM cohort
)
SELECT key, count(*)::BIGINT AS count FROM labels WHERE key IS NOT NULL GROUP BY key
"""

VISIT_STEP_JOINT_HISTOGRAM_SQL = f"""
WITH {SESSIONS_CTE},
v(visit_bucket) AS (VALUES ('0s'), ('1s_3s'), ('4s_6s'), ('7s_9s'), ('10s_30s'), ('30s_60s'), ('1m_3m'), ('3m_10m'), ('10m_30m'), ('30m')),
s(step_bucket) AS (VALUES ('1_3'), ('4_6'), ('7_9'), ('10_30'), ('30_60'), ('60')),
labelled AS (
  SELECT coalesce({_VISIT_LABELS}, '0s') AS visit_bucket, {_STEP_LABELS} AS step_bucket FROM cohort
)
SELECT v.visit_bucket, s.step_bucket,
  (SELECT count(*) FROM labelled l WHERE l.visit_bucket = v.visit_bucket AND l.step_bucket = s.step_bucket)::BIGINT AS sessions
FROM v, s
"""


def _day_share(count: str) -> str:
    return f"CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE ((200 * {count} + n) // (2 * n)) / 100.0 END"


# Per-day counts named v0..v8 (duration buckets) and s0..s5 (step buckets).
_DAY_COUNTS = ",\n    ".join(
    f"count_if({cond}) AS {name}"
    for name, cond in [
        ("v0", "visit_length BETWEEN 1 AND 3"), ("v1", "visit_length BETWEEN 4 AND 6"),
        ("v2", "visit_length BETWEEN 7 AND 9"), ("v3", "visit_length BETWEEN 10 AND 30"),
        ("v4", "visit_length BETWEEN 31 AND 60"), ("v5", "visit_length BETWEEN 61 AND 180"),
        ("v6", "visit_length BETWEEN 181 AND 600"), ("v7", "visit_length BETWEEN 601 AND 1800"),
        ("v8", "visit_length >= 1801"), ("s0", "step_length BETWEEN 1 AND 3"), ("s1", "step_length BETWEEN 4 AND 6"),
        ("s2", "step_length BETWEEN 7 AND 9"), ("s3", "step_length BETWEEN 10 AND 30"),
        ("s4", "step_length BETWEEN 31 AND 60"), ("s5", "step_length >= 61"),
    ]
)

_DAY_RATIOS = ",\n  ".join(
    f"{_day_share(c)} AS {name}"
    for c, name in [
        ("v0", "visit_length_1s_3s_ratio"), ("v1", "visit_length_4s_6s_ratio"), ("v2", "visit_length_7s_9s_ratio"),
        ("v3", "visit_length_10s_30s_ratio"), ("v4", "visit_length_30s_60s_ratio"), ("v5", "visit_length_1m_3m_ratio"),
        ("v6", "visit_length_3m_10m_ratio"), ("v7", "visit_length_10m_30m_ratio"), ("v8", "visit_length_30m_ratio"),
        ("s0", "step_length_1_3_ratio"), ("s1", "step_length_4_6_ratio"), ("s2", "step_length_7_9_ratio"),
        ("s3", "step_length_10_30_ratio"), ("s4", "step_length_30_60_ratio"), ("s5", "step_length_60_ratio"),
    ]
)

SESSION_AGGR_STAT_BY_DAY_SQL = f"""
WITH {SESSIONS_CTE},
daily AS (
  SELECT date, session_id, min(user_id) AS user_id,
    date_diff('second', min(action_ts), max(action_ts)) AS visit_length, count(*) AS step_length
  FROM in_range GROUP BY date, session_id
),
daily_cohort AS (
  SELECT d.* FROM daily d JOIN user_info u ON d.user_id = u.user_id WHERE u.age BETWEEN 20 AND 50
),
per_day AS (
  SELECT date, count(*) AS n,
    {_DAY_COUNTS}
  FROM daily_cohort GROUP BY date
),
calendar AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2019-09-01', DATE '2019-09-30', INTERVAL 1 DAY) t(d)
)
SELECT c.date, 'session-report' AS taskid, coalesce(n, 0)::BIGINT AS session_count,
  {_DAY_RATIOS}
FROM calendar c LEFT JOIN per_day p ON p.date = c.date
"""

TOP10_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
cohort_actions AS (
  SELECT * FROM in_range a WHERE EXISTS (SELECT 1 FROM cohort c WHERE c.session_id IS NOT DISTINCT FROM a.session_id)
),
events AS (
  SELECT click_category_id AS category_id, 1 AS k FROM cohort_actions WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(list_distinct(order_category_ids)), 2 FROM cohort_actions
  UNION ALL SELECT unnest(list_distinct(pay_category_ids)), 3 FROM cohort_actions
),
top AS (
  SELECT category_id FROM events GROUP BY category_id
  ORDER BY count_if(k = 1) DESC, count_if(k = 2) DESC, count_if(k = 3) DESC, category_id LIMIT 10
),
clicks AS (
  SELECT click_category_id AS categoryid, session_id AS sessionid, count(*)::BIGINT AS clickCount
  FROM cohort_actions WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY categoryid ORDER BY clickCount DESC, sessionid ASC NULLS LAST) AS r FROM clicks)
SELECT 'session-report' AS taskid, categoryid, sessionid, clickCount FROM ranked WHERE r <= 10
"""


def _task_sql(taskid: str, start: str, end: str, where: str) -> str:
    """One task's report row: its own date range and cohort condition."""
    return f"""
SELECT * FROM (
  WITH {ACTIONS_CTE},
  sessions AS (
    SELECT session_id, min(user_id) AS user_id,
      date_diff('second', min(action_ts), max(action_ts)) AS visit_length, count(*) AS step_length,
      coalesce(list_sort(list_distinct(list(search_keyword))), []::VARCHAR[]) AS search_keywords
    FROM actions WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY session_id
  ),
  cohort AS (
    SELECT s.*, u.age, u.sex FROM sessions s JOIN user_info u ON s.user_id = u.user_id WHERE {where}
  )
  SELECT '{taskid}' AS taskid, count(*)::BIGINT AS session_count,
    {_REPORT_COLUMNS}
  FROM cohort
)"""


# The default scheduled tasks: (taskid, first day, last day, cohort condition).
_DEFAULT_TASKS = [
    ("september", "2019-09-01", "2019-09-30", "age BETWEEN 20 AND 50"),
    ("week-1", "2019-09-01", "2019-09-07", "age BETWEEN 20 AND 50"),
    ("week-2", "2019-09-08", "2019-09-14", "age BETWEEN 20 AND 50"),
    ("week-3", "2019-09-15", "2019-09-21", "age BETWEEN 20 AND 50"),
    ("week-4", "2019-09-22", "2019-09-30", "age BETWEEN 20 AND 50"),
    ("september-female", "2019-09-01", "2019-09-30", "age BETWEEN 20 AND 50 AND sex = 'female'"),
    ("september-all-ages", "2019-09-01", "2019-09-30", "TRUE"),
    ("september-young", "2019-09-01", "2019-09-30", "age BETWEEN 18 AND 29"),
]

SESSION_REPORTS_FOR_TASKS_SQL = "\nUNION ALL\n".join(_task_sql(*task) for task in _DEFAULT_TASKS)
