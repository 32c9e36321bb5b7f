"""Bounded-error summaries within their bounds, and sanity of the learned models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickscope.plans import analytics, common, streams
from clickscope.streaming.ad_clicks import valid_clicks
from clickscope.sources.tables import read_table


def test_distinct_users_by_day_within_five_percent(spark, small_dir):
    exact = {r.day: r.users for r in analytics.daily_active_users(spark, small_dir).collect() if r.users}
    est = {r.day: r.est_users for r in analytics.approx_distinct_users_by_day(spark, small_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_visit_length_quantiles_within_rank_error(spark, small_dir):
    values = sorted(r.visit_length for r in analytics.session_summary(spark, small_dir).collect())
    n = len(values)
    rows = analytics.approx_visit_length_quantiles(spark, small_dir).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.visit_length_q]
        assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n
    qs = [r.visit_length_q for r in rows]
    assert qs == sorted(qs)


def test_top_keywords_within_bounds(spark, small_dir):
    actions = common.all_actions(spark, small_dir).where(F.col("search_keyword").isNotNull())
    exact = {r.search_keyword: r["count"] for r in actions.groupBy("search_keyword").count().collect()}
    total = sum(exact.values())
    rows = analytics.approx_top_keywords(spark, small_dir, k=20).collect()
    assert len(rows) == min(20, len(exact))
    for r in rows:
        assert abs(r.est_searches - exact[r.search_keyword]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[len(rows) - 1]
    must = {k for k, c in exact.items() if c > kth + 0.002 * total}
    assert must <= {r.search_keyword for r in rows}


def test_ad_distinct_users_within_five_percent(spark, small_dir, scratch):
    clicks = valid_clicks(read_table(spark, small_dir, "ad_click_log"))
    exact = {r.ad_id: r.n for r in clicks.groupBy("ad_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.ad_id: r.est_users for r in streams.approx_ad_distinct_users(spark, small_dir, out_dir=f"{scratch}/hll").collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_behaviour_segments_cover_active_users(spark, small_dir):
    rows = analytics.user_behavior_clusters(spark, small_dir, k=4).collect()
    active = analytics.user_activity_summary(spark, small_dir).count()
    assert len(rows) == active and len({r.user_id for r in rows}) == active
    assert {r.segment for r in rows} <= set(range(4))


def test_pay_propensity_scores_every_session_and_beats_chance(spark, data_root):
    rows = analytics.pay_propensity_model(spark, f"{data_root}/sf0.01").collect()
    assert all(0.0 <= r.pay_probability <= 1.0 for r in rows)
    assert {r.split for r in rows} == {"train", "test"}
    assert rows[0].test_auc > 0.5


def test_recommendations_per_user(spark, small_dir):
    rows = analytics.category_recommendations(spark, small_dir, k=5).collect()
    per_user: dict[int, list[int]] = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r.rank)
    assert per_user and all(sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 5 for ranks in per_user.values())


def _brute_early_features(rows, early):
    """Features of each session's first ``early`` rows, runs of tied (time, page) rows taken whole."""
    by_session: dict = {}
    for r in rows:
        by_session.setdefault(r.session_id, []).append(r)
    out = {}
    for s, rs in by_session.items():
        runs: dict = {}
        for r in rs:
            runs.setdefault((r.action_ts, r.page_id), []).append(r)
        before, head = 0, []
        for key in sorted(runs, key=lambda k: (k[0] is not None, k[0], k[1] is not None, k[1])):
            if before < early:
                head.extend(runs[key])
            before += len(runs[key])
        out[s] = (
            float(any(len(r.pay_category_ids or []) > 0 for r in rs)),
            float(sum(r.search_keyword is not None for r in head)),
            float(sum(r.click_category_id is not None for r in head)),
            float(sum(len(r.order_category_ids or []) > 0 for r in head)),
            float(len({r.page_id for r in head if r.page_id is not None})),
            float(any(r.user_id is not None for r in head)),
        )
    return out


def test_early_features_match_brute_force(spark, small_dir, odd_dir):
    from clickscope.operators.models import session_early_features

    for data in (small_dir, odd_dir):
        actions = common.all_actions(spark, data)
        for early in (1, 5):
            got = {
                r.session_id: (r.label, r.early_searches, r.early_clicks, r.early_orders, r.early_pages, r.logged_in)
                for r in session_early_features(actions, early).collect()
            }
            assert got == _brute_early_features(actions.collect(), early)
