"""Top-k jobs, funnels and page importance against brute-force versions."""

from __future__ import annotations

import numpy as np

from clickscope.params import default_params
from clickscope.plans import analytics, common, session_report
from clickscope.plans.session_report_sql import TOP10_SESSIONS_SQL

from tests.conftest import duck_rows, rows_of

def test_top10_sessions(spark, small_dir, scratch):
    got = rows_of(session_report.top10_sessions(spark, small_dir, out_dir=f"{scratch}/top10"))
    assert got == duck_rows(TOP10_SESSIONS_SQL, small_dir)


def test_page_flow_funnel_matches_subsequence_search(spark, small_dir):
    flow = (1, 2, 3, 4)
    got = {r.step: r.sessions for r in analytics.page_flow_funnel(spark, small_dir, target_page_flow=flow).collect()}
    actions = common.actions_in_range(spark, small_dir, "2019-09-01", "2019-09-30")
    seqs: dict = {}
    for r in actions.select("session_id", "action_ts", "page_id").collect():
        seqs.setdefault(r.session_id, []).append((r.action_ts, r.page_id))
    want = {k: 0 for k in range(1, len(flow) + 1)}
    for rows in seqs.values():
        pages = [p for _, p in sorted(rows)]
        reached = 0
        for p in pages:
            if reached < len(flow) and p == flow[reached]:
                reached += 1
        for k in range(1, reached + 1):
            want[k] += 1
    assert got == want
    assert all(got[k] >= got[k + 1] for k in range(1, len(flow)))


def test_page_rank_is_the_stationary_distribution(spark, small_dir):
    got = {r.page_id: r.rank for r in analytics.page_transition_rank(spark, small_dir).collect()}
    pages = sorted(got)
    index = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    moves = analytics.page_transition_counts(spark, small_dir, "0001-01-01", "9999-12-31").collect()
    for r in moves:
        w[index[r.from_page], index[r.to_page]] += r.moves
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = 0.15 / n + 0.85 * p
    vals, vecs = np.linalg.eig(g.T)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(x > 0 for x in got.values())
    assert max(abs(got[p] - v[index[p]]) for p in pages) < 1e-8


def test_cohort_sessions_in_top10_categories(spark, small_dir, scratch):
    top = session_report.top10_categories(spark, small_dir, default_params(), out_dir=f"{scratch}/top10c").collect()
    assert len(top) == 10
    keys = [(-r.clickCount, -r.orderCount, -r.payCount, r.categoryid) for r in top]
    assert keys == sorted(keys)
