"""Ad and search attribution, order rules and erasure on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickscope.operators.attribution import ad_conversions, search_conversions
from clickscope.operators.baskets import category_order_rules
from clickscope.operators.erasure import check_user_ids
from clickscope.operators.normalize import normalize_actions
from clickscope.plans import analytics

from tests.helpers import raw_actions

DAY = "2019-09-10"


def _clicks(spark, rows):
    """Clicks from (time of day, user, ad)."""
    at = lambda t: dt.datetime.fromisoformat(f"{DAY}T{t}+00:00")
    return spark.createDataFrame(
        [(at(t), 1, 101, user, ad) for t, user, ad in rows], "ts timestamp, province int, city int, user_id long, ad_id long"
    )


def test_payment_goes_to_the_latest_click_within_the_window(spark):
    clicks = _clicks(spark, [
        ("08:00:00.000", 1, 5), ("08:00:00.000", 1, 4), ("08:00:00.000", 1, 4),  # same time: ad 4; a repeat counts once
        ("09:00:00.500", 1, 9),  # after the payment of 09:00:00
        ("07:00:00.000", 2, 6), ("06:59:59.999", 3, 7),
    ])
    pay = lambda user, time: {"user_id": user, "session_id": "s", "action_time": f"{DAY} {time}", "pay_category_ids": "1"}
    actions = normalize_actions(raw_actions(spark, [
        pay(1, "09:00:00"), pay(1, "09:00:00"), pay(1, "09:00:01"), pay(2, "09:00:00"), pay(3, "09:00:00"), pay(-1, "09:00:00"),
    ]))
    rows = {r.ad_id: tuple(r)[1:] for r in ad_conversions(clicks, actions, window_hours=2).collect()}
    assert rows == {4: (1, 2, 1, 2.0), 5: (1, 0, 0, 0.0), 9: (1, 1, 1, 1.0), 6: (1, 1, 1, 1.0), 7: (1, 0, 0, 0.0)}
    longer = {r.ad_id: r.payments for r in ad_conversions(clicks, actions, window_hours=24).collect()}
    assert longer == {4: 2, 5: 0, 9: 1, 6: 1, 7: 1}


def test_actions_count_for_the_latest_search_even_hours_before(spark):
    row = lambda time, **more: {"session_id": "s", "action_time": f"{DAY} {time}", **more}
    actions = normalize_actions(raw_actions(spark, [
        row("08:00:00", click_category_id=1),  # before any search
        row("08:10:00", search_keyword="tea"), row("08:10:00", search_keyword="cup"), row("08:10:00", search_keyword="tea"),
        row("11:00:00", click_category_id=1), row("11:00:00", click_category_id=1),
        row("11:30:00", search_keyword="Tea"), row("11:30:00", order_category_ids="3,4"), row("12:00:00", pay_category_ids="3"),
        dict(row("12:00:00", click_category_id=2), session_id=None),
    ]))
    rows = {tuple(r) for r in search_conversions(actions).collect()}
    assert rows == {("tea", 2, 2, 0, 0), ("cup", 1, 2, 0, 0), ("Tea", 1, 0, 1, 1)}


def test_order_rules_equal_counting_every_set(spark):
    baskets = [{1, 2, 3}, {1, 2, 3}, {1, 2}, {2, 3}, {1}, {4, 5}, {2}]
    rows = [
        {"session_id": f"s{i}", "action_time": f"{DAY} 08:00:00", "order_category_ids": ",".join(map(str, b))}
        for i, b in enumerate(baskets) for _ in range(2)  # repeated rows change nothing
    ]
    rows.append({"session_id": "none", "action_time": f"{DAY} 08:00:00"})
    n, want = len(baskets), set()
    count = lambda items: sum(set(items) <= b for b in baskets)
    for size in (1, 2):
        for a in combinations(range(1, 6), size):
            for c in set(range(1, 6)) - set(a):
                both = count((*a, c))
                if both and both / n >= 2 / 7 and both / count(a) >= 0.6:
                    want.add((a, c, both, both / n, round(both / count(a), 9), round(both / count(a) / (count([c]) / n), 9)))
    got = category_order_rules(normalize_actions(raw_actions(spark, rows)), min_support=2 / 7, min_confidence=0.6).collect()
    assert {(tuple(r[0]), r[1], r[2], r[3], round(r[4], 9), round(r[5], 9)) for r in got} == want and len(got) == len(want) > 3


def test_order_rules_of_no_orders(spark):
    assert category_order_rules(normalize_actions(raw_actions(spark, []))).count() == 0


def test_erasing_again_removes_nothing(spark, small_dir, scratch):
    out = f"{scratch}/erased"
    first = {r.table_name: r for r in analytics.erase_users(spark, small_dir, out_dir=out).collect()}
    assert all(r.rows_removed > 0 for name, r in first.items() if name != "user_info")
    again = analytics.erase_users(spark, out).collect()
    assert {(r.table_name, r.rows_before, r.rows_removed) for r in again} == {(n, r.rows_left, 0) for n, r in first.items()}
    assert spark.read.parquet(f"{out}/user_visit_action.parquet").where(F.col("user_id") == 100017).isEmpty()


@pytest.mark.parametrize("ids", [-1, [], [5, -1]])
def test_erasure_refuses_the_marker_of_unknown_users(ids):
    with pytest.raises(ValueError):
        check_user_ids(ids)
