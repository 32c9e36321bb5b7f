"""Paths, spellings, attribution, sketches and alerts against brute force; all input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.operators import ad_paths, daily_users, page_paths, spelling
from clickscope.operators.concurrency import peak_concurrent_sessions
from clickscope.operators.normalize import normalize_actions
from clickscope.operators.survival import time_to_first_payment

from tests.helpers import raw_actions

DAY = "2019-09-10"


def _at(second: int) -> str:
    return str(dt.datetime(2019, 9, 10) + dt.timedelta(seconds=second))


def test_peaks_of_sessions_that_cross_midnight(spark):
    act = lambda session, *times: [{"session_id": session, "action_time": t} for t in times]
    rows = [
        *act("a", "2019-09-09 23:59:50", "2019-09-11 00:00:00"), *act("b", f"{DAY} 08:00:00", f"{DAY} 08:00:05"),
        *act("c", f"{DAY} 08:00:05"), *act("c", f"{DAY} 08:00:05"), *act(None, f"{DAY} 08:00:05"), *act("d", f"{DAY} 08:00:06"),
    ]
    found = [tuple(map(str, r)) for r in peak_concurrent_sessions(normalize_actions(raw_actions(spark, rows))).orderBy("day").collect()]
    assert found == [("2019-09-09", "1", "2019-09-09 23:59:50"), (DAY, "3", f"{DAY} 08:00:05"), ("2019-09-11", "1", "2019-09-11 00:00:00")]


def test_users_who_have_not_paid_yet_stay_at_risk_as_long_as_observed(spark):
    act = lambda user, day, pays=None: {"user_id": user, "session_id": "s", "action_time": f"2019-09-{day:02} 10:00:00", "pay_category_ids": pays}
    rows = [act(1, 1, "7"), act(2, 1), act(2, 3, "7"), act(2, 9, "7"), act(3, 1), act(4, 8), act(5, 9), act(-1, 12)]
    found = time_to_first_payment(normalize_actions(raw_actions(spark, rows))).orderBy("days").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 5, 1), (2, 2, 1)]
    assert [round(r.paid_share, 9) for r in found] == [0.2, round(1 - 0.8 * 0.5, 9)]


def test_stored_sketches_answer_ranges_after_several_loads(spark, scratch):
    pick = random.Random(3)
    rows = [(pick.randint(1, 9000), pick.randint(1, 20)) for _ in range(40_000)]
    actions = spark.createDataFrame(rows, "user_id long, day int").select(
        "user_id", F.make_timestamp_ntz(F.lit(2019), F.lit(9), "day", F.lit(1), F.lit(0), F.lit(0)).alias("action_ts")
    )
    path = f"{scratch}/daily_users"
    for load in (actions.where("user_id % 2 = 0"), actions.where("day > 5"), actions):
        daily_users.add_daily_users(load, path)
    daily_users.fold_daily_users(spark, path, f"{path}-folded")
    ranges = [("2019-09-01", "2019-09-07"), ("2019-09-03", "2019-09-03"), ("2019-09-03", "2019-09-03"), ("2019-10-01", "2019-10-02")]
    for place in (path, f"{path}-folded"):
        found = {(str(r[0]), str(r[1])): r[2] for r in daily_users.distinct_users_any_range(spark, place, ranges).collect()}
        assert len(found) == 3
        for (start, end), estimate in found.items():
            exact = len({u for u, day in rows if start <= f"2019-09-{day:02}" <= end})
            assert abs(estimate - exact) <= 0.05 * exact
    with pytest.raises(ValueError):
        daily_users.check_ranges([("2019-09-02", "2019-09-01")])


def test_paths_equal_trying_every_selection_of_pages(spark):
    pick = random.Random(6)
    sessions = {f"s{i}": [pick.randint(1, 4) for _ in range(pick.randint(1, 6))] for i in range(25)}
    rows = [{"session_id": s, "page_id": p, "action_time": _at(i)} for s, pages in sessions.items() for i, p in enumerate(pages)]
    pick.shuffle(rows)
    counts = Counter(path for pages in sessions.values() for path in {c for n in range(2, 7) for c in combinations(pages, n)})
    found = page_paths.frequent_page_paths(normalize_actions(raw_actions(spark, rows)), min_support=0.2).collect()
    assert {tuple(r.path): r.sessions for r in found} == {p: n for p, n in counts.items() if n >= 5}
    assert all(r.support == r.sessions / 25 for r in found)
    assert page_paths.frequent_page_paths(normalize_actions(raw_actions(spark, []))).count() == 0


def test_paths_are_counted_over_sessions_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(page_paths, "_BLOCK_SUPPORT", 4)
    pick = random.Random(8)
    sessions = {f"s{i}": [pick.choice([1, 1, 1, 2, 2, 3, 4, 5]) for _ in range(pick.randint(1, 5))] for i in range(120)}
    rows = [{"session_id": s, "page_id": p, "action_time": _at(i)} for s, pages in sessions.items() for i, p in enumerate(pages)]
    rows += [{"session_id": f"one{i}", "page_id": 90 + i, "action_time": _at(0)} for i in range(5)]
    counts = Counter(path for pages in sessions.values() for path in {c for n in range(2, 6) for c in combinations(pages, n)})
    found = page_paths.frequent_page_paths(normalize_actions(raw_actions(spark, rows)), min_support=0.2)
    assert {tuple(r.path): r.sessions for r in found.collect()} == {p: n for p, n in counts.items() if n >= 25}


def test_ad_journeys_parse_each_input_once(spark):
    click = (dt.datetime(2019, 9, 10, tzinfo=dt.timezone.utc), 1, 101, 7, 3)
    clicks = spark.createDataFrame([click], "ts timestamp, province int, city int, user_id long, ad_id long")
    actions = raw_actions(spark, [{"user_id": 7, "session_id": "s", "action_time": _at(60), "pay_category_ids": "1"}])
    journeys = ad_paths.click_journeys(clicks, normalize_actions(actions))
    assert "LogicalRDD" not in journeys._jdf.queryExecution().optimizedPlan().toString()  # reads only what was stored
    assert [(r.user_id, r.ad_id, r.paid - r.ms // 1000) for r in journeys.collect()] == [(7, 3, 60)]


def test_removing_an_ad_equals_solving_the_chain_without_it(spark):
    pick = random.Random(4)
    click = lambda user, second, ad: (dt.datetime(2019, 9, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second), 1, 101, user, ad)
    clicks = [click(pick.randint(1, 12), pick.randint(0, 30_000), pick.randint(1, 5)) for _ in range(150)]
    paid = [(pick.randint(1, 14), pick.randint(0, 30_000)) for _ in range(25)]
    actions = [{"user_id": u, "session_id": "s", "action_time": _at(t), "pay_category_ids": "1"} for u, t in paid]

    journeys = []
    for user in {c[3] for c in clicks}:
        own = sorted((c[0].timestamp() - clicks[0][0].replace(hour=0, minute=0, second=0).timestamp(), c[4]) for c in set(clicks) if c[3] == user)
        for end in [*sorted(t for u, t in set(paid) if u == user), None]:
            closed = [ad for t, ad in own if end is None or t <= end]
            own = own[len(closed) :]
            if closed:
                journeys.append((closed, end is not None))
    moves = Counter(m for path, won in journeys for m in zip(["start", *path], [*path, "won" if won else "lost"]))
    left = Counter()
    for (a, _), n in moves.items():
        left[a] += n
    states = ["start", 1, 2, 3, 4, 5]

    def chance(removed=None):
        chain = np.array([[0 if b == removed else moves[a, b] / left[a] for b in states] for a in states])
        return np.linalg.solve(np.eye(6) - chain, [moves[a, "won"] / left[a] for a in states])[0]

    effects = {a: 1 - chance(a) / chance() for a in states[1:]}
    won = sum(w for _, w in journeys)
    table = spark.createDataFrame(clicks, "ts timestamp, province int, city int, user_id long, ad_id long")
    found = ad_paths.ad_path_attribution(table, normalize_actions(raw_actions(spark, actions))).collect()
    assert {r.ad_id: r.journeys for r in found} == {a: sum(a in p for p, _ in journeys) for a in states[1:]}
    for r in found:
        assert abs(r.removal_effect - effects[r.ad_id]) < 1e-9
        assert abs(r.conversions - won * effects[r.ad_id] / sum(effects.values())) < 1e-9
    nothing = ad_paths.ad_path_attribution(table, normalize_actions(raw_actions(spark, []))).collect()
    assert len(nothing) == 5 and all(r.removal_effect == r.conversions == 0 for r in nothing)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_spellings_share_an_index_key():
    pick = random.Random(9)
    for _ in range(3000):
        text = "".join(pick.choices("abc d", k=pick.choice([4, 7, 8, 12, 23, 24, 25, 26, 27, 28, 40, 90])))
        other = list(text)
        for _ in range(pick.randint(1, 2)):
            at = pick.randrange(len(other))
            other[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "a"])
        other = "".join(other)
        if _edits(text, other) <= min(2, min(len(text), len(other)) // 4):
            assert spelling.index_keys(text) & spelling.index_keys(other) or text == other


def test_spelling_groups_equal_comparing_all_pairs(spark):
    pick = random.Random(2)
    words = ["sunscreen", "air fryer", "café crème", "winter jacket with a warm hood and pockets", "tea", "teapot"]
    keywords = Counter({w: 1000 for w in words})
    for _ in range(150):
        word = list(pick.choice(words))
        for _ in range(pick.randint(1, 4)):
            word[pick.randrange(len(word))] = pick.choice(["", "x", "e"])
        keywords["".join(word)] += pick.choice([1, 3, 12, 40, 100])
    keywords |= {"Café  Crème ": 2, "café crème": 3, " TEA": 1, "  ": 4}
    sizes = Counter()
    for k, n in keywords.items():
        sizes[spelling.keyword_form(k)] += n

    def better(a):
        close = [(-n, b) for b, n in sizes.items() if b and n >= 10 * sizes[a] and _edits(a, b) <= min(2, min(len(a), len(b)) // 4)]
        return better(min(close)[1]) if close else a

    table = spark.createDataFrame([(k, n) for k, n in keywords.items()], "search_keyword string, n int")
    found = spelling.keyword_spelling_groups(table.select("search_keyword", F.explode(F.sequence(F.lit(1), "n"))).drop("col"))
    want = {k: (better(spelling.keyword_form(k)), n) for k, n in keywords.items() if k.strip()}
    assert {r.search_keyword: (r.spelling, r.searches) for r in found.collect()} == want
