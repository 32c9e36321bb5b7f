"""Page moves and funnels on hand-made sessions with ties and repeats, against brute force."""

from __future__ import annotations

import random

import pytest

from clickscope.operators import normalize, pages
from clickscope.operators.activity import session_gap_split

from tests.helpers import raw_actions


def _sessions(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for s in ["a", "b", "c", None]:
        for _ in range(rng.randint(1, 40)):
            second = rng.randint(0, 8)
            rows.append(dict(session_id=s, action_time=f"2019-09-03 10:00:0{second}", page_id=rng.randint(1, 4)))
    rows.append(dict(session_id="d", action_time="2019-09-03 10:00:00", page_id=1))
    return rows


def _sequences(rows):
    seqs: dict = {}
    for r in rows:
        seqs.setdefault(r["session_id"], []).append((r["action_time"], r["page_id"]))
    return {k: [p for _, p in sorted(v)] for k, v in seqs.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_moves_match_sorted_sequences(spark, seed):
    rows = _sessions(seed)
    actions = normalize.normalize_actions(raw_actions(spark, rows))
    got = {(r.from_page, r.to_page): r.moves for r in pages.page_transition_counts(actions).collect()}
    want: dict = {}
    for seq in _sequences(rows).values():
        for a, b in zip(seq, seq[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


@pytest.mark.parametrize("seed,flow", [(1, (1, 2, 3)), (2, (2, 2, 1)), (3, (1, 1, 1, 4)), (4, (4, 3, 4, 3))])
def test_funnel_with_repeats(spark, seed, flow):
    rows = _sessions(seed)
    actions = normalize.normalize_actions(raw_actions(spark, rows))
    got = {r.step: r.sessions for r in pages.page_flow_funnel(actions, flow).collect()}
    want = {k: 0 for k in range(1, len(flow) + 1)}
    for seq in _sequences(rows).values():
        reached = 0
        for p in seq:
            if reached < len(flow) and p == flow[reached]:
                reached += 1
        for k in range(1, reached + 1):
            want[k] += 1
    assert got == want


def test_gap_split(spark):
    rows = [
        dict(session_id="g", action_time="2019-09-03 10:00:00"),
        dict(session_id="g", action_time="2019-09-03 10:00:00"),
        dict(session_id="g", action_time="2019-09-03 10:30:00"),
        dict(session_id="g", action_time="2019-09-03 11:00:01"),
        dict(session_id="h", action_time="2019-09-03 10:00:00"),
    ]
    parts = session_gap_split(normalize.normalize_actions(raw_actions(spark, rows)), 30)
    got = sorted((r.session_id, r.part, r.actions) for r in parts.collect())
    assert got == [("g", 1, 3), ("g", 2, 1), ("h", 1, 1)]


def _multi_day_sessions(seed: int) -> list[dict]:
    """Sessions spread over three days, with actions close to midnight and repeats."""
    rng = random.Random(seed)
    rows = []
    for s in ["a", "b", None]:
        for _ in range(rng.randint(1, 60)):
            day = rng.choice(["2019-09-03", "2019-09-04", "2019-09-06"])
            clock = rng.choice(["00:00:05", "00:20:00", "09:00:00", "09:00:00", "23:45:00", "23:59:59"])
            rows.append(dict(session_id=s, action_time=f"{day} {clock}", page_id=rng.randint(1, 3)))
    return rows


def _brute_parts(rows, gap_seconds):
    import datetime as dt

    out = {}
    by_session: dict = {}
    for r in rows:
        by_session.setdefault(r["session_id"], []).append(dt.datetime.fromisoformat(r["action_time"]))
    for s, times in by_session.items():
        times.sort()
        part, prev = 1, None
        for t in times:
            if prev is not None and (t - prev).total_seconds() > gap_seconds:
                part += 1
            out[(s, part)] = out.get((s, part), 0) + 1
            prev = t
    return out


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_moves_across_days(spark, seed):
    rows = _multi_day_sessions(seed)
    actions = normalize.normalize_actions(raw_actions(spark, rows))
    got = {(r.from_page, r.to_page): r.moves for r in pages.page_transition_counts(actions).collect()}
    want: dict = {}
    for seq in _sequences(rows).values():
        for a, b in zip(seq, seq[1:]):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


@pytest.mark.parametrize("seed,gap", [(5, 30), (6, 30), (7, 600), (8, 1)])
def test_gap_split_across_days(spark, seed, gap):
    rows = _multi_day_sessions(seed)
    parts = session_gap_split(normalize.normalize_actions(raw_actions(spark, rows)), gap)
    got = {(r.session_id, r.part): r.actions for r in parts.collect()}
    assert got == _brute_parts(rows, gap * 60)


def test_funnel_by_day_counts_a_session_on_its_first_day(spark):
    flow = (1, 2, 3)
    rows = [  # made up: "a" crosses midnight, the session without an id starts on the 4th, "b" never sees page 1
        dict(session_id="a", action_time="2019-09-03 23:59:00", page_id=1),
        dict(session_id="a", action_time="2019-09-04 0:01:00", page_id=2),
        dict(session_id=None, action_time="2019-09-04 09:00:00", page_id=1),
        dict(session_id="b", action_time="2019-09-05 09:00:00", page_id=2),
    ]
    actions = normalize.normalize_actions(raw_actions(spark, rows))
    got = {(str(r.day), r.step): (r.page_id, r.sessions) for r in pages.page_flow_funnel_by_day(actions, flow).collect()}
    assert got == {
        ("2019-09-03", 1): (1, 1), ("2019-09-03", 2): (2, 1), ("2019-09-03", 3): (3, 0),
        ("2019-09-04", 1): (1, 1), ("2019-09-04", 2): (2, 0), ("2019-09-04", 3): (3, 0),
        ("2019-09-05", 1): (1, 0), ("2019-09-05", 2): (2, 0), ("2019-09-05", 3): (3, 0),
    }


def test_conversion_counts_every_view(spark):
    rows = _sessions(5)
    actions = normalize.normalize_actions(raw_actions(spark, rows))
    got = {r.page_flow: (r.moves, r.views) for r in pages.page_conversion(actions, (1, 2, 9)).collect()}
    moves = sum(pair == (1, 2) for seq in _sequences(rows).values() for pair in zip(seq, seq[1:]))
    views = {page: sum(r["page_id"] == page for r in rows) for page in (1, 2)}
    assert got == {"1_2": (moves, views[1]), "2_9": (0, views[2])}
