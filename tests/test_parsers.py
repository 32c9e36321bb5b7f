"""Message, packed-record and JSON-attribute parsing on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from clickscope.operators.products import product_status, unpack_session_records
from clickscope.schemas import AD_CLICK_LOG, PACKED_SESSIONS, PRODUCTS
from clickscope.streaming.ad_clicks import rejected_messages, valid_clicks

T0 = dt.datetime(2019, 9, 1, 0, 0, 1, tzinfo=dt.timezone.utc)

# Made-up ad-click messages, valid and malformed.
MESSAGES = [
    ("1567296000000 3 301 100017 7", True),
    ("-1 -1 -1 -1 -1", False),
    ("1567296000000 3 301 -1 7", False),
    ("1567296000000 3 301 100017", False),
    ("1567296000000 3 301 100017 7 9", False),
    ("1567296000000  3 301 100017 7", False),
    ("1567296000000 3 301 100017 7 ", False),
    ("1567296000000,3,301,100017,7", False),
    ("1567296000000 x 301 100017 7", False),
    ("1567296000000 3000000000 301 100017 7", False),
    ("", False),
    (None, False),
    ("+1567296000000 3 301 100017 7", False),
    ("99999999999999999999 3 301 100017 7", False),
]


def test_messages(spark):
    rows = [(0, i, T0, m) for i, (m, _) in enumerate(MESSAGES)]
    log = spark.createDataFrame(rows, AD_CLICK_LOG)
    good = {r.log_offset: r for r in valid_clicks(log).collect()}
    bad = {r.log_offset for r in rejected_messages(log).collect()}
    assert set(good) == {i for i, (_, ok) in enumerate(MESSAGES) if ok}
    assert bad == {i for i, (_, ok) in enumerate(MESSAGES) if not ok}
    first = good[0]
    assert (first.province, first.city, first.user_id, first.ad_id) == (3, 301, 100017, 7)
    assert first.ts.replace(tzinfo=None) == dt.datetime(2019, 9, 1, 0, 0, 0)


def test_message_round_trip(spark):
    from pyspark.sql import functions as F

    from clickscope.functions.messages import format_message

    rows = [(0, i, T0, m) for i, (m, ok) in enumerate(MESSAGES) if ok]
    clicks = valid_clicks(spark.createDataFrame(rows, AD_CLICK_LOG))
    texts = clicks.select(format_message(*[F.col(c) for c in ("ts", "province", "city", "user_id", "ad_id")]).alias("v"))
    assert sorted(r.v for r in texts.collect()) == sorted(m for m, ok in MESSAGES if ok)


# Made-up packed session records with the quirks of the legacy export.
RECORDS = [
    (1, "sessionid=s1|searchKeywords=cake,hot pot|clickCategoryIds=7,7|visitLength=30|stepLength=4|"
        "startTime=Mon Sep 02 08:00:00 CST 2019|age=50|professional=p2|sex=female|city=c2"),
    (2, "sessionid=s2|searchKeywords=null|clickCategoryIds=|visitLength=abc|stepLength=|age=null|city=a|city=b"),
    (3, "sessionid=s3|clickCategoryIds=1=2|sex=|note=x|y| age=40|age=41|clickCategoryIds=5,,x,6"),
    (4, ""),
]


def test_unpack_records(spark):
    rows = {r.export_id: r for r in unpack_session_records(spark.createDataFrame(RECORDS, PACKED_SESSIONS)).collect()}
    r1 = rows[1]
    assert (r1.session_id, r1.search_keywords, r1.click_category_ids, r1.visit_length, r1.step_length) == (
        "s1", ["cake", "hot pot"], [7, 7], 30, 4)
    assert (r1.start_time, r1.age, r1.professional, r1.sex, r1.city) == ("Mon Sep 02 08:00:00 CST 2019", 50, "p2", "female", "c2")
    r2 = rows[2]
    assert r2.search_keywords == [] and r2.click_category_ids == [] and r2.visit_length is None
    assert r2.step_length is None and r2.age is None and r2.city == "a" and r2.sex is None
    r3 = rows[3]
    assert r3.click_category_ids == [5, 6] and r3.age == 41 and r3.sex is None
    r4 = rows[4]
    assert r4.session_id is None and r4.search_keywords == [] and r4.click_category_ids == []


@pytest.mark.parametrize(
    "text,status",
    [
        ('{"product_status": 0}', 0),
        ('{"product_status": 1}', 1),
        ('{"product_status": 2}', 2),
        ('{"product_status": 1, "color": "red"}', 1),
        ('{product_status: 1}', None),
        ('{"product_status": "1"}', None),
        ('{"status": 1}', None),
        ('{"product_status": 1', None),
        ("null", None),
        ("", None),
        (None, None),
        ('{"product_status": 1.5}', None),
        ('{"product_status": 1}] junk', None),
        ('{"product_status": 1}, "end": 1}', None),
        ('{"product_status": 1, "a": NaN}', None),
    ],
)
def test_product_status(spark, text, status):
    df = spark.createDataFrame([(1, "p", text)], PRODUCTS)
    assert product_status(df).first().product_status == status
