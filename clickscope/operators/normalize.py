"""Typing of raw actions, and the rows that cannot be typed.

``normalize_actions`` is the single place where raw text becomes canonical
columns; every session job reads its output.  Rows whose time or date does not
parse are never dropped silently: ``quarantine_actions`` returns them with a
reason, and the two outputs partition the input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.lists import split_id_list
from clickscope.functions.times import parse_action_time, parse_day, seconds_between, time_key
from clickscope.params import check_day
from clickscope.schemas import RAW_ACTIONS

_TS = "__action_ts"
_DAY = "__day"


def _absent_id(c: Column) -> Column:
    """``-1`` marks an absent id."""
    return F.when(c != F.lit(-1), c)


def _checked(raw: DataFrame) -> DataFrame:
    return raw.withColumn(_TS, parse_action_time(F.col("action_time"))).withColumn(
        _DAY, parse_day(F.col("date"))
    )


def _typed_columns() -> list[Column]:
    return [
        F.col(_DAY).alias("date"),
        _absent_id(F.col("user_id")).alias("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        F.col(_TS).alias("action_ts"),
        F.when(F.col("search_keyword") != F.lit(""), F.col("search_keyword")).alias("search_keyword"),
        _absent_id(F.col("click_category_id")).alias("click_category_id"),
        _absent_id(F.col("click_product_id")).alias("click_product_id"),
        split_id_list(F.col("order_category_ids")).alias("order_category_ids"),
        split_id_list(F.col("order_product_ids")).alias("order_product_ids"),
        split_id_list(F.col("pay_category_ids")).alias("pay_category_ids"),
        split_id_list(F.col("pay_product_ids")).alias("pay_product_ids"),
        F.col("city_id"),
    ]


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Canonical actions of the rows whose date and time parse.

    Times become ``TIMESTAMP_NTZ`` and dates ``DATE``; ``-1`` ids and empty
    keywords become NULL; id lists become arrays (trimmed, empty items dropped,
    order and repeats kept).  Repeated rows stay.
    """
    return _checked(raw).where(F.col(_TS).isNotNull() & F.col(_DAY).isNotNull()).select(*_typed_columns())


def quarantine_actions(raw: DataFrame) -> DataFrame:
    """Raw rows that ``normalize_actions`` rejects, unchanged, plus ``reason``.

    ``null_time`` when the time is NULL, ``bad_time`` when it does not parse,
    otherwise ``bad_date``.
    """
    reason = (
        F.when(F.col("action_time").isNull(), F.lit("null_time"))
        .when(F.col(_TS).isNull(), F.lit("bad_time"))
        .when(F.col(_DAY).isNull(), F.lit("bad_date"))
    )
    raw_columns = [F.col(f.name) for f in RAW_ACTIONS.fields]
    return (
        _checked(raw)
        .where(F.col(_TS).isNull() | F.col(_DAY).isNull())
        .select(*raw_columns, reason.alias("reason"))
    )


def actions_for_relative_day(actions: DataFrame, as_of: str | _dt.date | None = None, days_back: int = 0) -> DataFrame:
    """Actions filed on ``as_of`` minus ``days_back`` days (default: today).

    ``as_of`` is injectable so scheduled runs can be replayed and tested.
    """
    if days_back < 0:
        raise ValueError("days_back must be >= 0")
    anchor = F.current_date() if as_of is None else F.lit(check_day(as_of, "as_of")).cast("date")
    return actions.where(F.col("date") == F.date_sub(anchor, int(days_back)))


def actions_in_time_range(actions: DataFrame, lo: str | _dt.datetime, hi: str | _dt.datetime) -> DataFrame:
    """Actions with ``lo < action_ts < hi`` plus whole seconds since ``lo``."""
    lo_ts = F.lit(str(lo)).cast("timestamp_ntz")
    hi_ts = F.lit(str(hi)).cast("timestamp_ntz")
    ts = F.col("action_ts")
    return actions.where((ts > lo_ts) & (ts < hi_ts)).withColumn(
        "seconds_from_start", seconds_between(lo_ts, ts)
    )


def actions_by_time_key(actions: DataFrame, granularity: str = "hour") -> DataFrame:
    """Action count per day, day key, hour, minute or second of ``action_ts``."""
    return (
        actions.select(time_key(F.col("action_ts"), granularity).alias("time_key"))
        .groupBy("time_key")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
