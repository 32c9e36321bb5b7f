"""Share of each ad in the payments that follow whole paths of ad clicks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.attribution import _floor_div, _utc_second
from clickscope.storage import cut_lineage
from clickscope.streaming.ad_clicks import CLICK_FIELDS

_HOUR = 3600


def click_journeys(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Distinct clicks with the time of the payment that closes their journey, NULL if none does.

    Columns: user_id, ad_id, ms, hour, paid (seconds).  The next payment is looked up within
    an hour, and hours pass it back over one row each, so no task orders all that a user did.
    Clicks and times are used several times below and are stored, so that each input is parsed once.
    """
    ms = F.unix_millis("ts")
    second = _floor_div(ms + F.pmod(-ms, F.lit(1000)), 1000)  # payments fall on whole seconds
    distinct = cut_lineage(clicks.select(*CLICK_FIELDS).distinct().select("user_id", "ad_id", ms.alias("ms"), second.alias("second")))
    paid = actions.where(F.col("user_id").isNotNull() & (F.size("pay_category_ids") > 0)).select(
        "user_id", _utc_second(F.col("action_ts")).alias("second")
    ).distinct().withColumn("paid", F.col("second"))
    hour = _floor_div(F.col("second"), _HOUR).alias("hour")
    seconds = distinct.select("user_id", "second").distinct().unionByName(paid, allowMissingColumns=True)
    seconds = cut_lineage(seconds.groupBy("user_id", "second", hour).agg(F.max("paid").alias("paid")))
    within = Window.partitionBy("user_id", "hour").orderBy(F.desc("second"))
    after = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy("user_id", "hour").agg(F.min("paid").alias("first_paid"))
    hours = hours.select("user_id", "hour", F.last("first_paid", ignorenulls=True).over(after).alias("later"))
    closed = seconds.withColumn("paid", F.last("paid", ignorenulls=True).over(within)).join(hours, ["user_id", "hour"])
    return distinct.join(closed.select("user_id", "second", "hour", F.coalesce("paid", "later").alias("paid")), ["user_id", "second"]).drop("second")


def ad_moves(journeys: DataFrame) -> DataFrame:
    """(ad_id, next_ad, n): moves between consecutive clicks of a journey.

    A journey starts with a move from NULL; its end is no row here.
    """
    within = Window.partitionBy("user_id", "hour").orderBy("ms", "ad_id")
    before = Window.partitionBy("user_id").orderBy("hour")
    click = F.struct("ad_id", "paid")
    last = journeys.groupBy("user_id", "hour").agg(F.max_by(click, F.struct("ms", "ad_id")).alias("last"))
    last = last.select("user_id", "hour", F.lag("last").over(before).alias("hour_before"))
    moves = journeys.withColumn("previous", F.lag(click).over(within)).join(last, ["user_id", "hour"])
    previous = F.coalesce("previous", "hour_before")
    same = previous.isNotNull() & previous["paid"].eqNullSafe(F.col("paid"))
    return moves.groupBy(F.when(same, previous["ad_id"]).alias("ad_id"), F.col("ad_id").alias("next_ad")).agg(F.count(F.lit(1)).alias("n"))


def removal_effects(moves: pa.Table) -> pa.Table:
    """(ad_id, removal_effect, conversions) from (ad_id, next_ad, n), where NULL is the start before and conversion after.

    The effect of an ad is the share of conversions lost if every move into it led to loss
    instead.  With visits V = (1 - M)**-1 of the chain M between ads, a walk ever meets ad a
    with chance V[start, a] / V[a, a]; what it would still convert from there is lost.
    """
    ads = pc.unique(moves["next_ad"].drop_null())
    index = lambda name: pc.fill_null(pc.index_in(moves[name], value_set=ads), len(ads)).to_numpy()
    counts = np.zeros((len(ads) + 1, len(ads) + 1))
    counts[index("ad_id"), index("next_ad")] = moves["n"].to_numpy()
    clicks, won = counts[:, :-1].sum(axis=0), counts[:, -1].sum()  # every click is moved into once and left once
    effects = shares = np.zeros(len(ads))
    if won:
        visits = np.linalg.inv(np.eye(len(ads)) - counts[:-1, :-1] / clicks[:, None])
        converts = visits @ (counts[:-1, -1] / clicks)
        start = counts[-1, :-1] / counts[-1].sum()
        effects = (start @ visits) / np.diag(visits) * converts / (start @ converts)
        shares = won * effects / effects.sum()
    return pa.table({"ad_id": ads, "removal_effect": effects, "conversions": shares})


def ad_path_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per clicked ad: journeys holding it, its removal effect, and its share of the converted journeys.

    A payment closes a journey of all its user's clicks since the payment before; clicks
    that no payment follows are a lost journey.  Journeys are read as walks of a Markov
    chain over ads.  One task solves its counts, a row for each pair of consecutive ads,
    which suits up to some ten thousand ads.
    """
    journeys = cut_lineage(click_journeys(clicks, actions))
    ended = journeys.where("paid is not null").groupBy("user_id", "paid").agg(F.max_by("ad_id", F.struct("ms", "ad_id")).alias("ad_id"))
    won = ended.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n")).select("ad_id", F.lit(None).cast("bigint").alias("next_ad"), "n")
    effects = ad_moves(journeys).unionByName(won).groupBy().applyInArrow(
        removal_effects, "ad_id bigint, removal_effect double, conversions double"
    )
    held = journeys.select("user_id", "paid", "ad_id").distinct().groupBy("ad_id").agg(F.count(F.lit(1)).alias("journeys"))
    return held.join(effects, "ad_id").select("ad_id", "journeys", "removal_effect", "conversions")
