"""Page flows within sessions: moves, conversion, funnels and page importance.

Within a session, rows are ordered by ``action_ts`` then ``page_id``; rows with
the same time and page are interchangeable, so the page sequence is well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage


def page_runs(actions: DataFrame) -> DataFrame:
    """Rows collapsed to ``(session_id, action_ts, page_id, c)``.

    Rows of a session with the same time and page are interchangeable in the
    session's order, so a session is fully described by these runs.  Collapsing
    first bounds every later window by the distinct seconds a session spans,
    not by its row count: a hot session (for instance the NULL-id one) never
    has to be sorted row by row in one task.
    """
    return actions.groupBy("session_id", "action_ts", "page_id").agg(F.count(F.lit(1)).alias("c"))


_EDGE = "struct<edge:int,session_id:string,hour:timestamp_ntz,from_page:bigint,to_page:bigint,moves:bigint>"


def page_transition_counts(actions: DataFrame) -> DataFrame:
    """How often each direct page-to-page move occurs within sessions (self-moves included)."""
    return _moves_and_views(actions, with_views=False).select("from_page", "to_page", "moves")


def _moves_and_views(actions: DataFrame, with_views: bool) -> DataFrame:
    """(from_page, to_page, is_view, moves): moves and, if asked, how often each page was viewed.

    Over the collapsed runs ordered by (time, page), a session's moves are the
    c - 1 repeats inside each run plus one move from each run to the next.  So
    that no task orders a whole session, runs are linked in two levels.  One
    ordered window per (session, hour) emits the moves inside the hour (edge 0)
    and the hour's first run (edge 1) and last run (edge 2); the boundary runs,
    two rows per session hour, are then ordered over the session to link each
    hour's last run to the next hour's first run.  Both levels read the same
    window output, so the actions are scanned and shuffled once.
    """
    runs = page_runs(actions).withColumn("hour", F.date_trunc("hour", F.col("action_ts")))
    in_hour = Window.partitionBy("session_id", "hour").orderBy("action_ts", "page_id")
    linked = (
        runs.withColumn("next_page", F.lead("page_id").over(in_hour))
        .withColumn("is_first", F.lag(F.lit(1)).over(in_hour).isNull())
        .withColumn("is_last", F.lead(F.lit(1)).over(in_hour).isNull())
    )
    none = F.lit(None)
    page, sess, hour = F.col("page_id"), F.col("session_id"), F.col("hour")

    def edge(cond, *fields):
        return F.when(cond, F.array(F.struct(*fields).cast(_EDGE))).otherwise(F.array().cast(f"array<{_EDGE}>"))

    views = [edge(page.isNotNull(), F.lit(3), none, none, page, none, F.col("c"))] if with_views else []
    edges = linked.select(
        F.inline(
            F.concat(
                *views,
                edge(F.col("c") > 1, F.lit(0), none, none, page, page, F.col("c") - 1),
                edge(F.col("next_page").isNotNull(), F.lit(0), none, none, page, F.col("next_page"), F.lit(1)),
                edge(F.col("is_first"), F.lit(1), sess, hour, none, page, none),
                edge(F.col("is_last"), F.lit(2), sess, hour, page, none, none),
            )
        )
    )
    is_view = (F.col("edge") == 3).alias("is_view")
    within_hours = edges.where(F.col("edge").isin(0, 3)).select("from_page", "to_page", is_view, "moves")
    over_hours = Window.partitionBy("session_id").orderBy("hour", "edge")
    across_hours = (
        edges.where(F.col("edge").isin(1, 2))
        .withColumn("prev_last", F.lag("from_page").over(over_hours))
        .where((F.col("edge") == 1) & F.col("prev_last").isNotNull() & F.col("to_page").isNotNull())
        .select(F.col("prev_last").alias("from_page"), "to_page", F.lit(False).alias("is_view"), F.lit(1).cast("bigint").alias("moves"))
    )
    return (
        within_hours.unionByName(across_hours)
        .groupBy("from_page", "to_page", "is_view")
        .agg(F.sum("moves").cast("bigint").alias("moves"))
    )


def _flow_pairs(spark: SparkSession, flow: tuple[int, ...]) -> DataFrame:
    rows = [(f"{a}_{b}", int(a), int(b)) for a, b in dict.fromkeys(zip(flow, flow[1:]))]
    return spark.createDataFrame(rows, "page_flow string, from_page bigint, to_page bigint")


def page_conversion(actions: DataFrame, flow: tuple[int, ...]) -> DataFrame:
    """For each adjacent pair a, b of ``flow``: moves a to b, views of a, and their ratio.

    The flow is a parameter of a few pages, so its pairs are broadcast.  Moves and views
    come from one pass over the actions.
    """
    if len(flow) < 2:
        raise ValueError("a page flow needs at least two pages")
    spark = actions.sparkSession
    pairs = _flow_pairs(spark, flow)
    counted = cut_lineage(_moves_and_views(actions, with_views=True))
    moves = counted.where("not is_view").select("from_page", "to_page", "moves")
    views = counted.where("is_view").select("from_page", F.col("moves").alias("views"))
    out = F.broadcast(pairs).join(moves, ["from_page", "to_page"], "left").join(views, "from_page", "left")
    moves_c = F.coalesce("moves", F.lit(0)).cast("bigint")
    views_c = F.coalesce("views", F.lit(0)).cast("bigint")
    return out.select(
        "page_flow",
        "from_page",
        "to_page",
        moves_c.alias("moves"),
        views_c.alias("views"),
        F.when(views_c > 0, moves_c.cast("double") / views_c).otherwise(F.lit(0.0)).alias("conversion_rate"),
    )


def page_flow_funnel(actions: DataFrame, flow: tuple[int, ...]) -> DataFrame:
    """Sessions whose page sequence contains the first k flow pages in order, per k."""
    counts = _reached_steps(actions, flow).groupBy("step").agg(F.count(F.lit(1)).alias("sessions"))
    steps = actions.sparkSession.range(1).select(_flow_steps(flow))
    return _with_zeros(steps, counts, ["step"])


def page_flow_funnel_by_day(actions: DataFrame, flow: tuple[int, ...]) -> DataFrame:
    """``page_flow_funnel`` of the sessions starting on each day.

    A session counts wholly on the day of its earliest action, even past midnight.
    """
    starts = cut_lineage(actions.groupBy("session_id").agg(F.to_date(F.min("action_ts")).alias("day")))
    reached = _reached_steps(actions, flow).withColumnRenamed("session_id", "r_session")
    counts = (
        reached.join(starts, F.col("r_session").eqNullSafe(F.col("session_id")))
        .groupBy("day", "step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    steps = starts.select("day").distinct().select("day", _flow_steps(flow))
    return _with_zeros(steps, counts, ["day", "step"])


def _flow_steps(flow: tuple[int, ...]) -> Column:
    """Generates (step, page_id) of every step, from 1."""
    return F.inline(F.array(*[
        F.struct(F.lit(k).alias("step"), F.lit(int(page)).cast("bigint").alias("page_id")) for k, page in enumerate(flow, start=1)
    ]))


def _with_zeros(steps: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    return steps.join(counts, keys, "left").select(*keys, "page_id", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def _reached_steps(actions: DataFrame, flow: tuple[int, ...]) -> DataFrame:
    """(session_id, step) for every session and each step of the flow that it reaches.

    A greedy subsequence match is optimal, so step k is, per session that
    reached step k-1, the first occurrence of the k-th flow page after the one
    matched at step k-1.  Occurrences are addressed as (time, page, j), j
    counting the repeats of a page at one time, over the collapsed page runs;
    each step is a join of one row per reached session with the runs on that
    step's page, and needs no per-session sort.
    """
    if not flow:
        raise ValueError("a page flow needs at least one page")
    pages = sorted({int(p) for p in flow})
    runs = cut_lineage(page_runs(actions.where(F.col("page_id").isin(pages))))
    reached = steps = None
    for k, page in enumerate(flow, start=1):
        on_page = runs.where(F.col("page_id") == F.lit(int(page)))
        if reached is None:
            step = on_page.groupBy("session_id").agg(
                F.min(F.struct("action_ts", "page_id", F.lit(0).alias("j"))).alias("pos")
            )
        else:
            prior = reached.select(F.col("session_id").alias("r_session"), F.col("pos").alias("prev"))
            ts, pg = F.col("action_ts"), F.col("page_id")
            pts, ppg, pj = F.col("prev.action_ts"), F.col("prev.page_id"), F.col("prev.j")
            later = (ts > pts) | ((ts == pts) & (pg > ppg))
            same = (ts == pts) & (pg == ppg) & (pj + 1 < F.col("c"))
            j = F.when(later, F.lit(0)).when(same, pj + 1)
            step = (
                on_page.join(prior, F.col("session_id").eqNullSafe(F.col("r_session")))
                .withColumn("j", j)
                .where(F.col("j").isNotNull())
                .groupBy("session_id")
                .agg(F.min(F.struct("action_ts", "page_id", "j")).alias("pos"))
            )
        reached = cut_lineage(step)
        here = reached.select("session_id", F.lit(k).alias("step"))
        steps = here if steps is None else steps.unionByName(here)
    return steps


def page_transition_rank(
    actions: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300
) -> DataFrame:
    """Stationary page importance under observed moves, with random restarts.

    Power iteration over the aggregated move graph: each round is one join of
    the ranks with the weighted edges and one aggregate; the mass of pages
    without outgoing moves is spread evenly.  Each round reads the previous
    ranks twice (for the inflow and for the change), so every round is cut into
    a written table; that keeps plans flat and lets a lost executor resume from
    the last round.
    Iterates until the L1 change is below ``tol``; raises if ``max_iter`` rounds do not get there.
    """
    nodes = cut_lineage(actions.select("page_id").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("page_id", F.lit(0.0).alias("rank"))
    edges = cut_lineage(page_transition_counts(actions))
    out_w = edges.groupBy("from_page").agg(F.sum("moves").alias("w_out"))
    links = cut_lineage(
        edges.join(out_w, "from_page").select(
            "from_page", "to_page", (F.col("moves") / F.col("w_out")).alias("share")
        )
    )
    has_out = out_w.select(F.col("from_page").alias("page_id"), F.lit(True).alias("has_out"))
    base = cut_lineage(nodes.join(has_out, "page_id", "left").select("page_id", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    ranks = cut_lineage(base.select("page_id", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        inflow = (
            ranks.join(links, ranks["page_id"] == links["from_page"])
            .groupBy(F.col("to_page").alias("page_id"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        old = ranks.select("page_id", F.col("rank").alias("old_rank"))
        new = (
            base.join(inflow, "page_id", "left")
            .join(old, "page_id")
            .select(
                "page_id",
                "has_out",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
                ).alias("rank"),
                "old_rank",
            )
        )
        new = cut_lineage(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old_rank"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.drop("old_rank")
        dangling = stats["dangling"]
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle to {tol} within {max_iter} rounds")
    return ranks.select("page_id", "rank")
