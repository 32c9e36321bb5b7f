"""Page paths that many sessions share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage

_COUNTS = "block long, path array<bigint>, sessions long"
# A path must be in about this many sessions of a block to count as frequent there: fewer would let chance paths in.
_BLOCK_SUPPORT = 500


def _next_places(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pages, starts, after): ``after[place, i]`` is the place behind the next ``pages[i]`` of the session, 0 if none comes.

    Places number the rows of all sessions, with one more at the end of each; ``starts`` holds the first of each.
    """
    shown = block["shown"].combine_chunks()
    sizes = pc.list_value_length(shown).to_numpy(zero_copy_only=False).astype(np.int64)
    pages, page = np.unique(shown.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    ends = np.cumsum(sizes + 1) - 1
    place = np.arange(len(page)) + np.repeat(np.arange(len(sizes)), sizes)
    after = np.full((len(page) + len(sizes), len(pages)), np.iinfo(np.int32).max, np.int32)
    after[place, page] = place + 1
    after = np.minimum.accumulate(after[::-1], axis=0)[::-1]
    after[after > np.repeat(ends, sizes + 1)[:, None]] = 0  # the next such page is another session's
    return pages, ends - sizes, after


def _counted(block: pa.Table, paths: list, sessions: list) -> pa.Table:
    return pa.table({
        "block": pa.array([block["block"][0].as_py()] * len(paths), pa.int64()),
        "path": pa.array(paths, pa.list_(pa.int64())), "sessions": pa.array(sessions, pa.int64()),
    })


def _frequent_in_block(min_support: float):
    """Paths of two or more pages that at least ``min_support`` of a block's sessions share."""

    def run(block: pa.Table) -> pa.Table:
        pages, starts, after = _next_places(block)
        least = min_support * len(starts) * (1 - 1e-9)
        paths, sessions, todo = [], [], [([], starts)]
        while todo:
            path, places = todo.pop()
            reached = after[places]
            counts = np.count_nonzero(reached, axis=0)
            for i in np.flatnonzero(counts >= least):
                longer = [*path, int(pages[i])]
                todo.append((longer, reached[reached[:, i] > 0, i]))
                if path:
                    paths.append(longer)
                    sessions.append(int(counts[i]))
        return _counted(block, paths, sessions)

    return run


def _count_in_block(block: pa.Table, asked: pa.Table) -> pa.Table:
    """How many of a block's sessions share each path asked for."""
    paths, sessions = asked["path"].to_pylist(), []
    if paths:
        pages, starts, after = _next_places(block)
        column = {int(p): i for i, p in enumerate(pages)}
        for path in paths:
            places = starts
            for page in path:
                places = after[places, column[page]] if page in column else places[:0]
                places = places[places > 0]
            sessions.append(len(places))
    return _counted(block, paths, sessions)


def frequent_page_paths(actions: DataFrame, min_support: float = 0.2) -> DataFrame:
    """(path, sessions, support) of every path of two or more pages in at least ``min_support`` of the sessions.

    A session shares a path if it shows its pages in that order, other pages in between
    or not.  Pages are ordered by time, then id; rows without a session id are one session.
    Pages that too few sessions show cannot be on such a path and are left out before
    sessions are put in order.

    Sessions are dealt out to blocks of bounded size.  A path that is frequent overall is
    frequent in at least one block, so each block names its own frequent paths, and the
    blocks that did not name a path then count it too.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    rows = cut_lineage(actions.select(F.coalesce(F.concat(F.lit("s"), "session_id"), F.lit("")).alias("session"), "action_ts", "page_id"))
    sessions = rows.agg(F.count_distinct("session")).first()[0]
    if not sessions:
        return actions.sparkSession.createDataFrame([], "path array<bigint>, sessions bigint, support double")
    # The count of sessions decides, as the share times the number of sessions may be rounded.
    support = lambda n: F.col(n) / F.lit(float(sessions))
    pages = rows.groupBy("page_id").agg(F.count_distinct("session").alias("n")).where(support("n") >= min_support).select("page_id")
    order = F.array_sort(F.collect_list(F.struct("action_ts", "page_id")))
    blocks = int(sessions * min_support / _BLOCK_SUPPORT) + 1
    shown = cut_lineage(rows.join(pages, "page_id").groupBy("session").agg(order["page_id"].alias("shown")).select(
        F.pmod(F.xxhash64("session"), F.lit(blocks)).alias("block"), "shown"
    ))
    named = cut_lineage(shown.groupBy("block").applyInArrow(_frequent_in_block(min_support), _COUNTS))
    everywhere = named.select("path").distinct().crossJoin(shown.select(F.col("block").alias("block")).distinct())
    asked = everywhere.join(named, ["block", "path"], "left_anti")
    others = shown.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_count_in_block, _COUNTS)
    found = named.unionByName(others).groupBy("path").agg(F.sum("sessions").alias("sessions"))
    return found.where(support("sessions") >= min_support).select("path", "sessions", support("sessions").alias("support"))
