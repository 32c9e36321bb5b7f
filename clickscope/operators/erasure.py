"""Remove given users from the raw tables, as a deletion request demands.

Each function returns the rows that stay, unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.messages import parse_message


def check_user_ids(user_ids: int | Iterable[int]) -> list[int]:
    """The ids as a sorted list; refuses none at all, and -1, which marks visitors without an account."""
    ids = sorted({int(i) for i in ([user_ids] if isinstance(user_ids, int) else user_ids)})
    if not ids or ids[0] < 0:
        raise ValueError(f"user_ids must name at least one user and no negative id, got {ids}")
    return ids


def _listed(column: Column, ids: list[int]) -> Column:
    return F.coalesce(column.isin(ids), F.lit(False))


def users_without(users: DataFrame, ids: list[int]) -> DataFrame:
    return users.where(~_listed(F.col("user_id"), ids))


def actions_without(actions: DataFrame, ids: list[int]) -> DataFrame:
    """Also drops what a listed user did before logging in: rows without a user in a session of theirs.

    Only rows without a user are compared with those sessions; all others stay where they are.
    """
    sessions = actions.where(_listed(F.col("user_id"), ids)).select("session_id").distinct()
    anonymous = F.coalesce(F.col("user_id") == -1, F.lit(False))
    others = actions.where(~anonymous & ~_listed(F.col("user_id"), ids))
    return others.unionByName(actions.where(anonymous).join(sessions, "session_id", "left_anti").select(actions.columns))


def ad_clicks_without(log: DataFrame, ids: list[int]) -> DataFrame:
    """Also drops malformed messages that hold a listed id as a whole run of digits."""
    message = parse_message(F.col("value"))
    numbers = F.regexp_extract_all("value", F.lit("([0-9]+)"))
    mentioned = F.arrays_overlap(numbers, F.array(*[F.lit(str(i)) for i in ids]))
    return log.where(~F.coalesce(F.when(message.isNotNull(), _listed(message["user_id"], ids)).otherwise(mentioned), F.lit(False)))
