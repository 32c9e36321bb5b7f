"""The five-field ad-click message: ``ts_ms province city user_id ad_id``.

Fields are base-10 integers without a sign, joined by single spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid message: exactly five unsigned integers separated by single spaces, nothing else.
MESSAGE_PATTERN = r"^\d+ \d+ \d+ \d+ \d+\z"
# Largest epoch-millisecond value whose microseconds fit a Spark timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def parse_message(value: Column) -> Column:
    """Struct of typed fields, or NULL when the message is malformed.

    A message is malformed unless it matches the pattern, every field fits its
    type (32 bits for province and city, 64 bits otherwise) and the time fits a
    timestamp.
    """
    parts = F.split(value, " ")
    ts_ms = F.get(parts, 0).try_cast("bigint")
    province = F.get(parts, 1).try_cast("int")
    city = F.get(parts, 2).try_cast("int")
    user_id = F.get(parts, 3).try_cast("bigint")
    ad_id = F.get(parts, 4).try_cast("bigint")
    ok = (
        value.rlike(MESSAGE_PATTERN)
        & ts_ms.isNotNull()
        & (ts_ms <= _MAX_MILLIS)
        & province.isNotNull()
        & city.isNotNull()
        & user_id.isNotNull()
        & ad_id.isNotNull()
    )
    fields = F.struct(
        F.timestamp_millis(F.when(ok, ts_ms)).alias("ts"),
        province.alias("province"),
        city.alias("city"),
        user_id.alias("user_id"),
        ad_id.alias("ad_id"),
    )
    return F.when(F.coalesce(ok, F.lit(False)), fields)


def format_message(ts: Column, province: Column, city: Column, user_id: Column, ad_id: Column) -> Column:
    """The message text of typed click fields."""
    return F.concat_ws(
        " ",
        F.unix_millis(ts).cast("string"),
        province.cast("string"),
        city.cast("string"),
        user_id.cast("string"),
        ad_id.cast("string"),
    )
