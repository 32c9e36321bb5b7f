"""Comma-separated id lists as typed arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# An id list item: an optional sign and digits; the cast still rejects values beyond BIGINT.
ID_ITEM_PATTERN = r"^[+-]?\d{1,19}\z"
_WHITE_SPACE = " \t\n\r\x0b\x0c"


def split_id_list(text: Column) -> Column:
    """``ARRAY<BIGINT>`` of a comma-separated id list.

    Items are trimmed; empty or non-integer items are dropped; order and
    repeats are kept; NULL or empty text gives an empty array.  Items are
    checked against a pattern before a plain cast, which is far cheaper than
    letting a cast fail.
    """
    items = F.filter(F.transform(F.split(text, ","), lambda x: F.btrim(x, F.lit(_WHITE_SPACE))), lambda x: x.rlike(ID_ITEM_PATTERN))
    ids = F.filter(F.transform(items, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    return F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<bigint>")).otherwise(ids)
