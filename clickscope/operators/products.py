"""Product catalogue typing and the legacy packed session export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.lists import split_id_list


def product_status(products: DataFrame) -> DataFrame:
    """Products with ``product_status`` read from the JSON attribute.

    The value is kept when ``extend_info`` is a standard JSON object whose
    ``product_status`` is a JSON integer; malformed JSON, unquoted keys, quoted
    numbers, a missing key, NULL and empty text all give NULL.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Text after the object ends the list early or adds to it, or else keeps "end" from being read.
    text = F.col("extend_info")
    as_item = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<product_status: int>>", strict)
    as_field = F.from_json(F.concat(F.lit('{"value": '), text, F.lit(', "end": 1}')), "struct<value: struct<product_status: int>, end: int>", strict)
    status = F.when((F.size(as_item) == 1) & (as_field["end"] == 1), as_field["value"]["product_status"])
    return products.select("product_id", "product_name", status.alias("product_status"))


# Keys of a packed session record.
PACKED_KEYS = (
    "sessionid",
    "searchKeywords",
    "clickCategoryIds",
    "visitLength",
    "stepLength",
    "startTime",
    "age",
    "professional",
    "sex",
    "city",
)


def _packed_pairs(record: Column) -> Column:
    """``key=value`` pairs of a record that split into exactly two parts with a value."""
    pairs = F.transform(F.split(record, r"\|", -1), lambda p: F.split(p, "=", -1))
    return F.filter(pairs, lambda a: (F.size(a) == 2) & (F.get(a, 1) != F.lit("")))


def _field(pairs: Column, key: str) -> Column:
    """Value of the first pair named ``key``; the text ``null`` means NULL."""
    value = F.get(F.get(F.filter(pairs, lambda a: F.get(a, 0) == F.lit(key)), 0), 1)
    return F.when(value != F.lit("null"), value)


def unpack_session_records(packed: DataFrame) -> DataFrame:
    """Typed columns of packed ``key=value|...`` session records.

    The first pair with a key wins; unknown keys are ignored; numbers that are
    not integers become NULL; id lists drop empty or non-integer items.
    """
    pairs = _packed_pairs(F.col("record"))
    with_pairs = packed.select("export_id", pairs.alias("pairs"))
    p = F.col("pairs")
    keywords = _field(p, "searchKeywords")
    ids = _field(p, "clickCategoryIds")
    return with_pairs.select(
        "export_id",
        _field(p, "sessionid").alias("session_id"),
        F.when(keywords.isNull(), F.array().cast("array<string>")).otherwise(F.split(keywords, ",", -1)).alias("search_keywords"),
        split_id_list(ids).alias("click_category_ids"),
        F.trim(_field(p, "visitLength")).try_cast("bigint").alias("visit_length"),
        F.trim(_field(p, "stepLength")).try_cast("bigint").alias("step_length"),
        _field(p, "startTime").alias("start_time"),
        F.trim(_field(p, "age")).try_cast("int").alias("age"),
        _field(p, "professional").alias("professional"),
        _field(p, "sex").alias("sex"),
        _field(p, "city").alias("city"),
    )
