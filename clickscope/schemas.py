"""Declared schemas of the raw tables and of the canonical frames.

Raw tables are always read under these schemas, never inferred, so a drifting
file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    DateType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ACTIONS = _struct(
    ("date", StringType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", StringType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
)

USERS = _struct(
    ("user_id", LongType()),
    ("username", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("professional", StringType()),
    ("city", StringType()),
    ("sex", StringType()),
)

PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("extend_info", StringType()),
)

AD_CLICK_LOG = _struct(
    ("log_partition", IntegerType()),
    ("log_offset", LongType()),
    ("ingest_ts", TimestampType()),
    ("value", StringType()),
)

PACKED_SESSIONS = _struct(
    ("export_id", LongType()),
    ("record", StringType()),
)

RAW_SCHEMAS = {
    "user_visit_action": RAW_ACTIONS,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "ad_click_log": AD_CLICK_LOG,
    "packed_sessions": PACKED_SESSIONS,
}

ACTIONS = _struct(
    ("date", DateType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_ts", TimestampNTZType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", ArrayType(LongType())),
    ("order_product_ids", ArrayType(LongType())),
    ("pay_category_ids", ArrayType(LongType())),
    ("pay_product_ids", ArrayType(LongType())),
    ("city_id", LongType()),
)

SESSIONS = _struct(
    ("session_id", StringType()),
    ("user_id", LongType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("visit_length", LongType()),
    ("step_length", LongType()),
    ("search_keywords", ArrayType(StringType())),
    ("click_category_ids", ArrayType(LongType())),
)

AD_CLICKS = _struct(
    ("log_partition", IntegerType()),
    ("log_offset", LongType()),
    ("ts", TimestampType()),
    ("province", IntegerType()),
    ("city", IntegerType()),
    ("user_id", LongType()),
    ("ad_id", LongType()),
)

