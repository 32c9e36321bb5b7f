"""Raw tables of a data folder, read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.times import DAY_PATTERN
from clickscope.params import check_day
from clickscope.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table under its declared schema; columns are bound by name."""
    try:
        schema = RAW_SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; known: {sorted(RAW_SCHEMAS)}") from None
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def scan_actions(raw_actions: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Raw actions filed under ``start_date <= date <= end_date`` (inclusive).

    Both dates are required and validated before any read.  The comparison is
    on the ``date`` text, so it reaches the Parquet reader as pushed filters (and
    prunes partitions of a table partitioned by date); the text must also name a
    real day.  Late-filed rows follow the day they were filed under.
    """
    start = check_day(start_date, "start_date")
    end = check_day(end_date, "end_date")
    if start > end:
        raise ValueError(f"start_date {start} is after end_date {end}")
    date = F.col("date")
    return raw_actions.where(
        (date >= F.lit(start))
        & (date <= F.lit(end))
        & date.rlike(DAY_PATTERN)
        & F.try_to_date(date, "yyyy-MM-dd").isNotNull()
    )


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole user dimension under its fixed schema, rows unchanged."""
    return read_table(spark, data_dir, "user_info")
