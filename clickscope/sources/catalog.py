"""Catalog tables: load a DataFrame as a table, replacing any earlier version."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | tuple[str, ...] = (),
    path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a new table, let it take the place of table ``name``, and read it back.

    The old table is dropped only once the new one is complete, so a failed write leaves
    it as it was, and ``df`` may be derived from it.

    ``partition_by`` lays files out by those columns (the action table is
    partitioned by ``date``, so date-range reads prune to the matching folders).
    Rows are gathered by partition first, large partitions in several tasks, so that there
    are few files.  ``path`` makes the table external, in a folder of its own below that
    location; otherwise it is managed under the warehouse.  Rows are written as they are: NULLs, empty text and
    repeats are kept.  The read-back keeps the input's column order.
    """
    if not _NAME.fullmatch(name):
        raise ValueError(f"invalid table name {name!r}")
    spark = df.sparkSession
    run = uuid.uuid4().hex
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", f"{path}/{run}")
    writer.saveAsTable(f"{name}_{run}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {name}_{run} RENAME TO {name}")
    return spark.table(name).select(*df.columns)
