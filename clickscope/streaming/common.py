"""Stream sources, the upsert-log sink and helpers to run a query to completion."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickscope.schemas import RAW_SCHEMAS

BATCH_COLUMN = "batch_id"


def file_stream(
    spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` found in ``source_dir`` under its declared schema.

    Files or folders of files named ``<table>.parquet`` or ``<table>-*.parquet`` are
    picked up as they appear; the schema is never inferred.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}{{,-*}}.parquet")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Stream a topic as ``(log_partition, log_offset, ingest_ts, value)`` rows.

    Requires the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("value"),
    )


def upsert_log_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's changed rows to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What batches have written under ``path``; empty if nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Latest row per key of an upsert log (NULL keys form one key); empty if nothing was written."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], schema)
        raise
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*[f.name for f in schema.fields])


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session setting for the queries that run inside; file sinks read theirs anew with each batch."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``available_now`` processes what exists and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising their failure if any."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")
