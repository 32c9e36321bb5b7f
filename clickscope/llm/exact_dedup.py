"""Exact duplicates of texts, with frequent texts split off before the shuffle.

A text that makes up a large share of the corpus would send all its rows to one
task.  Misra-Gries summaries, one per task and merged by sum, name the digests
that may be frequent.  Their groups are counted exactly and, being few, are
broadcast, so rows of frequent texts never move.  All other digests go through an
ordinary shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each text with A-Z lower-cased; a null text counts as empty."""

    def digests(batches):
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), ""))
            values = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digests, "doc_id long, digest binary"
    )


def misra_gries(items, counters: int, counts: Counter | None = None) -> Counter:
    """Add ``items`` to a Misra-Gries summary of at most ``counters`` entries.

    Every item making up more than 1 / (counters + 1) of the stream stays in it.
    """
    counts = Counter() if counts is None else counts
    counts.update(items)
    if len(counts) > counters:
        cut = sorted(counts.values(), reverse=True)[counters]
        counts = Counter({item: n - cut for item, n in counts.items() if n > cut})
    return counts


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, holding every one frequent enough to matter."""

    def summarise(batches):
        counts = Counter()
        for batch in batches:
            counts = misra_gries(batch.column(0).to_pylist(), counters, counts)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        )

    merged = digests.select("digest").mapInArrow(summarise, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, digest).

    Of equal texts (A-Z case ignored) the row with the largest ``doc_id`` is kept.
    Null texts equal empty ones.  A row without an id is kept only if no row of its
    group has one; rows repeating the kept id are all marked kept.  Other columns
    are ignored.
    """
    digests = cut_lineage(text_digests(docs))
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    # At most `counters` rows of about 60 bytes each, whatever the corpus holds.
    winners = F.broadcast(
        cut_lineage(digests.join(F.broadcast(frequent_digests(digests, counters)), "digest").groupBy("digest").agg(*group))
    )
    same = Window.partitionBy("digest")
    columns = ["doc_id", "keep_id", "group_size", "digest"]
    frequent = digests.join(winners, "digest").select(columns)
    others = digests.join(winners, "digest", "left_anti").select(
        "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"), "digest"
    )
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
