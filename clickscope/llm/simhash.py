"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Random masks only make it likely that two similar fingerprints meet in some table.
Here the masks are built so that any two fingerprints within the radius agree on
all bits of at least one mask, so no link is lost.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.components import connected_components
from clickscope.storage import cut_lineage

BITS = 64


def covering_masks(radius: int, seed: int = 5) -> list[int]:
    """2^(radius+1) - 1 masks such that any ``radius`` bits all lie outside one of them.

    Each bit gets a vector over GF(2) with radius + 1 elements; mask v holds the bits
    whose vector has an odd product with v.  ``radius`` vectors never span the space,
    so some v is orthogonal to all of them.  Vectors are dealt out evenly.
    """
    size = 2 ** (radius + 1)
    vectors = np.random.default_rng(seed).permutation(np.arange(BITS) % (size - 1) + 1)
    return [sum(1 << bit for bit, x in enumerate(vectors) if (int(x) & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhash(text: str | None, words: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; without words, 0."""
    tokens = (text or "").encode().lower().split()  # bytes: ASCII white space, A-Z only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(tokens) - words + 1)
    starts = (ends - lengths)[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, n // 50_000 + 1):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed 64-bit integer."""

    def run(batches):
        for batch in batches:
            values = np.array([simhash(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _bucket_links(radius: int):
    """For each bucket, links within the radius that connect all that such links can connect."""

    def run(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                own = np.array(members.as_py(), np.int64).view(np.uint64)  # signed counts would ignore the sign bit
                left = np.arange(len(own))  # members that no link has reached
                while len(left) > 1:
                    front, left = left[:1], left[1:]
                    while len(front) and len(left):
                        near = np.bitwise_count(own[front, None] ^ own[None, left]) <= radius
                        hit = near.any(axis=0)
                        a.extend(own[front[near.argmax(axis=0)[hit]]].view(np.int64).tolist())
                        b.extend(own[left[hit]].view(np.int64).tolist())
                        front, left = left[hit], left[~hit]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _shared_buckets(todo: DataFrame, masks: list[int]) -> DataFrame:
    """(mask, key, fingerprint, n): the buckets of two or more fingerprints that ``masks`` deal ``todo`` out to.

    Every fingerprint comes once for each mask, which the estimated sizes leave out, so the
    join is told not to send either side whole to every task.
    """
    table = F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))
    keyed = todo.select("fingerprint", "mask", table.alias("next")).select(
        "fingerprint", F.col("mask").bitwiseOR(F.col("next")).alias("mask")
    ).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(sizes.hint("merge"), ["mask", "key"])


def fingerprint_links(prints: DataFrame, radius: int = 4, bucket_limit: int = 1024) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect every pair within ``radius`` bits.

    A bucket of more than ``bucket_limit`` fingerprints is dealt out again under a new
    set of covering masks on top of its own.  Each time about half of the free bits go,
    so buckets soon fit and no pair within the radius is lost.
    """
    todo = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    links = None
    for seed in count(5):  # the same masks again would not split a bucket of their own
        members = cut_lineage(_shared_buckets(todo, covering_masks(radius, seed)))
        buckets = members.where(F.col("n") <= bucket_limit).groupBy("mask", "key").agg(F.collect_set("fingerprint").alias("own"))
        found = buckets.select("own").mapInArrow(_bucket_links(radius), "a long, b long")
        links = found if links is None else links.unionByName(found)
        todo = members.where(F.col("n") > bucket_limit).select("fingerprint", "mask").distinct()
        if todo.isEmpty():
            return links.distinct()


def simhash_components(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links.  Texts without words
    (null, empty, blank) have fingerprint 0 and link like any other.  Equal
    fingerprints are compared once.  A row without an id takes part in no
    comparison and gets the component of its fingerprint, if another row has it.

    Fingerprints and links grow with the documents, so joins merge sorted parts of them:
    a broadcast would build the whole table in the driver's memory first.
    """
    prints = cut_lineage(fingerprints(docs, words))
    classes = cut_lineage(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    links = fingerprint_links(classes, radius)
    first = lambda side: classes.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id")).hint("merge")
    between = links.join(first("a"), "a").join(first("b"), "b")
    components = connected_components(between, "a_id", "b_id")
    labelled = classes.join(components.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicates_removed(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest id of each component, with all its columns."""
    kept = simhash_components(docs, words, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept.hint("merge"), "doc_id", "left_semi")
