"""Mix the sources of a corpus to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is the
repetition rate its source needs.  The count comes from inverting the
distribution at a hash of the document, so a re-run gives the same mix, no
source is gathered anywhere, and a source of any size costs one row of state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage


def hash_uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) fixed by the seed and the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") / F.lit(float(2**53))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, size_factor: float) -> DataFrame:
    """(source, rate, steps): mean repetitions per document and the Poisson distribution function.

    ``steps[k]`` is the chance of at most k repetitions.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.lit(1.0)
    else:
        if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
            raise ValueError("weights must hold a positive number and no negative one")
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(known, F.col("source")).cast("double"), F.lit(0.0))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    rates = sizes.withColumn("weight", weight).select(
        "source",
        (F.col("weight") / F.sum("weight").over(everything) * F.sum("n").over(everything) * size_factor / F.col("n")).alias("rate"),
    ).where("rate > 0")
    # ln p(k) = k ln(rate) - rate - ln k!, summed over k in the log domain so that high rates do not underflow.
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    terms = rates.select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
    so_far = Window.partitionBy("source").orderBy("k")
    log_p = F.sum(F.when(F.col("k") > 0, F.log("rate") - F.log(F.col("k").cast("double"))).otherwise(-F.col("rate"))).over(so_far)
    steps = terms.withColumn("log_p", log_p).withColumn("step", F.sum(F.exp("log_p")).over(so_far))
    return steps.groupBy("source").agg(
        F.first("rate").alias("rate"), F.sort_array(F.collect_list("step")).alias("steps")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, size_factor: float = 1.0, seed: int = 17
) -> DataFrame:
    """Documents repeated so that sources reach their target shares, in a random global order.

    ``weights`` gives each source's share (equal shares if None; a source not named
    gets none); the mix has about ``size_factor`` times as many rows as ``docs``.
    Returns the columns of ``docs``.  A null source is a source of its own and, with
    ``weights`` given, gets none.  Rows equal in id, text and source get equal counts.
    """
    # Written first, so that Spark knows its size: texts only move by source if the rates are too many to broadcast.
    rates = cut_lineage(source_rates(docs, weights, size_factor).select(F.col("source").alias("of"), "steps"))
    rows = docs.select(F.struct("*").alias("row"))  # keeps the caller's columns apart from our own
    key = [F.col("row.doc_id"), F.col("row.source")]
    u = hash_uniform(seed, *key)
    # The smallest k whose distribution function exceeds u.
    copies = F.size(F.filter("steps", lambda step: step <= F.col("u")))
    mixed = (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("of")))
        .withColumn("u", u)
        .withColumn("copies", copies)
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    return mixed.orderBy(F.xxhash64(F.lit(seed + 1), *key, F.col("copy"))).select("row.*")
