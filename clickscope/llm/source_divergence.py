"""How far the words of each source of a language diverge from those of its other sources.

Words of a source are compared by smoothed shares, so a word's part in a divergence
depends only on how often both sources use it.  It is enough to know how many words one
source uses a times and the other b times.  A block of words gives a matrix with one
indicator column for each (source, count) that occurs; its transpose times itself holds
those joint tables for all pairs of sources at once, exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage

UNIT = 1_000_000_000  # shares are whole numbers of this part of one
# Letters A-Z lower-cased; other ASCII separates words and all bytes of other characters stay.
_TO_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _group_key(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def count_terms(docs: DataFrame, most_held: int = 300_000) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, in parts that add up."""

    def run(batches):
        counts: dict = defaultdict(lambda: (Counter(), Counter()))

        def flush():
            for (lang, source), (n, docs) in counts.items():
                terms, n_terms = pa.array(n.keys(), pa.binary()).cast(pa.string()), len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n_terms, pa.string()), pa.array([source] * n_terms, pa.string()), terms, pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                    ["lang", "source", "term", "n", "docs"],
                )
            counts.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = text.translate(_TO_WORDS).split()
                n, docs = counts[lang, source]
                before = len(n)
                n.update(words)
                docs.update(set(words))
                held += len(n) - before
                if held > most_held:
                    yield from flush()
                    held = 0
        yield from flush()

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(_group_key("lang"), _group_key("source"), text.alias("text")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long"
    )


def share(n: str, total: str) -> Column:
    """1 + floor(UNIT * (n + 1) / total) of two columns, in decimals so that it cannot overflow."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(20, 0)) * {UNIT}) div cast({total} as decimal(20, 0))")


def divergences(counts: np.ndarray, totals: list[int], most_columns: int = 512) -> np.ndarray:
    """For all pairs of sources (p, q): the sum over terms of floor((p - q)**2 / q) of their shares.

    ``counts`` has a row for each term and a column for each source.  Terms alike in
    frequency go into one product, as they need few indicator columns.
    """
    n_sources = counts.shape[1]
    sums = np.zeros((n_sources, n_sources), np.int64)
    counts = counts[np.argsort(counts.sum(axis=1), kind="stable")]
    at, size = 0, len(counts)
    while at < len(counts):
        size = min(2 * size, 1 << 16, len(counts) - at)
        while True:
            levels = [np.unique(c, return_inverse=True) for c in counts[at : at + size].T]
            widths = np.array([len(values) for values, _ in levels])
            if widths.sum() <= most_columns or size == 1:
                break
            size = (size + 1) // 2
        starts = np.cumsum(widths) - widths
        indicators = np.zeros((size, widths.sum()), np.float32)
        for start, (_, of) in zip(starts, levels):
            indicators[np.arange(size), start + of] = 1
        joint = (indicators.T @ indicators).astype(np.int64)  # whole numbers far below 2**24: exact
        p = np.array([1 + UNIT * (int(c) + 1) // total for (values, _), total in zip(levels, totals) for c in values], np.int64)
        priced = joint * ((p[:, None] - p) ** 2 // p)
        sums += np.add.reduceat(np.add.reduceat(priced, starts, axis=0), starts, axis=1)
        at += size
    return sums


def _pair_sums(terms: DataFrame, totals: DataFrame, block_terms: int) -> DataFrame:
    """(lang, source, item, value) summed over all terms, for sources of languages that have terms."""
    largest = terms.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + largest // block_terms

    def run(key, words: pa.Table, sizes: pa.Table) -> pa.Table:
        # Both sides are bounded: a block of terms, and the sources of one language.
        sizes = sizes.sort_by("source")
        sources, lists = sizes["source"].combine_chunks(), words["by_source"].combine_chunks()
        counts = np.zeros((len(lists), len(sources)), np.int64)
        if len(lists):
            rows, entries = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
            counts[rows, pc.index_in(entries.field("source"), value_set=sources).to_numpy()] = entries.field("n").to_numpy()
        sums = divergences(counts, sizes["total"].to_pylist())
        p, q = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(p), pa.string()), "source": sources.take(pa.array(p)), "item": sources.take(pa.array(q)), "value": sums[p, q]})

    split = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "by_source")
    every = totals.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "source", "total")
    parts = split.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInArrow(run, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, block_terms: int = 4096) -> DataFrame:
    """(lang, source, part, item, value, rank) of every (lang, source) found in ``docs``.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased, found in at least
    ``min_docs`` documents of the language.  A source's share of a term is
    p = 1 + floor(10**9 * (n + 1) / (N + V)): n its occurrences, N those of all V terms.

    Part ``pair``: item is another source of the language, value the sum over all terms of
    floor((p - q)**2 / q), q being the other's share; 0 for a language without terms.  Part
    ``term``: item is a term that the source uses more than the whole language does, value
    the same for this term against the language; the ``top_terms`` largest.

    A null text, lang or source counts as empty.  Repeated rows are documents of their own;
    other columns are ignored.  The result has a row for each pair of a language's sources,
    and a task holds such a table of pairs.
    """
    counted = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counted.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("by_source"), F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")
    )
    terms = cut_lineage(terms.where(F.col("docs") >= min_docs).drop("docs"))
    used = terms.select("lang", "term", "n_lang", F.inline("by_source"))

    languages = terms.groupBy("lang").agg(F.sum("n_lang").alias("n_all"), F.count(F.lit(1)).alias("v"))
    groups = docs.select(_group_key("lang"), _group_key("source")).distinct()
    totals = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("n_own")), ["lang", "source"], "left").join(languages, "lang", "left")
    totals = cut_lineage(totals.select(
        "lang", "source", (F.coalesce("n_own", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total"), (F.col("n_all") + F.col("v")).alias("total_lang")
    ))

    others = totals.select("lang", F.col("source").alias("item"))
    pairs = totals.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(_pair_sums(terms, totals.where("total_lang is not null"), block_terms), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = share("n", "total"), share("n_lang", "total_lang")
    shares = used.join(totals, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    typical = shares.where("p > q").select("lang", "source", "part", "item", F.expr("((p - q) * (p - q)) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
