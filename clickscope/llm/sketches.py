"""Threshold-scaled sketches of documents: every shingle hash below a fixed bound.

Unlike a fixed number of minima, such a sketch grows with the text.  Sketches of
parts merge by union, and containment can be estimated between texts of very
different length.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x20\x09-\x0D]+"
HASH_BITS = 48


def shingle_sketch(text: Column, words: int = 5, scale: int = 4) -> Column:
    """Sorted distinct hashes of word shingles, keeping the lowest 1 / ``scale`` of all hash values.

    A text of fewer words is one shingle.  If no hash is under the bound, the
    smallest one stands in, so that short texts remain comparable; a text without
    words has an empty sketch.
    """
    tokens = F.filter(F.split(F.lower(text), WORD_BREAKS), lambda word: word != "")
    bound = (1 << HASH_BITS) // scale

    def hashes(token: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(token) - (words - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(token, i, words)), 64 - HASH_BITS))

    def keep(all_hashes: Column) -> Column:
        low = F.array_sort(F.array_distinct(F.filter(all_hashes, lambda h: h < F.lit(bound))))
        return F.when(F.size(low) > 0, low).otherwise(F.array(F.array_min(all_hashes)))

    # Each value is bound once by a one-element transform, so that nothing is computed twice.
    once = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    empty = F.array().cast("array<bigint>")
    return once(tokens, lambda t: F.when(F.size(t) == 0, empty).otherwise(once(hashes(t), keep)))


def merge_sketches(a: Column, b: Column, scale: int = 4) -> Column:
    """The sketch of the shingles of both, as if hashed together: a stand-in goes once a hash is under the bound."""
    both = F.array_sort(F.array_union(a, b))
    low = F.filter(both, lambda h: h < F.lit((1 << HASH_BITS) // scale))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def sketch_text(sketch: Column) -> Column:
    """The sketch as text: 12 hexadecimal digits for each hash, in rising order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def similarity(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty sketches."""
    common = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - common
    return F.when(total == 0, F.lit(1.0)).otherwise(common / total)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_next_document(docs: DataFrame, columns: list[str], block_bytes: int = 4 << 20) -> DataFrame:
    """Each document with ``columns`` of the next one, by descending id, as ``next_<column>``.

    The next document of the last one is the first.  Documents are dealt into blocks
    of neighbouring ids.  The largest id of each block also visits the block above,
    whose smallest id it follows, so no task ever orders all documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, min(1 << 16, size // block_bytes))
    shares = [i / n_blocks for i in range(1, n_blocks + 1)]
    tops = docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * n_blocks))).first()[0] or [0]
    tops = sorted(set(tops) | {docs.agg(F.max("doc_id")).first()[0] or 0})
    bounds = F.array(*[F.lit(t).cast("long") for t in tops]) if len(tops) < 2000 else F.from_json(F.lit(str(tops)), "array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(tops).bit_length()))])
    # Binary search: the number of tops below the id.
    block = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)
    )
    dealt = docs.withColumn("block", block).withColumn("is_top", F.coalesce(F.get(bounds, F.col("block")) == F.col("doc_id"), F.lit(False)))
    above = (F.col("block") + 1) % len(tops)
    places = F.when(
        F.col("is_top"),
        F.array(F.struct(F.col("block"), F.lit(False).alias("visits")), F.struct(above.alias("block"), F.lit(True).alias("visits"))),
    ).otherwise(F.array(F.struct(F.col("block"), F.lit(False).alias("visits"))))
    placed = dealt.withColumn("place", F.explode(places)).drop("block", "is_top")
    order = Window.partitionBy("place.block").orderBy("place.visits", F.desc("doc_id"), *columns)
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("not place.visits").drop("place")


def fingerprint_documents(docs: DataFrame, words: int = 5, scale: int = 4) -> DataFrame:
    """(doc_id, text, sketch) of every document; a null text counts as empty, other columns are ignored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("sketch", shingle_sketch(F.col("text"), words, scale))


def compare_with_edits(docs: DataFrame, words: int = 5, scale: int = 4) -> DataFrame:
    """Sketches of each document, of an edited copy, and their likeness.

    The edited copy has the document's last third of characters (rounded down)
    replaced by as many from the start of the next document, by descending id.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next and contained_in_edited.
    """
    rows = with_next_document(fingerprint_documents(docs, words, scale), ["text", "sketch"])
    n = F.length("text")
    edited = F.concat(
        F.expr("left(text, length(text) - length(text) div 3)"), F.expr("left(next_text, cast(length(text) div 3 as int))")
    )
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    rows = rows.withColumn("edited_sketch", F.explode(F.array(shingle_sketch(F.col("edited"), words, scale))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        sketch_text(F.col("sketch")).alias("fingerprint"),
        sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        similarity(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        similarity(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("contained_in_edited"),
    )
