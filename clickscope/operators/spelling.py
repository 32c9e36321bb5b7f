"""Search keywords grouped with the spelling that most searches use."""

from __future__ import annotations

import unicodedata
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage

MOST_EDITS = 2
CHARS_PER_EDIT = 4
# Texts up to this length are indexed by what is left after deletions, longer ones by their parts.
_SHORT = 26


def keyword_form(keyword: str) -> str:
    """A keyword without differences in case, white space and the composition of characters."""
    return " ".join(unicodedata.normalize("NFC", keyword).lower().split())


def index_keys(form: str) -> set[str]:
    """Keys of which any two close forms share one.

    Two short texts that few edits turn into each other are equal after as many deletions
    on either side.  Of a long text's three parts, two edits leave one unchanged and
    shifted by at most two places.  Texts of a length between belong to both kinds.
    """
    keys = set()
    if len(form) <= _SHORT:
        edits = min(MOST_EDITS, len(form) // CHARS_PER_EDIT)
        for n in range(edits + 1) if edits else ():
            keys.update("d" + "".join(c for i, c in enumerate(form) if i not in out) for out in combinations(range(len(form)), n))
    if len(form) > _SHORT - MOST_EDITS:
        for length in range(len(form) - MOST_EDITS, len(form) + 1):  # of the shorter text
            cuts = [length * n // 3 for n in range(4)]
            for n, shift in product(range(3), range(-MOST_EDITS, MOST_EDITS + 1)):
                start = max(0, cuts[n] + shift)
                keys.add(f"p{length} {n} {form[start : start + cuts[n + 1] - cuts[n]]}")
    return keys


def keyword_spelling_groups(actions: DataFrame, min_ratio: float = 10) -> DataFrame:
    """(search_keyword, spelling, searches) of every distinct keyword with a visible character.

    Two forms are close if at most two characters, and one in four of the shorter, must be
    inserted, deleted or replaced.  A form gives way to its most-searched close form with at
    least ``min_ratio`` times its searches (ties: the first by code point), and so on to the end.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1")

    def forms(batches):
        for batch in batches:
            found = [keyword_form(k) for k in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], ["search_keyword", "searches", "form"])

    def keys(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = pa.array([sorted(index_keys(f)) for f in part.column(0).to_pylist()], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, found], ["form", "n", "keys"])

    searched = actions.where(F.col("search_keyword").isNotNull()).groupBy("search_keyword").agg(F.count(F.lit(1)).alias("searches"))
    keywords = cut_lineage(searched.mapInArrow(forms, "search_keyword string, searches long, form string").where("form != ''"))
    sizes = keywords.groupBy("form").agg(F.sum("searches").alias("n"))
    index = cut_lineage(sizes.mapInArrow(keys, "form string, n long, keys array<string>").select("form", "n", F.explode("keys").alias("key")))

    rare, common = index.alias("a"), index.alias("b")
    near = rare.join(common, "key").where(F.col("b.n") >= F.col("a.n") * min_ratio).select(
        F.col("a.form").alias("form"), F.col("b.form").alias("better"), F.col("b.n").alias("n")
    ).distinct()
    edits = F.levenshtein("form", "better", MOST_EDITS)
    near = near.where((edits >= 0) & (edits * CHARS_PER_EDIT <= F.least(F.length("form"), F.length("better"))))
    best = F.min(F.struct((-F.col("n")).alias("n"), "better"))["better"].alias("spelling")
    links = cut_lineage(near.groupBy("form").agg(best))
    while True:  # each round doubles how far links reach; searches grow on every step, so links end
        following = links.select(F.col("form").alias("spelling"), F.col("spelling").alias("further"))
        longer = cut_lineage(links.join(following, "spelling", "left").select("form", F.coalesce("further", "spelling").alias("spelling"), "further"))
        links = longer.drop("further")
        if longer.where(F.col("further").isNotNull()).isEmpty():
            break
    return keywords.join(links, "form", "left").select("search_keyword", F.coalesce("spelling", "form").alias("spelling"), "searches")
