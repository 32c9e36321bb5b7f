"""Prepare a corpus for training: clean, deduplicate, mix and encode documents.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns
a DataFrame that is written before the next step reads it.  All but the last return
the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import bpe, jobs, language_id, line_dedup, mixing, simhash
from clickscope.sources.tables import table_path
from clickscope.storage import cut_lineage


def _packed(docs: DataFrame, *apart: str) -> DataFrame:
    """``docs`` with the columns that a step does not need in one, so that no name of theirs can clash."""
    rest = [F.col(c) for c in docs.columns if c not in apart]
    return docs.select(*apart, F.struct(*rest).alias("rest"))


def _unpacked(rows: DataFrame, like: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``like`` again, some of them changed."""
    apart = set(rows.columns)
    return rows.select(*[
        changed[c].cast(like.schema[c].dataType).alias(c) if c in changed else F.col(c) if c in apart and c in ("doc_id", "text") else F.col("rest")[c].alias(c)
        for c in like.columns
    ])


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the rest get the predicted language.

    The tagger learns from the documents' own language labels; without any label there is
    nothing to learn from and all documents stay as they are.  Rows without an id go.
    """
    if docs.where("lang is not null").isEmpty():
        return docs
    found = language_id.identify_languages(docs, language_id.train_tagger(docs))
    told = found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc_id", "lang_pred").distinct()
    return _unpacked(_packed(docs, "doc_id").join(told, "doc_id"), docs, lang=F.col("lang_pred"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first copy of lines that ten or more documents share.

    So no text is lost, however often it was copied.  A document left without text stays, empty.
    """
    rows = line_dedup.with_bitmaps(_packed(docs, "doc_id", "text"), keep_first=True)
    rows = rows.withColumn("text", line_dedup.keep_lines("text", "keep_bitmap"))
    return _unpacked(rows, docs, **({"n_chars": F.length("text")} if "n_chars" in docs.columns else {}))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.  Rows without an id go."""
    return simhash.near_duplicates_removed(docs, words=4, radius=4).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that all sources get equal shares, in a random order."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, jobs.default_tokenizer())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
