"""Named corpus jobs over the tables of a data folder: ``(spark, data_dir)`` and options."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import (
    bpe, exact_dedup, language_id, licence_scan, line_dedup, main_text, mixing, simhash, sketches, source_divergence, suffix_tree, toxicity,
)
from clickscope.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix-tree scores of all documents, learned from nine tenths of them."""
    return suffix_tree.score_documents(_table(spark, data_dir, "documents"), fold(10) == 0)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs, held_out = _table(spark, data_dir, "documents"), fold(3) == 1
    tagger = language_id.train_tagger(docs.where(~held_out))
    found = language_id.identify_languages(docs, tagger)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of all documents' encodings and of the texts decoded from them."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of the same text stays."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of two thirds of them."""
    held_out = fold(3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out)
    found = toxicity.score_labelled_corpus(_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketches of all documents and of edited copies, and how alike they are."""
    return sketches.compare_with_edits(_table(spark, data_dir, "documents"))


def drop_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = line_dedup.with_bitmaps(docs)
    return rows.select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(line_dedup.keep_lines("text", "keep_bitmap"), 256).alias("kept_sha256"),
    )


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is the text of, if any."""
    found = licence_scan.scan_licences(_table(spark, data_dir, "documents"), licence_scan.known_licences(spark))
    return found.select("doc_id", "licence", F.lower(F.hex("digest")).alias("canonical_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with all sources at equal shares, in a random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = simhash.simhash_components(_table(spark, data_dir, "documents"), words=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words diverge from those of its language's other sources, and its most typical words."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
