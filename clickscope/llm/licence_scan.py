"""Find documents that are a known licence, however it was typed.

Texts are reduced to a canonical form (case, punctuation, copyright lines and
equivalent spellings do not matter) and whole texts are joined to known licences by
the digest of that form.
"""

from __future__ import annotations

import hashlib
import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A line that names the holder, not one that merely starts with the word "copyright".
_HOLDER_LINE = re.compile(
    r"^\W*(?:copyright\W*(?:\(c\)|©|\d{4}|<year>|\[yyyy\]|by\b)|\(c\)\s|©|all rights reserved).*$", re.IGNORECASE | re.MULTILINE
)
_WORD = re.compile(r"\w+")

# Spellings that licence texts use for one another.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


def canonical_text(text: str | None) -> str:
    """Lower-case words in one spelling, without punctuation and copyright lines."""
    words = _WORD.findall(_HOLDER_LINE.sub("", text or "").lower().replace("&", " and ").replace("sub-licen", "sublicen"))
    return " ".join([SPELLINGS.get(word, word) for word in words])


def _digests(table: DataFrame, key: str, kind: str) -> DataFrame:
    """(key, digest) of every row; the digest is null if the text has no word left."""

    def run(batches):
        for batch in batches:
            forms = [canonical_text(t.as_py()) for t in batch.column(1)]
            values = [hashlib.sha256(form.encode()).digest() if form else None for form in forms]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], [key, "digest"])

    return table.select(F.col(key).cast(kind), F.col("text").cast("string")).mapInArrow(run, f"{key} {kind}, digest binary")


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences that come with the package."""
    files = resources.files("clickscope.llm").joinpath("licences").iterdir()
    rows = sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt"))
    return spark.createDataFrame(rows, "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """(doc_id, licence, digest) of every document; ``licence`` is null where none matches.

    ``licences`` has licence and text.  Of known licences with the same canonical text
    the first by name is reported.  Texts without a word (null, empty, a copyright line
    alone) match nothing.  Equal rows give equal results; other columns are ignored.
    """
    known = _digests(licences, "licence", "string").where("digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    # One row for each licence, whatever the number of documents.
    return _digests(docs, "doc_id", "long").join(F.broadcast(known), "digest", "left").select("doc_id", "licence", "digest")
