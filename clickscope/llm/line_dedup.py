"""Lines that many documents share, found by sorting line digests.

Only digests are sorted: they are range-partitioned by (digest, document), so a
line found in a third of all documents is spread over several tasks, and each task
streams its runs of equal digests.  A run cut by a partition border is settled
from one summary row per border.  The result is one compressed bitmap per
document, not text.
"""

from __future__ import annotations

import zlib
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from clickscope.storage import cut_lineage

_RUNS = pa.schema([
    ("digest", pa.binary()), ("doc_id", pa.int64()), ("lines", pa.list_(pa.int32())),
    ("n_docs", pa.int64()), ("part", pa.int32()), ("first", pa.bool_()), ("border", pa.bool_()),
])
_RUNS_SQL = "digest binary, doc_id long, lines array<int>, n_docs long, part int, first boolean, border boolean"


def line_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """(digest, doc_id, line) of every line whose key has at least ``min_chars`` code points."""

    def digests(batches):
        for batch in batches:
            ids, numbers, keys = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number, line in enumerate((text or "").encode().split(b"\n")):
                    key = line.strip().lower()  # ASCII white space and A-Z only, as bytes
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        ids.append(doc_id)
                        numbers.append(number)
                        keys.append(xxhash.xxh3_128_digest(key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(numbers, pa.int32())],
                ["digest", "doc_id", "line"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(digests, "digest binary, doc_id long, line int")


def _stream_runs(min_docs: int):
    """Stream sorted lines; pass on runs of at least ``min_docs`` documents and border runs."""

    def stream(batches):
        part = TaskContext.get().partitionId()
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        pending = None  # rows of the latest run, while too short to decide
        for nth, (digest, run) in enumerate(groupby(lines, key=itemgetter(0))):
            at_start = nth == 0  # may continue a run of the partition before
            in_docs = ((doc_id, [r[2] for r in rows]) for doc_id, rows in groupby(run, key=itemgetter(1)))
            head = list(islice(in_docs, min_docs))
            row = lambda doc, first, border: (digest, doc[0], doc[1], 1, part, first, border)  # noqa: B023
            if at_start or len(head) >= min_docs:
                count = 0
                for count, doc in enumerate(chain(head, in_docs), 1):
                    yield row(doc, count == 1, at_start)
                # The next partition may continue this run: tell it how long the run is so far.
                pending = [] if at_start else [(digest, None, None, count, part, False, True)]
            else:
                pending = [row(doc, i == 0, True) for i, doc in enumerate(head)]
        yield from pending or []

    def batched(batches):
        rows = stream(batches)
        while chunk := list(islice(rows, 20_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk), _RUNS)], schema=_RUNS)

    return batched


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    def bitmap(lines):
        keep = np.ones(max(lines) // 8 * 8 + 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(bitmap)


def shared_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(doc_id, n_dropped, keep_bitmap) of every document that loses lines.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased.  Keys found in at least ``min_docs`` documents lose all their lines;
    with ``keep_first`` the first line (smallest doc_id, then position) stays.  Bit i
    of the zlib-compressed bitmap tells whether line i stays; lines past its end
    stay.  Rows without an id are neither counted nor changed.  Rows sharing an id
    count as one document and share a bitmap.
    """
    ordered = line_digests(docs, min_chars).repartitionByRange("digest", "doc_id").sortWithinPartitions("digest", "doc_id", "line")
    runs = cut_lineage(ordered.mapInArrow(_stream_runs(min_docs), _RUNS_SQL))
    borders = runs.where("border").groupBy("digest").agg(F.sum("n_docs").alias("total"), F.min("part").alias("first_part"))
    # At most two digests of each partition, its first and its last, so the borders can be broadcast.
    settled = (
        runs.where("border and doc_id is not null")
        .join(F.broadcast(borders.where(F.col("total") >= min_docs)), "digest")
        .withColumn("first", F.col("first") & (F.col("part") == F.col("first_part")))
    )
    columns = ["doc_id", "lines", "first"]
    dropped = runs.where("not border").select(columns).unionByName(settled.select(columns))
    if keep_first:
        dropped = dropped.withColumn("lines", F.expr("if(first, slice(lines, 2, size(lines)), lines)")).where("size(lines) > 0")
    lines = F.array_distinct(F.flatten(F.collect_list("lines")))
    return dropped.groupBy("doc_id").agg(lines.alias("lines")).select(
        "doc_id", F.size("lines").cast("long").alias("n_dropped"), _keep_bitmap("lines").alias("keep_bitmap")
    )


def with_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` with ``n_dropped`` and ``keep_bitmap``, both null where no line is shared.

    Bitmaps grow with the corpus, so they are merged by id at every size, not broadcast.
    """
    return docs.join(shared_line_bitmaps(docs, min_docs, min_chars, keep_first).hint("merge"), "doc_id", "left")


@F.pandas_udf(StringType())
def keep_lines(text: pd.Series, keep_bitmap: pd.Series) -> pd.Series:
    """The lines that the bitmap keeps, joined by a line feed; a null bitmap keeps the text."""

    def kept(value, bitmap):
        if bitmap is None or value is None:
            return value
        lines = value.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join(line for i, line in enumerate(lines) if i >= len(keep) or keep[i])

    return pd.Series([kept(t, b) for t, b in zip(text, keep_bitmap)], dtype=object)
