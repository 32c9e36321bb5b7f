"""BPE encoding and decoding of whole texts, long ones in parallel halves.

A long text is cut into pieces that separate tasks encode.  Neighbouring pieces are
then joined pairwise, as a tree: a window around each join is encoded again and
grows until its ends meet tokens that both sides already have.  The result equals
encoding the text in one go.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_SPACE = re.compile("[ \n\t\r]")
_ENCODED = "token_ids binary, decoded string"


def _parts(word: str) -> tuple[str, str]:
    """A word and the marks after it, where encoding both apart changes nothing.

    Marks after a letter or digit are always tokens of their own.  Capitals are lowered
    only in ASCII words, where that cannot change how characters compose, and never in
    what may become a special token.
    """
    stem = word.rstrip(".,;:!?")
    if not stem or not stem[-1].isalnum():
        stem = word
    return (stem.lower() if stem.isascii() and "<|" not in stem else stem), word[len(stem) :]


class WordCodec:
    """Encodes and decodes word by word, keeping the words it has met.

    For tokenizers that lower case, drop white space and never join tokens over it, that
    mark the end of a word in its last token, and that decode to tokens with spaces
    between: a text's encoding is then that of its words in a row.  Ids are little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, definition: str, max_words: int = 500_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words = max_words
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.tokens = pa.array(tokens, pa.string())
        self.ends_word = np.array([t.endswith("</w>") for t in tokens])
        self.words: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> None:
        """Encode words; those of letters alone share strings, which are cut where words end."""
        letters, others = [], []
        for word in words:
            (letters if word.isalpha() and word.lower().isalpha() else others).append(word)
        blocks = [letters[at : at + 1000] for at in range(0, len(letters), 1000)]
        for block, found in zip(blocks, self.tokenizer.encode_batch_fast([" ".join(b) for b in blocks], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) != len(block):
                others += block
                continue
            data = ids.tobytes()
            self.words.update((word, data[4 * start : 4 * end]) for word, start, end in zip(block, [0, *ends], ends))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode unknown words, sharing the work between words that differ in case or final marks."""
        plain = {word for word in words if word.isalpha() and word.islower()}
        parts = {word: _parts(word) for word in words - plain}
        self._encode(list(plain.union(*parts.values()).difference(self.words)))
        self.words.update((word, self.words[stem] + self.words[marks]) for word, (stem, marks) in parts.items() if word != stem)

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        if len(self.words) > self.max_words:  # forget the older half
            self.words = dict(islice(self.words.items(), len(self.words) // 2, None)) | {"": b""}
        self._learn(set(filterfalse(self.words.__contains__, chain.from_iterable(split))))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode_texts(self, ids: list[bytes]) -> pa.Array:
        """The text that each row of ids decodes to."""
        ends = np.cumsum([0, *map(len, ids)]) // 4
        tokens = self.tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")

    def encode(self, text: str) -> bytes:
        return self.encode_texts([text])[0]

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def _codec(definition: str) -> WordCodec:
    """One codec per Python worker, so that later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
    return WordCodec(definition)


def join_encoded(left: tuple[str, bytes], right: tuple[str, bytes], encode, window: int = 64) -> tuple[str, bytes]:
    """The encoding of ``left + right`` from the encodings of both.

    The window ends at white space, where no token can cross, or at the end of a
    side.  It is wide enough once both sides end and begin with its own tokens.
    """
    (a, a_ids), (b, b_ids) = left, right
    while True:
        tail, head = a[-window:], b[:window]
        first = 0 if window >= len(a) else next((m.start() for m in _SPACE.finditer(tail)), None)
        last = len(head) if window >= len(b) else max((m.end() for m in _SPACE.finditer(head)), default=None)
        if first is not None and last is not None:
            old_tail, old_head = encode(tail[first:]), encode(head[:last])
            if a_ids.endswith(old_tail) and b_ids.startswith(old_head):
                middle = encode(tail[first:] + head[:last])
                return a + b, a_ids[: len(a_ids) - len(old_tail)] + middle + b_ids[len(old_head) :]
        window *= 2


def join_tree(pieces: list[tuple[str, bytes]], encode) -> bytes:
    """Join encoded pieces pairwise until one is left."""
    while len(pieces) > 1:
        pairs = [join_encoded(*pieces[i : i + 2], encode) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[2 * len(pairs) :]
    return pieces[0][1]


def encode_documents(docs: DataFrame, tokenizer_file: str, piece_chars: int = 32_768) -> DataFrame:
    """(doc_id, n_tokens, token_ids, decoded) of every document.

    ``token_ids`` holds unsigned 32-bit little-endian integers; ``decoded`` is the text
    they decode to.  A null text counts as empty and gives no tokens.  Texts of more
    than ``piece_chars`` characters are encoded in pieces by several tasks.  Equal
    rows give equal results, one for each; other columns are ignored.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode_rows(batches, keep_text=True):
        own = _codec(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                done = own.encode_texts(part["text"].to_pylist())
                ids, texts = pa.array(done, pa.binary()), own.decode_texts(done)
                rest = part if keep_text else part.select([n for n in part.schema.names if n != "text"])
                yield pa.RecordBatch.from_arrays([*rest.columns, ids, texts], [*rest.schema.names, "token_ids", "decoded"])

    def join_pieces(table: pa.Table) -> pa.Table:
        own, rows = _codec(definition.value), table.select(["piece", "text", "token_ids", "doc_id"]).to_pylist()
        by_number = {r["piece"]: (r["text"], r["token_ids"]) for r in rows}
        ids = join_tree([by_number[n] for n in sorted(by_number)], own.encode)
        copies = sum(r["piece"] == 0 for r in rows)  # equal rows meet in one group
        return pa.table({
            "doc_id": pa.array([rows[0]["doc_id"]] * copies, pa.int64()),
            "token_ids": pa.array([ids] * copies, pa.binary()),
            "decoded": pa.array([own.decode(ids)] * copies, pa.string()),
        })

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= piece_chars).mapInArrow(
        lambda batches: encode_rows(batches, keep_text=False), f"doc_id long, {_ENCODED}"
    )
    cuts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int"))
    pieces = (
        texts.where(F.length("text") > piece_chars)
        .select("doc_id", F.xxhash64("text").alias("text_key"), "text", F.explode(cuts).alias("piece"))
        .withColumn("text", F.expr(f"substring(text, piece * {piece_chars} + 1, {piece_chars})"))
        .select("doc_id", "text_key", "piece", "text")
        .repartition("doc_id", "text_key", "piece")
    )
    long = pieces.mapInArrow(encode_rows, f"doc_id long, text_key long, piece int, text string, {_ENCODED}")
    long = long.drop("decoded").groupBy("doc_id", "text_key").applyInArrow(join_pieces, f"doc_id long, {_ENCODED}")
    return short.unionByName(long).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decoded"
    )
