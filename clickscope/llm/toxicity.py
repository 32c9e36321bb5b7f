"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Filters of several widths slide over a document's words; the strongest response of
each filter anywhere in the text decides, so a few words count in a text of any
length.  Decision thresholds are calibrated by language, which is itself guessed
from the text, on all labelled documents that the network was not fitted on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.sampling import bounded_sample
from clickscope.storage import cut_lineage

BUCKETS = 1 << 20
WIDTHS = (1, 2, 3)
_BEGINNINGS = (4, 5, 6, 7)
DECISION = 0.7  # scores from here on mean toxic
STEPS = 1000  # thresholds are told apart to a thousandth of a logit

# Bytes that belong to words: ASCII letters and every byte of other characters; the rest separate.
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def split_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts in a row as numbers, words per text, and the hashed parts of each word.

    The parts of a word are itself and its beginnings of four to seven bytes, so that
    a word never met before can still resemble others; -1 fills up the row.
    """
    known: dict[bytes, int] = {}
    numbers, lengths, parts = [], [], []
    for text in texts:
        words = (text or "").lower().encode().translate(_TO_SPACE).split()
        for word in set(words).difference(known):
            known[word] = len(known)
            row = [xxhash.xxh32_intdigest(word) % BUCKETS]
            row += [xxhash.xxh32_intdigest(word[:n], 1) % BUCKETS for n in _BEGINNINGS if n < len(word)]
            parts.append(row + [-1] * (1 + len(_BEGINNINGS) - len(row)))
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        lengths.append(len(words))
    parts = np.array(parts, np.int32).reshape(-1, 1 + len(_BEGINNINGS))
    return (np.concatenate(numbers) if numbers else np.zeros(0, np.int32)), np.array(lengths, np.int64), parts


def _log_odds(present: np.ndarray, positive: np.ndarray, prior: float) -> np.ndarray:
    """Log-odds of the positive class for items seen ``present`` times, drawn to 0 when seen rarely."""
    base = max(positive.sum(), 1) / max(present.sum(), 1)
    share = (positive + prior * base) / (present + prior)
    return np.log(share / (1 - share)) - np.log(base / (1 - base)) if 0 < base < 1 else np.zeros(len(present))


@dataclass
class TextClassifier:
    """Embeddings (bucket, dimension), filters by width, output weights, and language tables."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]  # width -> (width, dimension, filter)
    out: np.ndarray
    bias: float
    languages: list[str]
    language_words: np.ndarray  # (bucket of function words, language): log chances
    shifts: np.ndarray  # by language: added to the logit so that its threshold lands on DECISION

    def responses(self, words: np.ndarray, starts: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Max-pooled filter responses (document, filter), and all responses by width.

        ``words`` are padded by ``pad``; ``parts`` holds the hashed parts of each word.
        """
        vectors = word_vectors(self.embedding, parts)
        vectors = np.concatenate([vectors, np.zeros_like(vectors[:1]) if len(vectors) else np.zeros((1, self.embedding.shape[1]), np.float32)])
        pooled, totals = [], {}
        for width, filters in self.filters.items():
            n = len(words) - width + 1
            total = (vectors @ filters[0])[words[:n]]  # word -1 is the last vector, zero
            for offset in range(1, width):
                total += (vectors @ filters[offset])[words[offset : offset + n]]
            pooled.append(np.maximum(np.maximum.reduceat(total, starts, axis=0), 0))
            totals[width] = total
        return np.concatenate(pooled, axis=1), totals

    def logits(self, words: np.ndarray, starts: np.ndarray, parts: np.ndarray) -> np.ndarray:
        return self.responses(words, starts, parts)[0] @ self.out + self.bias

    def language_of(self, words: np.ndarray, starts: np.ndarray, parts: np.ndarray) -> np.ndarray:
        table = np.concatenate([self.language_words[parts[:, 0] % len(self.language_words)], np.zeros((1, len(self.languages)), np.float32)])
        return np.add.reduceat(table[words], starts, axis=0).argmax(axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        numbers, lengths, parts = split_words(texts)
        words, starts = pad(numbers, lengths)
        logits = self.logits(words, starts, parts) + self.shifts[self.language_of(words, starts, parts)]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def word_vectors(embedding: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """A word's vector is the sum of its parts' embeddings."""
    total = embedding[parts[:, 0]]
    for column in parts.T[1:]:
        total = total + embedding[column] * (column >= 0)[:, None]
    return total


def pad(numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put max(WIDTHS) empty places after each document, so that no filter spans two."""
    gap = max(WIDTHS)
    starts = np.cumsum(lengths + gap) - lengths - gap
    padded = np.full(int(lengths.sum()) + gap * len(lengths), -1, np.int32)
    padded[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)) * gap, lengths)] = numbers
    return padded, starts


def train_classifier(
    texts: list[str | None], toxic: np.ndarray, languages: list[str | None], epochs: int = 6, dimension: int = 8, filters: int = 4, min_docs: int = 4
) -> TextClassifier:
    """Fit the network by gradient descent on the cross-entropy; thresholds are not calibrated yet."""
    rng = np.random.default_rng(7)
    numbers, lengths, parts = split_words(texts)
    docs = np.split(numbers, np.cumsum(lengths)[:-1])
    fitted = np.arange(len(docs))
    present, positive = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    known = sorted({x for x in languages if x is not None}) or ["und"]
    table = np.full((1 << 16, len(known)), 0.5)
    for n in fitted:
        own = np.unique(parts[np.unique(docs[n])])
        own = own[own >= 0]
        present[own] += 1
        positive[own] += toxic[n]
        if languages[n] is not None:
            table[np.unique(parts[docs[n], 0]) % len(table), known.index(languages[n])] += 1
    table = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    # The first dimension starts at the log-odds; parts found in too few documents stay neutral.
    embedding = (rng.normal(size=(BUCKETS, dimension)) * 0.05).astype(np.float32)
    embedding[:, 0] = _log_odds(present, positive, 8.0) / 2
    embedding[present < min_docs] = 0
    weights = {w: (rng.normal(size=(w, dimension, filters)) * 0.1).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        weights[w][0, 0] += 1 / w
    model = TextClassifier(embedding, weights, np.full(filters * len(WIDTHS), 0.3, np.float32), -2.0, known, table, np.zeros(len(known)))
    for epoch in range(epochs):
        order = rng.permutation(fitted)
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            words, starts = pad(np.concatenate([docs[n] for n in chosen]), lengths[chosen])
            used, words = np.unique(words, return_inverse=True)  # only this batch's words
            words -= used[0] < 0
            _step(model, words, starts, parts[used[used >= 0]], toxic[chosen], 0.3 * (1 - epoch / epochs), present >= min_docs)
    return model


def _step(
    model: TextClassifier, words: np.ndarray, starts: np.ndarray, parts: np.ndarray, toxic: np.ndarray, pace: float, trained: np.ndarray
) -> None:
    """One step of gradient descent; only the place of a filter's maximum passes an error on."""
    pooled, totals = model.responses(words, starts, parts)
    chance = 1 / (1 + np.exp(-(pooled @ model.out + model.bias)))
    error = ((chance - toxic) / len(toxic)).astype(np.float32)
    back = np.outer(error, model.out) * (pooled > 0)
    model.out -= pace * (error @ pooled)
    model.bias -= pace * float(error.sum())
    vectors = word_vectors(model.embedding, parts)
    ends = np.append(starts[1:], len(words))
    for nth, (width, filters) in enumerate(model.filters.items()):
        n = filters.shape[2]
        share = back[:, nth * n : (nth + 1) * n]
        best = np.stack([s + totals[width][s : min(e, len(totals[width]))].argmax(axis=0) for s, e in zip(starts, ends)])
        for offset in range(width):
            at = words[best + offset]  # (document, filter)
            doc, of = np.nonzero((at >= 0) & (share != 0))
            at, change = at[doc, of], share[doc, of][:, None]
            step = pace * change * filters[offset].T[of]
            np.subtract.at(filters[offset].T, of, pace * change * vectors[at])
            for column in parts[at].T:
                usable = (column >= 0) & trained[column]
                np.subtract.at(model.embedding, column[usable], step[usable])


def _score_counts(labelled: DataFrame, model: TextClassifier) -> DataFrame:
    """(language, step, documents, positive): labelled documents by guessed language and logit, in steps of 1 / STEPS."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                numbers, lengths, parts = split_words(part.column(0).to_pylist())
                words, starts = pad(numbers, lengths)
                steps = np.floor(np.clip(shared.value.logits(words, starts, parts), -30, 30) * STEPS).astype(np.int32)
                languages = shared.value.language_of(words, starts, parts).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(languages), pa.array(steps), part.column(1)], ["language", "step", "toxic"])

    found = labelled.select("text", "toxic").mapInArrow(run, "language int, step int, toxic int")
    return found.groupBy("language", "step").agg(F.count(F.lit(1)).alias("documents"), F.sum("toxic").alias("positive"))


def _calibrate(model: TextClassifier, counts: pa.Table, fitted: np.ndarray) -> None:
    """Move each language's best threshold (by F1, midway between neighbours) to DECISION.

    ``fitted`` has the number of clean and toxic documents that are not in ``counts``; each
    class is weighted up by them, so that both have their true shares.
    """
    languages, steps, documents, positive = (counts[c].to_numpy() for c in ("language", "step", "documents", "positive"))
    clean_weight, toxic_weight = 1 + fitted / np.fmax([(documents - positive).sum(), positive.sum()], 1)
    wrong_n, right_n = (documents - positive) * clean_weight, positive * toxic_weight

    def threshold(of: np.ndarray) -> float | None:
        if positive[of].sum() < 5:
            return None
        own, at = np.unique(-steps[of], return_inverse=True)  # highest scores first
        wrong, right = (np.cumsum(np.bincount(at, n[of], len(own))) for n in (wrong_n, right_n))
        best = int((2 * right / (wrong + right + right[-1])).argmax())
        return float(1 - own[best] - np.append(own, own[-1] + 1)[best + 1]) / 2 / STEPS

    overall = threshold(np.ones(len(steps), bool))
    aim = np.log(DECISION / (1 - DECISION))
    for n in range(len(model.languages)):
        own = threshold(languages == n)
        cut = own if own is not None else overall
        model.shifts[n] = 0.0 if cut is None else aim - cut


def learn_toxicity(labelled: DataFrame, docs_per_class: int = 3000) -> TextClassifier | None:
    """Learn from documents with a label in (doc_id, text, lang, toxic).

    The network is fitted on at most ``docs_per_class`` documents of each class, picked by
    a hash of the id among three quarters of the documents.  All others calibrate the
    thresholds: the last quarter and what the sample left.
    Rows without a label are passed over; None if no row is left to fit on.
    """
    rows = labelled.where("toxic in (0, 1)").select(
        F.col("text").cast("string"), F.col("lang").cast("string"), F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("draw")
    )
    aside = F.pmod(F.xxhash64(F.lit(1), "draw"), F.lit(4)) == 3
    found = bounded_sample(rows.where(~aside), "toxic", docs_per_class, "text").drop("nth").toArrow().sort_by([("draw", "ascending")])
    if not found.num_rows:
        return None
    model = train_classifier(found["text"].to_pylist(), found["toxic"].to_numpy().astype(np.int64), found["lang"].to_pylist())
    draws, classes = found["draw"].to_numpy(), found["toxic"].to_numpy()
    beyond = [F.lit(int(draws[classes == c].max(initial=-(2**63)))) for c in (0, 1)]  # samples have the smallest draws
    others = rows.where(aside | (F.col("draw") > F.when(F.col("toxic") == 0, beyond[0]).otherwise(beyond[1])))
    _calibrate(model, _score_counts(others, model).toArrow(), np.bincount(classes, minlength=2))
    return model


def score_toxicity(docs: DataFrame, model: TextClassifier | None) -> DataFrame:
    """(doc_id, score, predicted) of every document, from its whole text alone.

    ``predicted`` is 1 from a score of 0.7.  A null text counts as empty and, like a text
    without words, gets the score of no evidence; without a model every score is 0.
    Other columns are ignored; equal rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = shared.value.scores(part.column(1).to_pylist()) if shared.value else np.zeros(part.num_rows)
                predicted = pa.array((scores >= DECISION).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64()), predicted], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int"
    )


def _logits(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """(doc_id, language, logit) of every document before thresholds apply."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                numbers, lengths, parts = split_words(part.column(1).to_pylist())
                words, starts = pad(numbers, lengths)
                languages = shared.value.language_of(words, starts, parts).astype(np.int32)
                logits = np.clip(shared.value.logits(words, starts, parts), -30, 30).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages), pa.array(logits)], ["doc_id", "language", "logit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, language int, logit double")


def score_labelled_corpus(docs: DataFrame, labels: DataFrame, docs_per_class: int = 3000, sample_bytes: int = 64 << 20) -> DataFrame:
    """(doc_id, score, predicted) of every document of a corpus of which ``labels`` (doc_id, toxic) mark a part.

    The same as learning from the labelled documents and then scoring all, but texts are
    never shuffled and scored only once.  The sample to fit on is drawn from the labels
    alone: of each class the ``docs_per_class`` smallest hashes of the id, among three
    quarters of the documents, as far as their texts fit into ``sample_bytes``.  The scores
    of all other labelled documents set the thresholds.

    Labels other than 0 and 1 and those of unknown documents are passed over; without any,
    every score is 0.  A null text counts as empty.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"), F.xxhash64(F.col("doc_id").cast("long")).alias("draw")
    )
    aside = F.pmod(F.xxhash64(F.lit(1), "draw"), F.lit(4)) == 3
    drawn = [marked.where(~aside & (F.col("toxic") == c)).orderBy("draw", "doc_id").limit(docs_per_class) for c in (0, 1)]
    # At most 2 * docs_per_class rows of a few numbers.
    sample = cut_lineage(docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id"))
    sizes = np.array([tuple(r) for r in sample.select("draw", F.octet_length(F.coalesce("text", F.lit("")))).collect()], np.int64).reshape(-1, 2)
    sizes = sizes[np.argsort(sizes[:, 0])]
    within = sizes[np.cumsum(sizes[:, 1]) <= sample_bytes, 0]
    last = int(within[-1]) if len(within) else -(2**63)
    fitted = sample.where(F.col("draw") <= last).toArrow().sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    if not fitted.num_rows:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    classes = fitted["toxic"].to_numpy()
    model = train_classifier(fitted["text"].to_pylist(), classes.astype(np.int64), fitted["lang"].to_pylist())

    logits = cut_lineage(_logits(docs, model))
    used = docs.sparkSession.createDataFrame(fitted.select(["doc_id"]))
    others = marked.join(F.broadcast(used), "doc_id", "left_anti").select("doc_id", "toxic")
    counts = logits.join(others, "doc_id").groupBy("language", F.floor(F.col("logit") * STEPS).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum("toxic").alias("positive")
    )
    _calibrate(model, counts.toArrow(), np.bincount(classes, minlength=2))
    shift = F.get(F.array(*[F.lit(float(x)) for x in model.shifts]), F.col("language"))
    score = 1 / (1 + F.exp(-(F.col("logit") + shift)))
    return logits.select("doc_id", score.alias("score"), (score >= DECISION).cast("int").alias("predicted"))
