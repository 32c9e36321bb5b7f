"""Language-model scores from a probabilistic suffix tree over words.

A context (the last one to three words) becomes a state of the tree if the words
that follow it differ enough from those that follow its shorter suffix.  A word is
scored by the longest state that matches what precedes it; each state's
distribution is smoothed with that of the next shorter one, down to the root.

Every word sequence found at least twice counts, whatever the size of the corpus, so
the tree grows with the corpus and is never in one place.  Texts are numbered once, in
slabs of some megabytes.  Slabs ask for the totals of their own distinct sequences:
each sends its sorted keys in packed blocks, one for each range of keys; a range is
settled for all slabs at once, and the answers go back in the order of the keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage

END = b"\n"  # cannot be a word
MAX_CONTEXT = 3
OFTEN = 2  # a sequence found once says nothing about what usually follows
_SLAB = pa.schema([
    ("slab", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
    ("n_tokens", pa.int64()), ("tokens", pa.binary()), ("words", pa.list_(pa.int64())),
])
_SLAB_SQL = "slab long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, n_tokens long, tokens binary, words array<long>"
_QUESTIONS = pa.schema([
    ("topic", pa.string()), ("range", pa.int32()), ("slab", pa.int64()), ("size", pa.int32()), ("keys", pa.binary()), ("own", pa.list_(pa.binary())),
])
_QUESTIONS_SQL = "topic string, range int, slab long, size int, keys binary, own array<binary>"
_ANSWERS_SQL = "topic string, range int, of_slab long, size int, answer binary, tokens long, distinct long, once long"
_SCORES_SQL = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def gram_keys(words: np.ndarray, offsets: np.ndarray, longest: int) -> list[np.ndarray]:
    """Keys of the sequences of 1 to ``longest`` words ending at each token; 0 where the text is too short.

    ``words`` are unsigned 64-bit word keys, ``offsets`` each token's place in its text.
    """
    keys = [words]
    for length in range(2, longest + 1):
        before = np.concatenate([words[:1], keys[-1][:-1]])
        keys.append(np.where(offsets >= length - 1, _mix(before * np.uint64(0xD6E8FEB86659FD93) + words + np.uint64(length)), np.uint64(0)))
    return keys


def _places(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _numbered_slabs(slab_bytes: int):
    """Turn rows (doc_id, text, held_out) into slabs, one row each."""

    def pack(number: int, ids: list, held: list, texts: list[np.ndarray], vocabulary: dict[bytes, int]) -> pa.RecordBatch:
        tokens, lengths = np.concatenate(texts), np.array([len(t) for t in texts], np.int32)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        whole = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        packed = pa.compress(tokens.tobytes(), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), whole(ids, pa.int64()), whole(held, pa.bool_()), whole(lengths, pa.int32()),
            pa.array([len(tokens)], pa.int64()), pa.array([packed], pa.binary()), whole(keys.view(np.int64), pa.int64()),
        ], schema=_SLAB)

    def run(batches):
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, held, texts, vocabulary = [], [], [], defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        for batch in batches:
            for doc_id, text, out in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").lower().split()  # ASCII white space, A-Z
                words.append(END)
                texts.append(np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words)))
                ids.append(doc_id)
                held.append(out)
                size += len(words) * 6
                if size >= slab_bytes:
                    yield pack(number, ids, held, texts, vocabulary)
                    number, size = number + 1, 0
                    ids, held, texts, vocabulary = [], [], [], defaultdict()
                    vocabulary.default_factory = vocabulary.__len__
        if ids:
            yield pack(number, ids, held, texts, vocabulary)

    return run


def _packed(values: np.ndarray) -> bytes:
    """Compressed with all first bytes in front, then all second bytes and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _rounded(values: np.ndarray) -> np.ndarray:
    """As 32-bit numbers of about five digits; the last byte is zero and packs to nothing."""
    return ((values.astype(np.float32).view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)


def _unpacked(packed: pa.Scalar, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), size * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def _questions(slab: int, topic: str, keys: np.ndarray, own: list[np.ndarray], ranges: int) -> Iterator[dict]:
    """Blocks of sorted distinct keys, with what the slab itself knows of them."""
    of = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(of, np.arange(ranges + 1, dtype=np.uint64))
    for n, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if a < b:
            steps = np.diff(keys[a:b], prepend=np.uint64(0))
            yield {"topic": topic, "range": n, "slab": slab, "size": b - a, "keys": _packed(steps), "own": [_packed(x[a:b]) for x in own]}


_COUNTS = [np.int32]
_EVIDENCE = [np.int32, np.int32, np.float32, np.float32]


def _settled(choose_states):
    """Sum what all slabs know of each key of one topic and range, and answer every slab.

    The answer is the total itself for counts, and what ``choose_states`` makes of the sums for evidence.
    """

    def run(table: pa.Table) -> pa.Table:
        counts = table["topic"][0].as_py().startswith("count")
        kinds, settle = (_COUNTS, lambda n: n) if counts else (_EVIDENCE, choose_states)
        table = table.sort_by("slab").combine_chunks()  # a fixed order, so that sums do not depend on arrival
        sizes = table["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(table["keys"], sizes)])
        distinct, of = np.unique(keys, return_inverse=True)
        sums = []
        for nth, kind in enumerate(kinds):
            own = np.concatenate([_unpacked(x[nth], n, kind) for x, n in zip(table["own"], sizes)])
            sums.append(np.bincount(of, own, len(distinct)))
        answer, rest = settle(*sums).astype(np.int64), [0] * (len(sizes) - 1)
        parts = np.split(answer[of], np.cumsum(sizes)[:-1])
        return pa.table({
            "topic": table["topic"], "range": table["range"], "of_slab": table["slab"], "size": table["size"],
            "answer": pa.array([_packed(x) for x in parts], pa.binary()),
            "tokens": pa.array([int(answer.sum()), *rest], pa.int64()),
            "distinct": pa.array([int((answer > 0).sum()), *rest], pa.int64()),
            "once": pa.array([int((answer == 1).sum()), *rest], pa.int64()),
        })

    return run


class _Slab:
    """A slab's tokens and the totals, over the corpus, of the sequences that end at them.

    By length: ``distinct`` holds the sorted keys of sequences, ``at`` the place of each
    token's sequence among them (-1 if there is none) and ``totals`` how often each was
    found in training, with a 0 at the end for place -1.
    """

    def __init__(self, row: pa.Table, answers: pa.Table | None, longest: int) -> None:
        whole = lambda name: row[name].combine_chunks().flatten()
        self.number, self.doc_ids, self.held_out = row["slab"][0].as_py(), whole("doc_ids"), whole("held_out")
        self.lengths, words = whole("lengths").to_numpy(), whole("words").to_numpy().view(np.uint64)
        tokens = np.frombuffer(pa.decompress(row["tokens"][0].as_buffer(), int(self.lengths.sum()) * 4, codec="zstd"), np.int32)
        self.places = _places(self.lengths)
        self.learn = np.repeat(~self.held_out.to_numpy(zero_copy_only=False), self.lengths)
        self.answers = answers.sort_by("range") if answers is not None else None
        order = np.argsort(words)
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words))
        self.distinct, self.at, self.totals = {1: words[order]}, {1: rank[tokens]}, {}
        keys = gram_keys(words[tokens], self.places, longest)
        for length in range(1, longest + 1):
            if length > 1:
                here = self.places >= length - 1
                if length > 2:  # no sequence is found more often than the two shorter ones in it
                    often = self.found(length - 1) >= OFTEN
                    here &= often & np.roll(often, 1)
                self.distinct[length], inverse = np.unique(keys[length - 1][here], return_inverse=True)
                self.at[length] = np.full(len(tokens), -1, np.int32)
                self.at[length][here] = inverse
            known = self.answer(f"count {length}")
            if known is not None:
                self.totals[length] = np.append(known, 0)

    def answer(self, topic: str) -> np.ndarray | None:
        """What came back for the keys sent under ``topic``, in their order."""
        if self.answers is None:
            return None
        own = self.answers.filter(pc.equal(self.answers["topic"], topic))
        parts = [_unpacked(x, n, np.int64) for x, n in zip(own["answer"], own["size"].to_pylist())]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def found(self, length: int) -> np.ndarray:
        """How often the sequence ending at each token was found in training."""
        return self.totals[length][self.at[length]]

    def count_questions(self, length: int, ranges: int) -> Iterator[dict]:
        at = self.at[length][self.learn]
        own = np.bincount(at[at >= 0], minlength=len(self.distinct[length])).astype(np.int32)
        yield from _questions(self.number, f"count {length}", self.distinct[length], [own], ranges)

    def contexts(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens after a context found often, the place of each one's context, and which contexts may become states.

        If fewer than ``OFTEN`` of a context's followers can be listed, none is: it needs no evidence.
        """
        here = np.flatnonzero(self.places >= length)
        context = self.at[length][here - 1]
        often = self.totals[length][context] >= OFTEN
        here, context = here[often], context[often]
        n_distinct = len(self.distinct[length])
        unlisted = context[self.learn[here] & (self.found(length + 1)[here] < OFTEN)]
        open_to = self.totals[length][:-1] - np.bincount(unlisted, minlength=n_distinct) >= OFTEN
        return here, context, open_to & (np.bincount(context, minlength=n_distinct) > 0)

    def state_questions(self, length: int, n_tokens: int, ranges: int) -> Iterator[dict]:
        """For each context of ``length`` words, this slab's share of the evidence that it should be a state."""
        n, total = self.found(length + 1), self.found(length)
        shorter = total / (np.fmax(np.roll(self.found(length - 1), 1), 1) if length > 1 else max(n_tokens, 1))
        here, context, asked = self.contexts(length)
        learnt = self.learn[here]
        listed = learnt & (n[here] >= OFTEN)
        after, of = here[listed], context[listed]
        gain = np.log(n[after] / total[after - 1] / shorter[after])
        sums = lambda at, values=None: np.bincount(at, values, len(asked))[asked]
        own = [sums(context[learnt]).astype(np.int32), sums(of).astype(np.int32)]
        own += [_rounded(sums(of, shorter[after] / n[after])), _rounded(sums(of, gain))]
        yield from _questions(self.number, f"state {length}", self.distinct[length][asked], own, ranges)

    def chances(self, root: np.ndarray, smoothing: float) -> np.ndarray:
        """Chance of each token given what precedes it; ``root`` holds its chance without a context.

        In a state followed ``total`` times, ``left`` of them by words too rare to be listed, a
        listed word's own share is mixed with its chance in the next shorter state.
        """
        chance = root.copy()
        for length in range(1, MAX_CONTEXT + 1):
            here, context, asked = self.contexts(length)
            left = np.full(len(asked), -1)
            left[asked] = self.answer(f"state {length}") - 1
            state = left[context] >= 0
            here, context = here[state], context[state]
            total, n = self.totals[length][context] + smoothing, self.found(length + 1)[here]
            chance[here] = ((left[context] + smoothing) * chance[here] + np.where(n >= OFTEN, n, 0)) / total
        return chance


def _choose_states(min_gain: float):
    """The number of unlisted followers plus one of each context that becomes a state, else 0.

    A context becomes a state if its own distribution explains the words after it
    better than its parent's by ``min_gain`` nats in total: its count times the
    Kullback-Leibler divergence, with all words too rare to be listed taken as one.
    """

    def run(total: np.ndarray, seen: np.ndarray, usual: np.ndarray, gain: np.ndarray) -> np.ndarray:
        left, usual_left = total - seen, np.clip(1 - usual, 1e-9, 1)
        gain = gain + np.where(left > 0, left * np.log(np.fmax(left, 1e-9) / np.fmax(total, 1) / usual_left), 0)
        return np.where(gain >= min_gain, left + 1, 0)

    return run


def score_documents(
    docs: DataFrame, held_out: Column, slab_bytes: int = 8 << 20, min_gain: float = 2.0, smoothing: float = 4.0
) -> DataFrame:
    """Log10 probability of every text under a suffix tree learned from the rows not held out.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end per text.
    Returns doc_id, held_out, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (add-0.1 smoothed word frequencies alone) and score.
    At the root, words never met share the chance that one-time words suggest.  A null
    text is empty: its end is its only token.  A null ``held_out`` counts as false.
    Equal rows are scored, and learned from, once each; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    slabs = cut_lineage(rows.mapInArrow(_numbered_slabs(slab_bytes), _SLAB_SQL))
    ranges = max(64, (slabs.agg(F.sum("n_tokens")).first()[0] or 0) >> 22)
    table = lambda questions: pa.Table.from_pylist(list(questions), _QUESTIONS)
    with_answers = lambda answers: slabs.groupBy("slab").cogroup(answers.groupBy("of_slab"))

    def answered(questions: DataFrame) -> DataFrame:
        answers = cut_lineage(questions.groupBy("topic", "range").applyInArrow(_settled(_choose_states(min_gain)), _ANSWERS_SQL))
        # Spark deletes shuffle files when their plan is collected as garbage; the next step needs the disk.
        docs.sparkSession._jvm.System.gc()
        return answers

    def ask_short(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                slab = _Slab(pa.Table.from_batches([batch.slice(n, 1)]), None, 2)
                for length in (1, 2):
                    yield from table(slab.count_questions(length, ranges)).to_batches()

    def ask_next(length: int):
        """Count sequences one word longer than those known, and settle the contexts of ``length`` words."""

        def ask(left: pa.Table, right: pa.Table) -> pa.Table:
            longer = length + 2
            slab = _Slab(left, right, min(longer, MAX_CONTEXT + 1))
            counts = slab.count_questions(longer, ranges) if longer <= MAX_CONTEXT + 1 else ()
            return table([*counts, *slab.state_questions(length, n_tokens, ranges)])

        return ask

    answers = answered(slabs.mapInArrow(ask_short, _QUESTIONS_SQL))
    root = answers.where("topic = 'count 1'").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "distinct", "once")]).first()
    n_tokens = root.tokens
    for length in range(1, MAX_CONTEXT + 1):
        known = answers.where(F.col("topic").startswith("count"))
        answers = answers.unionByName(answered(with_answers(known).applyInArrow(ask_next(length), _QUESTIONS_SQL)))
    floor = n_tokens + 0.1 * (root.distinct + 1)
    new_word = (root.once + 0.5) / (n_tokens + 1) if n_tokens else 1.0

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        slab = _Slab(left, right, MAX_CONTEXT + 1)
        lengths, counts = slab.lengths, slab.found(1)
        chance = slab.chances(np.where(counts > 0, (1 - new_word) * counts / max(n_tokens, 1), new_word), smoothing)
        per_text = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        return pa.table({
            "doc_id": slab.doc_ids,
            "held_out": slab.held_out,
            "n_tokens": pa.array(lengths, pa.int64()),
            "n_known": pa.array(per_text((counts > 0).astype(np.int64))),
            "train_tokens": pa.array([n_tokens] * len(lengths), pa.int64()),
            "base_score": pa.array(per_text(np.log10((counts + 0.1) / floor))),
            "score": pa.array(per_text(np.log10(chance))),
        })

    return with_answers(answers).applyInArrow(score, _SCORES_SQL)
