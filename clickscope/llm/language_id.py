"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads short windows of UTF-8 bytes in both directions and labels every
position; a document's probabilities are the mean over all its positions.  It is
small, so it trains in seconds on the driver and labels a byte in a fraction of a
microsecond.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.sampling import bounded_sample

WINDOW = 64  # bytes that the network reads in one go
BLOCK = 2048  # windows labelled together, few enough for the processor's cache
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteTagger:
    """Parameters by name: a byte embedding and, for each direction, one gated recurrent layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], units: int = 8, embedding: int = 8, seed: int = 3) -> ByteTagger:
        draw = np.random.default_rng(seed).normal
        weights = {"bytes": draw(size=(embedding, 256)) * 0.5, "out_bias": np.zeros((len(languages), 1))}
        for way in "fb":
            weights[f"in_{way}"] = draw(size=(3 * units, embedding)) / embedding**0.5
            weights[f"state_{way}"] = draw(size=(3 * units, units)) / units**0.5
            weights[f"bias_{way}"] = np.zeros((3 * units, 1))
            weights[f"out_{way}"] = draw(size=(len(languages), units)) / units**0.5
        return cls(languages, {k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, windows: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States (time, unit, window) after each byte, read forwards or backwards."""
        w, steps = self.weights, range(len(windows))
        units = w[f"state_{way}"].shape[1]
        inputs = w[f"in_{way}"] @ w["bytes"] + w[f"bias_{way}"]  # what each byte value adds to the gates
        state = np.zeros((units, windows.shape[1]), np.float32)
        states = np.empty((len(windows), *state.shape), np.float32)
        for t in steps if way == "f" else reversed(steps):
            x, g = np.take(inputs, windows[t], axis=1), w[f"state_{way}"] @ state
            gates = _sigmoid(x[: 2 * units] + g[: 2 * units])
            keep, reset = gates[:units], gates[units:]
            new = np.tanh(x[2 * units :] + reset * g[2 * units :])
            if trace is not None:
                trace.append((t, state, keep, reset, new, g[2 * units :]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def _logits(self, windows: np.ndarray, way: str) -> np.ndarray:
        """What one direction adds to the logits (time, language, window).

        The same recurrence as ``_read``, in place, with the gates' halving of
        arguments moved into the weights.
        """
        w = self.weights
        units, count = w[f"state_{way}"].shape[1], windows.shape[1]
        half = np.repeat(np.array([0.5, 0.5, 1.0], np.float32), units)[:, None]
        inputs = half * (w[f"in_{way}"] @ w["bytes"] + w[f"bias_{way}"])
        recurrent = half * w[f"state_{way}"]
        x, g = (np.empty((3 * units, count), np.float32) for _ in range(2))
        gates, new, candidate = x[: 2 * units], x[2 * units :], g[2 * units :]
        state = np.zeros((units, count), np.float32)
        logits = np.empty((len(windows), len(self.languages), count), np.float32)
        steps, places = range(len(windows)), windows.astype(np.intp)
        for t in steps if way == "f" else reversed(steps):
            np.take(inputs, places[t], axis=1, out=x, mode="clip")
            np.matmul(recurrent, state, out=g)
            gates += g[: 2 * units]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate *= gates[units:]
            new += candidate
            np.tanh(new, out=new)
            state -= new
            state *= gates[:units]
            state += new
            np.matmul(w[f"out_{way}"], state, out=logits[t])
        return logits

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (time, language, window) at every position of windows (time, window)."""
        chances = self._logits(windows, "f")
        chances += self._logits(windows, "b")
        chances += self.weights["out_bias"]
        np.clip(chances, -30, 30, out=chances)
        np.exp(chances, out=chances)
        chances /= chances.sum(axis=1, keepdims=True)
        return chances

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, by backpropagation through time."""
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        traces = {"f": [], "b": []}
        states = {way: self._read(windows, way, traces[way]) for way in "fb"}
        logits = w["out_bias"][None] + sum(np.matmul(w[f"out_{way}"], states[way]) for way in "fb")
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = e / e.sum(axis=1, keepdims=True)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= windows.size
        grads["out_bias"] += error.sum(axis=(0, 2))[:, None]
        for way in "fb":
            grads[f"out_{way}"] += np.einsum("tlb,tub->lu", error, states[way], optimize=True)
            units, hidden = w[f"state_{way}"].shape[1], w[f"state_{way}"]
            by_byte = np.zeros((256, 3 * units), np.float32)
            carried = np.zeros_like(states[way][0])
            for t, before, keep, reset, new, recurrent in reversed(traces[way]):
                d = carried + w[f"out_{way}"].T @ error[t]
                d_new = d * (1 - keep) * (1 - new**2)
                d_keep = d * (before - new) * keep * (1 - keep)
                d_reset = d_new * recurrent * reset * (1 - reset)
                d_gates = np.concatenate([d_keep, d_reset, d_new])
                d_state = np.concatenate([d_keep, d_reset, d_new * reset])
                grads[f"state_{way}"] += d_state @ before.T
                carried = d * keep + hidden.T @ d_state
                np.add.at(by_byte, windows[t], d_gates.T)
            grads[f"bias_{way}"] += by_byte.sum(axis=0)[:, None]
            grads[f"in_{way}"] += by_byte.T @ w["bytes"].T
            grads["bytes"] += w[f"in_{way}"].T @ by_byte.T
        return grads

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02) -> None:
        """Adam over random batches; every language is drawn equally often."""
        rng = np.random.default_rng(11)
        members = [np.flatnonzero(labels == n) for n in range(len(self.languages))]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.array([rng.choice(members[n % len(members)]) for n in range(batch)])
            grads = self.gradients(windows[:, chosen], labels[chosen])
            pace = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for name, grad in grads.items():
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.001 * (grad**2 - second[name])
                self.weights[name] -= pace * first[name] / (np.sqrt(second[name]) + 1e-8)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows (time, window) of all bytes of non-empty texts, zero-padded, and each text's first window."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts])
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T, np.cumsum(counts) - counts


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_tagger(labelled: DataFrame, docs_per_language: int = 1500, steps: int = 150) -> ByteTagger | None:
    """Learn from at most ``docs_per_language`` documents of each language in (doc_id, text, lang).

    Two windows come from each document, at places that a hash of its id picks.
    Documents without a language or a letter are passed over.  None if none is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    place = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    samples = usable.select(
        "lang",
        F.xxhash64("doc_id").alias("draw"),
        F.array(*[F.substring("text", place(seed).cast("int"), F.lit(WINDOW)) for seed in (1, 2)]).alias("samples"),
    )
    rows = bounded_sample(samples, "lang", docs_per_language, "samples").orderBy("lang", "nth").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    pairs = [(s.encode()[:WINDOW], languages.index(r.lang)) for r in rows for s in r.samples if s]
    tagger = ByteTagger.new(languages)
    if len(languages) > 1:
        tagger.train(to_windows([p[0] for p in pairs])[0], np.array([p[1] for p in pairs]), steps)
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    ``score`` is the mean probability of the predicted language over all bytes.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if there is
    no tagger.  Other columns are ignored; equal rows give equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def pooled(model: ByteTagger, texts: list[bytes]) -> np.ndarray:
        windows, starts = to_windows(texts)
        sums = np.empty((windows.shape[1], len(model.languages)), np.float32)
        for at in range(0, windows.shape[1], BLOCK):
            block = np.ascontiguousarray(windows[:, at : at + BLOCK])
            sums[at : at + BLOCK] = np.einsum("tlb,tb->bl", model.label(block), (block != 0).astype(np.float32))
        totals = np.add.reduceat(sums, starts, axis=0, dtype=np.float64)
        return totals / totals.sum(axis=1, keepdims=True)

    def run(batches):
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found, scores = [UNDETERMINED] * part.num_rows, np.zeros(part.num_rows)
                usable = np.flatnonzero(part.column(2).to_numpy(zero_copy_only=False)) if model else []
                if len(usable):
                    chances = pooled(model, [part.column(1)[i].as_buffer().to_pybytes() for i in usable.tolist()])
                    scores[usable] = np.minimum(chances.max(axis=1), 1.0)
                    for i, best in zip(usable.tolist(), chances.argmax(axis=1).tolist()):
                        found[i] = model.languages[best]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found), pa.array(scores)], schema=schema)

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), has_letter(text).alias("usable")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
