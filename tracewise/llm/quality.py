"""Document quality by a factorisation machine.

A document is described by its hashed words (each distinct word counts
equally), by structure statistics of its text (letter cases, symbols,
repetition, word lengths), and by numeric metadata columns.  The machine
adds to their linear weights an interaction of every pair of features, the
product of two short vectors.  All pairs together cost linear time, by

    sum over i < j of <v_i, v_j> x_i x_j
        = (|sum of v_i x_i| ** 2 - sum of |v_i x_i| ** 2) / 2.

The model is fitted on a bounded sample of labelled documents, whose
features (not texts) come to the driver, and is then applied to every whole
text inside the tasks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import fresh, text_column
from tracewise.llm.learning import labelled_sample

WORD_SLOTS = 1 << 16
RANK = 4
# Labelled documents that a fit looks at, at most.
SAMPLE_ROWS = 12_000
EPOCHS = 12
BATCH = 128
RATE = 0.05
DECAY = 1e-4
THRESHOLD = 0.7
REMEMBERED_WORDS = 200_000

STATISTICS = ("bias", "upper", "digits", "symbols", "bars", "other_bytes", "distinct_words",
              "repeated_neighbours", "word_length", "length", "symbol_words", "no_words")
_KIND = np.zeros((256, 5))
for _row, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+<=>@\\^_`{}~!/[]", b"|",
                               bytes(range(128, 256)))):
    _KIND[list(_bytes), _row] = 1
_SYMBOLS = frozenset(b"#$%&*+<=>@\\^_`{}~!|")


class _Slots(dict):
    """The slot of each word, remembered; when full, it starts anew."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        slot = self[word] = zlib.crc32(word) % WORD_SLOTS
        return slot


_slots = _Slots()


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the text's distinct words, and its statistics from 0 to 1."""
    words = text.split()
    distinct = set(words)
    slots = np.fromiter(map(_slots.__getitem__, distinct), np.int32, len(distinct))
    size, count = max(len(text), 1), max(len(words), 1)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KIND / size
    repeats = sum(map(eq, words, words[1:])) / count
    marked = sum(word[-1] in _SYMBOLS for word in distinct) / max(len(distinct), 1)
    return slots, np.array([
        1, *np.minimum(1, kinds * (1, 4, 4, 8, 1)), len(distinct) / count, repeats,
        min(1, size / count / 20), min(1, np.log1p(len(words)) / 12), marked, not words])


@dataclass
class FactorisationMachine:
    """Weights and vectors: first those of the word slots, then of the numbers."""

    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, slots: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores before the logistic function, and what the gradient needs.

        ``slots`` holds the words of all documents one after the other,
        ``ends`` where each document's end.
        """
        share = 1 / np.maximum(np.diff(ends, prepend=0), 1)
        own = np.repeat(share, np.diff(ends, prepend=0))

        def per_document(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=float)])
            return np.diff(total[np.concatenate([[0], ends])], axis=0)

        table = self.vectors[slots]
        sums = per_document(table) * share[:, None] + numbers @ self.vectors[WORD_SLOTS:]
        squares = (per_document(table ** 2) * share[:, None] ** 2
                   + numbers ** 2 @ self.vectors[WORD_SLOTS:] ** 2)
        linear = (per_document(self.weights[slots][:, None])[:, 0] * share
                  + numbers @ self.weights[WORD_SLOTS:])
        return linear + (sums ** 2 - squares).sum(axis=1) / 2, sums, own

    def score(self, slots: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(slots, ends, numbers)[0], -30, 30)))


def fit(slots: list[np.ndarray], numbers: np.ndarray, target: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Logistic loss by AdaGrad over shuffled batches."""
    random = np.random.default_rng(seed)
    size = WORD_SLOTS + numbers.shape[1]
    model = FactorisationMachine(np.zeros(size), random.normal(0, 0.05, (size, RANK)))
    seen_w, seen_v = np.full(size, 1e-3), np.full((size, RANK), 1e-3)
    for _ in range(EPOCHS):
        order = random.permutation(len(slots))
        for rows in (order[at:at + BATCH] for at in range(0, len(order), BATCH)):
            flat = np.concatenate([slots[i] for i in rows])
            ends = np.cumsum([len(slots[i]) for i in rows])
            x = numbers[rows]
            raw, sums, share = model.raw(flat, ends, x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - target[rows]) / len(rows)
            row = np.repeat(np.arange(len(rows)), np.diff(ends, prepend=0))
            used, where = np.unique(flat, return_inverse=True)
            used = np.concatenate([used, np.arange(WORD_SLOTS, size)])
            step = error[row] * share

            def total(values: np.ndarray, tail: np.ndarray) -> np.ndarray:
                return np.concatenate([np.bincount(where, values, len(used) - len(tail)), tail])

            grad_w = total(step, error @ x) + DECAY * model.weights[used]
            grad_v = np.stack([
                total(step * (sums[row, f] - model.vectors[flat, f] * share),
                      (error * sums[:, f]) @ x - error @ x ** 2 * model.vectors[WORD_SLOTS:, f])
                for f in range(RANK)], axis=1) + DECAY * model.vectors[used]
            for value, grad, seen in ((model.weights, grad_w, seen_w), (model.vectors, grad_v, seen_v)):
                seen[used] += grad ** 2
                value[used] -= RATE * grad / np.sqrt(seen[used])
    return model


def _numbers(values: pa.Array) -> np.ndarray:
    """A metadata column as a number from 0 to 1 on a log scale, and whether it is missing."""
    given = np.array([np.nan if v is None else v for v in values.to_pylist()], dtype=float)
    missing = ~np.isfinite(given)
    return np.stack([np.minimum(1, np.log1p(np.maximum(np.where(missing, 0, given), 0)) / 16), missing], axis=1)


def _described(texts: pa.Array, metadata: tuple[pa.Array, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    pairs = [describe(text.as_py()) for text in texts]
    numbers = np.array([p[1] for p in pairs]).reshape(len(pairs), len(STATISTICS))
    return [p[0] for p in pairs], np.concatenate([numbers, *map(_numbers, metadata)], axis=1)


def train(sample: DataFrame, metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Fit on a bounded table with ``text``, ``target`` and the metadata columns.

    Without documents of both kinds the machine gives every document the
    share of label 1, or one half if there is none at all.
    """
    def features(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        slots, numbers = _described(texts, columns)
        return pa.StructArray.from_arrays([pa.array(slots, pa.list_(pa.int32())),
                                           pa.array(list(numbers), pa.list_(pa.float64()))], ["slots", "numbers"])

    features.__annotations__ = {"texts": pa.Array, "columns": pa.Array, "return": pa.Array}
    made = F.arrow_udf(features, "slots array<int>, numbers array<double>")
    rows = (sample.select("target", made(text_column(sample), *(F.col(c).cast("double") for c in metadata))
                          .alias("f")).select("target", "f.slots", "f.numbers").toArrow())
    target = rows["target"].to_numpy().astype(float)
    width = len(STATISTICS) + 2 * len(metadata)
    if 0 < target.sum() < len(target):
        slots = rows["slots"].combine_chunks()
        numbers = rows["numbers"].combine_chunks().flatten().to_numpy().reshape(len(target), width)
        return fit(np.split(slots.flatten().to_numpy(), slots.offsets.to_numpy()[1:-1]), numbers, target)
    model = FactorisationMachine(np.zeros(WORD_SLOTS + width), np.zeros((WORD_SLOTS + width, RANK)))
    share = (target.sum() + 1) / (len(target) + 2)
    model.weights[WORD_SLOTS] = np.log(share / (1 - share))  # the bias
    return model


def scores(model: FactorisationMachine, docs: DataFrame, metadata: tuple[str, ...] = ()) -> Column:
    """Column with the probability that a document of ``docs`` is good."""
    def run(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 256):
            slots, numbers = _described(texts.slice(at, 256), tuple(c.slice(at, 256) for c in columns))
            found.append(model.score(np.concatenate(slots), np.cumsum([len(s) for s in slots]), numbers))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    run.__annotations__ = {"texts": pa.Array, "columns": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text_column(docs), *(docs[c].cast("double") for c in metadata))


def quality_model(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  metadata: tuple[str, ...] = ("n_chars",)) -> FactorisationMachine:
    """Fit on at most SAMPLE_ROWS documents with a ``quality`` label."""
    inputs = docs.select("doc_id", "text", *metadata)
    return train(labelled_sample(inputs, labels, "quality", learn_from, SAMPLE_ROWS), metadata)


def keep_good(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",),
              threshold: float = THRESHOLD) -> DataFrame:
    """The documents scoring at least ``threshold``, columns unchanged."""
    score = fresh(docs, "score")
    return docs.withColumn(score, scores(model, docs, metadata)).where(F.col(score) >= threshold).drop(score)
