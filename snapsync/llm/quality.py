"""A quality classifier: logistic regression on hashed word n-grams, fitted by follow-the-regularised-leader.

A text becomes a sparse vector of its single words and word pairs. Runs of letters
and digits are words and so are runs of signs, with their case, as shouting and noise
show in these. Each n-gram counts by the logarithm of how often it occurs, and the
vector has length one. A score is the vector's dot product with the weights, squeezed
between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsync.llm import text as tx

# N-grams are told apart by a hash of this many values.
FEATURES = 1 << 18
# Kinds of bytes: 0 for white space, 1 for letters and digits (all bytes beyond ASCII too), 2 for signs.
_KIND = np.array([0 if b == 32 or 9 <= b <= 13 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
# The hash of a pair whose words are the same, whichever word it is.
_TWICE = np.uint64(1)


@dataclass
class QualityModel:
    """Weights of the hashed n-grams and what every text scores without them."""

    weights: np.ndarray
    base: float

    def probability(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(sums + self.base, -30, 30)))


def _words(part: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first one (one entry more than texts)."""
    n = part.size
    kind = _KIND[part.data[:n]]
    edge = np.ones(n + 1, bool)
    edge[1:n] = kind[1:] != kind[:-1]
    edge[part.bounds] = True
    cuts = np.flatnonzero(edge)
    real = kind[cuts[:-1]] > 0
    starts = cuts[:-1][real]
    return tx.span_hashes(part.data, starts, np.diff(cuts)[real]), np.searchsorted(starts, part.bounds)


def vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts as (first row, each row's first entry and one more, features, values)."""
    shift = np.uint64(64 - (FEATURES.bit_length() - 1))
    for part in tx.slices(texts):
        word, first = _words(part)
        row = np.repeat(np.arange(part.rows), np.diff(first))
        pair = np.where(word[:-1] == word[1:], _TWICE, tx.mix(word[:-1] * _PAIR + word[1:]))
        together = row[:-1] == row[1:]
        hashed = tx.mix(np.concatenate((word, pair[together]))) >> shift
        rows = np.concatenate((row, row[:-1][together]))
        key, count = np.unique(rows * FEATURES + hashed.astype(np.int64), return_counts=True)
        rows, value = key // FEATURES, np.log1p(count)
        length = np.sqrt(np.bincount(rows, value * value, part.rows))
        yield part.first, np.searchsorted(rows, np.arange(part.rows + 1)), (key % FEATURES).astype(np.int32), (value / length[rows]).astype(np.float32)


def follow_the_leader(
    examples: list[tuple[int, np.ndarray, np.ndarray]], rounds: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01
) -> QualityModel:
    """Fit a model to (label, features, values) examples, one update each per round, in the given order.

    Every weight follows from the sum of its gradients and of their squares; small
    sums leave it at zero. The base is fitted the same way but without that pull.
    """
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    pull = np.full(FEATURES + 1, l1)
    pull[-1] = 0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        towards = np.sign(z[i]) * np.maximum(np.abs(z[i]) - pull[i], 0)
        return -towards / ((beta + np.sqrt(n[i])) / alpha + l2)

    examples = [(label, np.append(features, FEATURES), np.append(values, 1.0)) for label, features, values in examples]
    for _ in range(rounds):
        for label, features, values in examples:
            w = weights(features)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = n[features] + gradient * gradient
            z[features] += gradient - (np.sqrt(squares) - np.sqrt(n[features])) / alpha * w
            n[features] = squares
    fitted = weights(slice(None))
    return QualityModel(fitted[:-1].astype(np.float32), float(fitted[-1]))


def train(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """Fit a model to labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for
    bad; other values and NULLs do not count). At most ``most`` labels, chosen by a hash of
    ``doc_id``, are used; this bounds what reaches the driver. Without any the model
    scores every text 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, begin, features, values in vectors(batch.column(2)):
                part = batch.slice(first, len(begin) - 1)
                lists = [[a[s:e].tobytes() for s, e in zip(begin[:-1], begin[1:])] for a in (features, values)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *[pa.array(l, pa.binary()) for l in lists]], names=_FOUND.split(", "))

    found = texts.join(chosen, "doc_id").select("doc_id", "quality", "text").mapInArrow(run, "doc_id long, quality int, features binary, vals binary")
    found = sorted(found.collect(), key=lambda r: (r["doc_id"] * 2_654_435_761 % (1 << 32), r["doc_id"], r["quality"]))
    if not found:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0)
    return follow_the_leader([(r["quality"], np.frombuffer(r["features"], np.int32), np.frombuffer(r["vals"], np.float32)) for r in found])


_FOUND = "doc_id, quality, features, vals"


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with one more column, from 0 to 1: the higher, the likelier a text is good.

    Only ``text`` is read. A null text, an empty one and one of white space alone get the
    score that the model gives without any word. An existing column of that name is replaced.
    """
    docs = docs.drop(column)
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for first, begin, features, values in vectors(batch.column(at)):
                rows = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
                sums = np.bincount(rows, m.weights[features] * values, len(begin) - 1)
                part = batch.slice(first, len(begin) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(m.probability(sums))], names=[*part.schema.names, column])

    return docs.mapInArrow(run, T.StructType(list(docs.schema.fields)).add(column, "double"))
