"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its character n-grams, weighted by how rare each is
among the labelled texts and scaled to length one. The vectors of every language
are clustered, and a text gets the language of the cluster centre with the
largest cosine. A text that lies more like texts of other languages than like
those of its own is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsync.llm import text as tx

UNKNOWN = "und"
# N-grams are told apart by a hash of this many values.
FEATURES = 1 << 12
# Share of a language's own texts that do not count for its least cosine, as they may be odd.
TAIL = 0.01
# Texts in each cluster at the least. A cluster of a few stray texts, such as some with a wrong label,
# would draw in a whole other language.
CLUSTERED = 50
# The distance of a text with fewer n-grams says too little to reject it.
TELLING = 100


@dataclass
class LanguageModel:
    """Weights of the n-grams, cluster centres, and each centre's language and least cosine."""

    weights: np.ndarray
    centres: np.ndarray
    languages: list[str]
    least: np.ndarray


def _letters(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter."""
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))


def vectors(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of texts as (first row, counts of hashed byte bigrams and trigrams in lower case).

    Digits, punctuation and white space all count as a space, and n-grams with two
    spaces in a row are left out, so rows of signs or numbers do not hide a language.
    """
    shift = np.uint32(32 - (FEATURES.bit_length() - 1))
    for part in tx.slices(pc.utf8_lower(pc.fill_null(texts, "")), max_bytes=1 << 20, max_rows=1000):
        n, data = part.size, part.data
        data[((data - np.uint8(97)) >= 26) & (data < 128)] = 32
        space = data == 32
        gap = space[:-1] & space[1:]
        wide = data.astype(np.uint32)
        two = wide[:n] * np.uint32(257) + wide[1 : n + 1]
        three = ((two * np.uint32(65_599) + wide[2 : n + 2]) * np.uint32(2_654_435_761)) >> shift
        two = (two * np.uint32(2_246_822_519)) >> shift
        # Feature 0 takes what is left out.
        two[gap[:n]] = 0
        three[gap[:n] | gap[1 : n + 1]] = 0
        out = np.empty((part.rows, FEATURES), np.float32)
        for row, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
            out[row] = np.bincount(np.concatenate((two[a : max(a, b - 1)], three[a : max(a, b - 2)])), minlength=FEATURES)
        out[:, 0] = 0
        yield part.first, out


def _scaled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _clusters(v: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of spherical k-means; the first is the text nearest to the mean, each next one the farthest from those.

    Texts of clusters that end up too small go to the others.
    """
    centres = v[[int((v @ v.mean(axis=0)).argmax())]]
    while len(centres) < min(k, len(v)):
        centres = np.vstack((centres, v[int((v @ centres.T).max(axis=1).argmin())]))
    for left in reversed(range(rounds)):
        own = (v @ centres.T).argmax(axis=1)
        if not left:
            sizes = np.bincount(own, minlength=len(centres))
            centres = centres[sizes >= min(CLUSTERED, sizes.max())]
            own = (v @ centres.T).argmax(axis=1)
        sums = np.stack([v[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def train(labelled: DataFrame, per_language: int = 500, clusters: int = 4) -> LanguageModel:
    """Fit weights and centres to labelled texts.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. The model is fitted to at most
    ``per_language`` texts of each language, chosen by a hash of ``doc_id``; texts
    without a letter or label do not count. Without any labelled text the model knows
    no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = usable.select("lang", "doc_id").selectExpr(
        "doc_id", "row_number() over (partition by lang order by xxhash64(doc_id), doc_id) as place"
    )
    chosen = chosen.where(F.col("place") <= per_language).select("doc_id").distinct()
    rows = usable.select("doc_id", "lang", "text").join(chosen, "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in vectors(batch.column(2)):
                packed = pa.array([row.astype(np.uint16 if row.max() < 65_536 else np.float32).tobytes() for row in counts], pa.binary())
                part = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), packed], names=["doc_id", "lang", "counts"])

    found = rows.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(run, "doc_id long, lang string, counts binary")
    found = sorted(found.collect(), key=lambda r: (r["lang"], r["doc_id"], bytes(r["counts"])))
    if not found:
        return LanguageModel(np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), [], np.zeros(0))
    unpack = lambda b: np.frombuffer(b, np.uint16 if len(b) == 2 * FEATURES else np.float32)
    counts = np.stack([unpack(r["counts"]).astype(np.float32) for r in found])
    labels = np.array([r["lang"] for r in found])
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    v = _scaled(counts, weights)
    names = sorted(set(labels))
    found = [_clusters(v[labels == n], min(clusters, max(1, (labels == n).sum() // CLUSTERED))) for n in names]
    nearest = np.stack([(v @ centres.T).max(axis=1) for centres in found], axis=1)
    telling = counts.sum(axis=1) >= TELLING
    least = [_least(nearest[:, i], labels == n, nearest.argmax(axis=1) == i, telling) for i, n in enumerate(names)]
    sizes = [len(centres) for centres in found]
    languages = [str(n) for n, size in zip(names, sizes) for _ in range(size)]
    return LanguageModel(weights, np.vstack(found).astype(np.float32), languages, np.repeat(least, sizes))


def _least(cosines: np.ndarray, own: np.ndarray, nearest: np.ndarray, telling: np.ndarray) -> float:
    """Least cosine to a language: halfway from a usual text of other languages to the farthest of its own.

    Texts that are nearest to another language than their label's may have a wrong
    label. They count for neither side, and short texts only if there are no others.
    """
    mine, others = own & nearest, ~own & ~nearest & telling
    mine = next((m for m in (mine & telling, mine, own) if m.any()))
    usual = np.median(cosines[others]) if others.any() else 0.0
    return float(usual + np.quantile(cosines[mine], TAIL)) / 2


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from the text alone.

    ``score`` is the cosine to the nearest centre, from 0 to 1. A null text and a text
    without any letter get ``und``, score 0 and are rejected. Other texts get the
    nearest language. Unless they are very short, they are rejected if they lie more like
    texts of other languages than like its own. A model without languages calls every text ``und``
    and rejects only texts without a letter. Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["lang_pred", "score", "rejected"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        # A last centre that no text is near stands for no language at all.
        named = np.array([*m.languages, UNKNOWN], object)
        centres = m.centres if m.languages else np.zeros((1, FEATURES), np.float32)
        least = m.least if m.languages else np.zeros(1)
        for batch in batches:
            texts = batch.column(at)
            known = _letters(texts)
            for first, counts in vectors(texts):
                part, letters = batch.slice(first, len(counts)), known[first : first + len(counts)]
                cosines = _scaled(counts, m.weights) @ centres.T
                best = cosines.argmax(axis=1)
                score = np.where(letters, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns, pa.array(np.where(letters, named[best], UNKNOWN), pa.string()),
                        pa.array(score), pa.array(~letters | ((score < least[best]) & (counts.sum(axis=1) >= TELLING))),
                    ],
                    names=[*part.schema.names, *names],
                )

    schema = T.StructType(list(docs.schema.fields))
    for name, kind in zip(names, ("string", "double", "boolean")):
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)
