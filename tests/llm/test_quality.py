"""The quality classifier on texts made up here: held-out accuracy, odd texts and the update rule."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from snapsync.llm import quality

ODD = [None, "", " \n ", "a", "!!", "é ß 日本", "x" * 50_000, "word " * 20_000]


def _texts(rng, n):
    """Good texts are sentences; bad ones shout, repeat a word or are full of signs."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(200)]
    out = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(8, 60))
        kind = rng.randrange(6) if i % 3 == 0 else 9
        if kind < 2:
            text = [w.upper() + "!!" for w in text]
        elif kind < 4:
            text = [text[0]] * len(text)
        elif kind < 6:
            text = [w + "$$$" for w in text]
        out.append((i, " ".join(text) + ".", int(kind == 9)))
    return out


def test_held_out_texts_are_told_apart(spark, rng):
    rows = _texts(rng, 900)
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t, _ in rows], "doc_id long, text string, features string, quality int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4] + [(0, None), (None, 1), (4, 7)], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    held_out = [(got[i] >= 0.7) == bool(q) for i, _, q in rows if i % 4 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert quality.train(docs, labels, most=300).weights.any()


def test_odd_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)], "doc_id long, text string, score int")
    nothing = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality.score(docs, nothing).collect()} == {0.5}
    model = quality.QualityModel(np.ones(quality.FEATURES, np.float32), -1.0)
    scores = [r["score"] for r in quality.score(docs, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] == scores[2] == pytest.approx(1 / (1 + math.e))
    assert all(scores[0] < s <= 1 for s in scores[3:])
    assert quality.score(docs.limit(0), model).count() == 0


def test_vectors_count_words_and_pairs():
    texts = pa.array(["a b a!", None, "b b b"])
    ((first, begin, features, values),) = quality.vectors(texts)
    # a, b, !, "a b", "b a", "a !"; nothing; b and a word twice in a row.
    assert (first, np.diff(begin).tolist()) == (0, [6, 0, 2])
    assert sorted(values[6:]) == pytest.approx(sorted(np.log([3, 4]) / np.linalg.norm(np.log([3, 4]))))
    assert np.linalg.norm(values[:6]) == pytest.approx(1)


def test_updates_follow_the_rule_written_out():
    rng = random.Random(2)
    examples = [(rng.randrange(2), np.array(rng.sample(range(6), 3)), np.array([rng.random() for _ in range(3)])) for _ in range(40)]
    alpha, beta, l1, l2 = 0.5, 1.0, 0.05, 0.1
    z, n = [0.0] * 7, [0.0] * 7

    def weight(i):
        pull = 0 if i == 6 else l1
        return 0.0 if abs(z[i]) <= pull else -(z[i] - math.copysign(pull, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for label, features, values in examples:
        entries = [*zip(features.tolist(), values.tolist()), (6, 1.0)]
        w = [weight(i) for i, _ in entries]
        error = 1 / (1 + math.exp(-sum(a * x for a, (_, x) in zip(w, entries)))) - label
        for a, (i, x) in zip(w, entries):
            g = error * x
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * a
            n[i] += g * g
    model = quality.follow_the_leader(examples, rounds=1, alpha=alpha, beta=beta, l1=l1, l2=l2)
    assert model.weights[:6] == pytest.approx([weight(i) for i in range(6)], abs=1e-6)
    assert model.base == pytest.approx(weight(6))
