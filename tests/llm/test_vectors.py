"""Vector search and near-duplicate vectors against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsync.llm import topk, vectors
from snapsync.llm.components import components

ODD = [(900, None), (901, [0.0] * 16), (902, [1.0, None]), (903, [1.0, 2.0]), (904, [2.0, 4.0]), (905, [float("nan")] * 16), (None, [1.0] * 16)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    found = []
    for base in rng.standard_normal((60, 16)):
        found += [base + rng.standard_normal(16) * rng.uniform(0, 0.4) for _ in range(rng.integers(1, 6))]
    found += [found[0]] * 3
    return [(i, v.tolist()) for i, v in enumerate(found)]


def test_top_k_matches_sorting_all_scores(spark, rows):
    frame = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>")
    frame = frame.select("vec_id", topk.fixed_point(F.col("embedding")).alias("vector"))
    got = topk.top_k(frame, frame.where("vec_id % 10 = 0 and vec_id < 900"), k=5)
    v = np.floor(256 * np.array([x for _, x in rows]))
    want = []
    for q in range(0, len(rows), 10):
        best = sorted((-int(s), i) for i, s in enumerate(v @ v[q]) if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_near_duplicates_link_nothing_below_the_threshold(spark, rows):
    frame = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vectors.near_duplicates(frame.select("vec_id", vectors.unit_vector(F.col("embedding")).alias("vector"))).collect()}
    v = np.array([x for _, x in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    want = linked.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert (got[904]["component_id"], got[904]["n_links"], got[904]["kept"]) == (903, 1, False)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 905, None))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}
