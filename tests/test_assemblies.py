"""Parts inside assemblies: fewest steps, cycles, diamonds and separate bills of materials."""

from __future__ import annotations

import random

import pytest

from helpers import assert_matches_sql, sf_dir
from snapsync.operators.closure import reachable
from snapsync.plans import assemblies

STEPS = "bom string, part string, included_part string"


def _reached(spark, steps, within=("bom",)):
    found = reachable(spark.createDataFrame(steps, STEPS), "part", "included_part", within=within)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_a_diamond_keeps_the_fewest_steps(spark):
    steps = [("B", "top", "left"), ("B", "top", "right"), ("B", "left", "low"), ("B", "right", "mid"), ("B", "mid", "low")]
    got = _reached(spark, steps + steps[:2])
    assert got == {(*s, 1) for s in steps} | {("B", "top", "low", 2), ("B", "top", "mid", 2), ("B", "right", "low", 2)}


def test_parts_of_a_cycle_reach_themselves_and_the_search_ends(spark):
    got = _reached(spark, [("B", "a", "b"), ("B", "b", "c"), ("B", "c", "a"), ("B", "s", "s")])
    ring = "abcabc"
    assert got == {("B", ring[i], ring[i + n], n) for i in range(3) for n in (1, 2, 3)} | {("B", "s", "s", 1)}


def test_steps_never_cross_from_one_bill_to_another(spark):
    steps = [("B1", "a", "b"), ("B2", "b", "c"), ("B1", None, "b"), ("B2", "c", None), ("B2", "b ", "d")]
    assert _reached(spark, steps) == {("B1", "a", "b", 1), ("B2", "b", "c", 1), ("B2", "b ", "d", 1)}


def test_random_steps_match_a_search_from_every_part(spark):
    rng = random.Random(5)
    steps = {("B", str(rng.randrange(14)), str(rng.randrange(14))) for _ in range(24)}
    want = set()
    for start in {a for _, a, _ in steps}:
        seen, level, edge = set(), 0, {start}
        while edge:
            level += 1
            edge = {c for _, b, c in steps if b in edge} - seen
            seen |= edge
            want |= {("B", start, c, level) for c in edge}
    assert _reached(spark, sorted(steps)) == want


def test_a_long_chain_is_folded(spark):
    got = _reached(spark, [("B", str(i), str(i + 1)) for i in range(12)])
    assert got == {("B", str(i), str(j), j - i) for i in range(12) for j in range(i + 1, 13)}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stored_bills_match_the_sql(spark, size):
    assert assert_matches_sql(assemblies.bom_where_used(spark, sf_dir(size)), sf_dir(size), assemblies.BOM_WHERE_USED_SQL) > 0
