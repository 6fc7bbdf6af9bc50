"""Physical plans of the main jobs: no Python in the hot path, pushed filters, no needless shuffles."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from snapsync.operators import diff as d
from snapsync.plans import onhand, overrides, parts
from snapsync.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRS_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [onhand.summary_sync, onhand.summary_classified, onhand.summary_by_prime_part, parts.snapshot_diff,
     parts.diff_columns, overrides.override_changes],
)
def test_no_python_or_pair_joins(spark, build):
    text = plan(build(spark, sf_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES + PAIRS_NODES), text


def test_tombstone_filter_reaches_the_scan(spark):
    text = plan(onhand.summary_sync(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(action_code), Not(EqualTo(action_code,D))" in text


def test_bucketed_diff_moves_no_rows(spark):
    old, new = parts.sides(spark, sf_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="snapsync-bucketed-")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = parts.bucketed_diff(spark, old, new, parts.FULL_SPEC, work, 4)
        text = plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in text and "Exchange" not in text, text
    assert df.count() == d.diff(old, new, parts.FULL_SPEC).count()


def test_site_lookups_are_broadcast(spark):
    for build in (onhand.summary_by_mapped_key, onhand.join_lookup, onhand.onhand_location_sync):
        text = plan(build(spark, sf_dir("sf0.001")))
        assert "BroadcastHashJoin" in text, text


def test_summed_side_partitioning_is_reused_by_the_diff(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(onhand.summary_sync(spark, sf_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the partial sums and one for the master; none added for the join.
    assert text.count("Exchange hashpartitioning") == 2, text


@pytest.mark.parametrize(
    "table, pairs",
    [
        ("override_view", lambda rows: overrides.feed_pairs(rows)),
        ("override_view", lambda rows: d.side_by_side(rows, F.col("system") == "AMD", overrides.SPEC, overrides.COLUMNS)),
    ],
)
def test_systems_in_one_table_are_paired_in_one_scan_and_one_shuffle(spark, table, pairs):
    text = plan(pairs(read_table(spark, sf_dir("sf0.001"), table)))
    assert text.count("FileScan parquet") == 1 and text.count("Exchange ") == 1 and "Join" not in text, text


def test_nonzero_groups_of_overrides_need_one_scan(spark):
    text = plan(overrides.join_exists_nonzero(spark, sf_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1 and text.count("Exchange ") == 1, text
