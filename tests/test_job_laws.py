"""Laws of the inventory jobs, checked on the stored tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import sf_dir
from snapsync.operators import diff as d
from snapsync.plans import onhand, overrides, parts
from snapsync.sources.tables import read_table

SMALL = "sf0.001"


def test_applied_onhand_master_equals_new_side(spark):
    data = sf_dir(SMALL)
    applied = onhand.apply_onhand_changes(spark, data)
    new = onhand.new_side(read_table(spark, data, "onhand_detail"))
    assert d.diff(applied, new, onhand.ONHAND_SPEC).count() == 0


def test_soft_deleted_master_live_rows_equal_new_side(spark):
    data = sf_dir(SMALL)
    applied = onhand.apply_soft_delete(spark, data)
    live = applied.filter(F.col("action_code") != "D").select(*onhand.KEYS, "sum_inv_qty")
    new = onhand.new_side(read_table(spark, data, "onhand_detail"))
    assert d.diff(live, new, onhand.ONHAND_SPEC).count() == 0
    assert applied.groupBy(*onhand.KEYS).count().filter("count > 1").count() == 0


def test_summary_counts_add_up(spark):
    s = onhand.diff_summary(spark, sf_dir(SMALL)).first()
    assert s.old_rows == s.updated + s.deleted + s.unchanged
    assert s.new_rows == s.inserted + s.updated + s.unchanged
    changes = onhand.summary_sync(spark, sf_dir(SMALL))
    assert changes.count() == s.inserted + s.updated + s.deleted


def test_rolling_baseline_second_run_is_empty(spark):
    data = sf_dir(SMALL)
    detail = read_table(spark, data, "onhand_detail")
    master = read_table(spark, data, "onhand_master")
    root = f"{tempfile.mkdtemp(prefix='snapsync-baseline-')}/baseline"
    first = onhand.rolling_baseline_diff(spark, onhand.new_side(detail), root, onhand.old_side(master))
    assert first.count() > 0
    second = onhand.rolling_baseline_diff(spark, onhand.new_side(detail), root, onhand.old_side(master))
    assert second.count() == 0


def test_part_sync_is_quiet_in_round_two(spark):
    rounds = [tuple(r) for r in parts.sync_until_quiet(spark, sf_dir(SMALL)).orderBy("round").collect()]
    assert len(rounds) == 2 and rounds[-1] == (2, 0, 0, 0) and sum(rounds[0][1:]) > 0


def test_perpetual_updates_repeat_on_every_run(spark):
    data = sf_dir(SMALL)
    second = overrides.override_perpetual_updates(spark, data)
    rows = sorted(tuple(r) for r in second.collect())
    assert rows, "capped or defaulted rows are resent"
    # A third run, against the downstream side with the second run applied, resends the same rows.
    work = tempfile.mkdtemp(prefix="snapsync-perpetual-")
    old, _ = overrides.sides(spark, data)
    first = overrides.run_override_feed(spark, data, f"{work}/run1")
    down1 = overrides.apply_feed(old, first.export.rows)
    down1.write.parquet(f"{work}/down1")
    run2 = overrides.run_override_feed(spark, data, f"{work}/run2", old=spark.read.parquet(f"{work}/down1"))
    down2 = overrides.apply_feed(spark.read.parquet(f"{work}/down1"), run2.export.rows)
    down2.write.parquet(f"{work}/down2")
    run3 = overrides.run_override_feed(spark, data, f"{work}/run3", old=spark.read.parquet(f"{work}/down2"))
    third = sorted(tuple(r) for r in run3.export.rows.select(*overrides.FEED_COLUMNS[:-1]).collect())
    assert third == rows


def test_onhand_changes_ignore_input_order(spark):
    data = sf_dir(SMALL)
    detail = read_table(spark, data, "onhand_detail")
    master = read_table(spark, data, "onhand_master")
    base = onhand.summary_sync(spark, data)
    reordered = d.diff(
        onhand.old_side(master.repartition(5).orderBy(F.desc("loc_sid"))),
        onhand.new_side(detail.repartition(7, "inv_type").orderBy(F.rand(7))),
        onhand.ONHAND_SPEC,
    )
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, reordered.collect()))
