"""Delimited lines, change files and replay statements on small rows built here."""

from __future__ import annotations

import datetime as dt

from snapsync.sources import csv_lines

LINES = "file_name string, line_no bigint, line string"


def test_field_counts_respect_quotes(spark):
    rows = [
        ("a.csv", 1, "part_no,loc_sid,inv_type,inv_qty,action_code"),
        ("a.csv", 2, 'P1,10,"S, spare",4,A'),
        ("a.csv", 3, '"P ""2""",11,S,,C'),
        ("b.csv", 1, "part_no,loc_sid,inv_type,inv_qty,action_code"),
        ("b.csv", 2, "P3,12,S,1"),
        ("b.csv", 3, "P4,12,S,1,A,extra"),
        ("b.csv", 4, ""),
        ("b.csv", 5, "P5,13,S,2,A"),
    ]
    lines = spark.createDataFrame(rows, LINES)
    bad = sorted(tuple(r) for r in csv_lines.rejects(lines, 5).collect())
    assert bad == [("b.csv", 2, 4), ("b.csv", 3, 6), ("b.csv", 4, 1)]
    good = csv_lines.good_lines(lines, 5)
    parsed = csv_lines.parse(good, ["part_no", "loc_sid", "inv_type", "inv_qty", "action_code"])
    got = sorted(tuple(r)[2:] for r in parsed.collect())
    assert got == [('P "2"', "11", "S", None, "C"), ("P1", "10", "S, spare", "4", "A")]


def test_jdbc_merge_statements_and_read_options(spark):
    import pytest

    from snapsync.sources.jdbc import JdbcSource, merge_statements, read_snapshot

    stmts = merge_statements("onhand", "onhand_changes", ["part_no", "loc_sid"], ["part_no", "loc_sid", "qty"])
    assert stmts[0].startswith("DELETE FROM onhand t WHERE EXISTS")
    assert "t.part_no = s.part_no AND t.loc_sid = s.loc_sid" in stmts[0]
    assert stmts[1] == (
        "INSERT INTO onhand (part_no, loc_sid, qty) SELECT part_no, loc_sid, qty FROM onhand_changes "
        "WHERE action IN ('INS', 'UPD')"
    )
    with pytest.raises(ValueError):
        read_snapshot(spark, JdbcSource(url="jdbc:none:x"))
    with pytest.raises(ValueError):
        read_snapshot(spark, JdbcSource(url="jdbc:none:x", table="t", partition_column="id"))


def test_versioned_tables(spark):
    import os
    import tempfile

    from snapsync.sources import tables

    root = f"{tempfile.mkdtemp(prefix='snapsync-versions-')}/master"
    assert tables.read_current(spark, root) is None
    first = tables.write_version(spark.createDataFrame([(1,)], "v int"), root)
    second = tables.write_version(spark.createDataFrame([(2,)], "v int"), root)
    assert first.endswith("v000001") and second.endswith("v000002")
    # A version folder without Spark's completion marker is not visible to readers.
    os.makedirs(f"{root}/v000003")
    assert tables.versions(spark, root) == [1, 2]
    assert [r["v"] for r in tables.read_current(spark, root).collect()] == [2]
    assert [r["v"] for r in tables.read_version(spark, root, 1).collect()] == [1]
    after_crash = tables.write_version(spark.createDataFrame([(4,)], "v int"), root)
    assert after_crash.endswith("v000004")
    assert [r["v"] for r in tables.read_current(spark, root).collect()] == [4]


def test_snapshot_sources(spark):
    import tempfile

    from snapsync.plans import overrides
    from snapsync.sources.snapshots import CatalogTable, read_snapshot

    root = tempfile.mkdtemp(prefix="snapsync-sources-")
    schema = "part string, location string, override_type string, override_user string, quantity int"
    # Invented overrides held by two systems under different column names.
    spark.createDataFrame([("P1", "L", "TSL Fixed", "u", 1), ("P2", "L", "TSL Fixed", "u", 2)], schema).write.parquet(
        f"{root}/old"
    )
    renamed = spark.createDataFrame([("P1", "L", "TSL Fixed", "u", 5)], "item string, loc string, kind string, who string, qty int")
    renamed.createOrReplaceTempView("upstream_overrides")
    assert read_snapshot(spark, f"{root}/old").count() == 2
    assert read_snapshot(spark, CatalogTable("upstream_overrides")).count() == 1
    same = {c: c for c in ["part", "location", "override_type", "override_user", "quantity"]}
    mapped = {"part": "item", "location": "loc", "override_type": "kind", "override_user": "who", "quantity": "qty"}
    changes = overrides.cross_source_diff(spark, f"{root}/old", CatalogTable("upstream_overrides"), same, mapped)
    assert sorted((r["action"], r["part"], r["quantity"]) for r in changes.collect()) == [("DEL", "P2", 2), ("UPD", "P1", 5)]
