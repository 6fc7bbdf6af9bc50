"""Streaming jobs on small landed deliveries, including a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from snapsync.sources.schemas import SCHEMAS
from snapsync.streaming import onhand as so
from snapsync.streaming import transit as st

T0 = dt.datetime(2026, 3, 1, 8, 0)
DAY = dt.date(2026, 3, 1)


def _msg(doc, system, minutes, qty=5.0, flag="Y", part="P1", loc=10):
    return (doc, system, part, loc, qty, "SRC", DAY, flag, T0 + dt.timedelta(minutes=minutes))


def _land(spark, landing, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")


# Invented shipment messages: each slice is one delivery, landed in order.
SLICE_1 = [_msg("d1", "LEGACY", 0), _msg("d2", "LEGACY", 1), _msg("d3", "LEGACY", 2), _msg("d5", "LEGACY", 3),
           _msg("d6", "LEGACY", 4)]
SLICE_2 = [_msg("d1", "GOLD", 10), _msg("d2", "GOLD", 20, qty=7.0), _msg("d6", "LEGACY", 4),
           _msg("d6", "GOLD", 30, flag=None)]
SLICE_3 = [_msg("d4", "GOLD", 200), _msg("d5", "GOLD", 303)]


def _closing_markers():
    # Made-up far-future rows that close the replay by moving the watermark past every real row.
    return [[_msg(f"end{n}", s, 0)[:-1] + (dt.datetime(2999, 1, 1 + n),) for s in ("LEGACY", "GOLD")] for n in (0, 1)]


def test_reconcile_resumes_after_restart(spark):
    schema = SCHEMAS["transit_feed"]
    work = tempfile.mkdtemp(prefix="snapsync-stream-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/checkpoint"
    files = f"{landing}/*/*.parquet"
    _land(spark, landing, "00001", SLICE_1, schema)
    _land(spark, landing, "00002", SLICE_2, schema)
    st.start_reconcile(spark, files, sink, ckpt, files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(sink).count()
    _land(spark, landing, "00003", SLICE_3, schema)
    for n, markers in enumerate(_closing_markers()):
        _land(spark, landing, f"z{n}", markers, schema)
    query = st.start_reconcile(spark, files, sink, ckpt, files_per_trigger=1)
    query.awaitTermination()
    # Matched and expired rows were evicted: only the closing markers may remain in state.
    for op in query.lastProgress["stateOperators"]:
        assert op["numRowsTotal"] <= 2, op
    out = spark.read.parquet(sink).filter(~F.col("document_id").startswith("end"))
    got = sorted((r["action"], r["document_id"], r["quantity"], r["serviceable_flag"]) for r in out.collect())
    assert got == [
        ("DEL", "d3", 5.0, "Y"),
        ("DEL", "d5", 5.0, "Y"),
        ("INS", "d4", 5.0, "Y"),
        ("INS", "d5", 5.0, "Y"),
        ("UPD", "d2", 7.0, "Y"),
        ("UPD", "d6", 5.0, None),
    ]
    assert first <= len(got)


def test_dedupe_keeps_first_copy(spark):
    schema = SCHEMAS["transit_feed"]
    work = tempfile.mkdtemp(prefix="snapsync-dedupe-")
    landing = f"{work}/landing"
    _land(spark, landing, "00001", SLICE_1, schema)
    _land(spark, landing, "00002", SLICE_2, schema)
    st.start_dedupe(spark, f"{landing}/*/*.parquet", f"{work}/sink", f"{work}/checkpoint", files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{work}/sink")
    assert got.count() == len(set((r[0], r[1]) for r in SLICE_1 + SLICE_2))
    assert got.groupBy("document_id", "source_system").count().filter("count > 1").count() == 0


def test_running_sums_resume_without_double_counting(spark):
    schema = SCHEMAS["onhand_detail"]
    ts = dt.datetime(2026, 2, 1)
    # Invented detail rows: a repeated row, a tombstone, a NULL quantity and a NULL site.
    first = [("P1", 1, "S", 2.0, "A", ts), ("P1", 1, "S", 2.0, "A", ts), ("P2", 1, "S", None, "A", ts)]
    second = [("P1", 1, "S", 3.0, "C", ts), ("P1", 1, "S", 9.0, "D", ts), ("P3", None, "S", 1.0, "A", ts),
              ("P2", 1, "S", None, None, ts)]
    work = tempfile.mkdtemp(prefix="snapsync-sums-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/checkpoint"
    files = f"{landing}/*/*.parquet"
    _land(spark, landing, "00001", first, schema)
    so.start_running_sums(spark, files, sink, ckpt, files_per_trigger=1).awaitTermination()
    _land(spark, landing, "00002", second, schema)
    so.start_running_sums(spark, files, sink, ckpt, files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in so.current_sums(spark, sink).collect())
    assert got == [("P1", 1, 7.0), ("P2", 1, None)]
    snapshots = f"{work}/snapshots"
    so.compact_sums(spark, sink, snapshots)
    _land(spark, landing, "00003", [("P2", 1, "S", 4.0, "A", ts), ("P4", 2, "S", 1.0, "A", ts)], schema)
    so.start_running_sums(spark, files, sink, ckpt, files_per_trigger=1).awaitTermination()
    compacted = sorted(tuple(r) for r in so.current_sums(spark, sink, snapshots).collect())
    assert compacted == sorted(tuple(r) for r in so.current_sums(spark, sink).collect())
    assert compacted == [("P1", 1, 7.0), ("P2", 1, 4.0), ("P4", 2, 1.0)]


def test_reconcile_from_separate_landing_folders(spark):
    schema = SCHEMAS["transit_feed"]
    work = tempfile.mkdtemp(prefix="snapsync-stream2-")
    rows = SLICE_1 + SLICE_2 + SLICE_3
    for system in ("LEGACY", "GOLD"):
        own = [r for r in rows if r[1] == system]
        _land(spark, f"{work}/{system}", "00001", own, schema)
        _land(spark, f"{work}/{system}", "z0", [m for m in _closing_markers()[0] if m[1] == system], schema)
        _land(spark, f"{work}/{system}", "z1", [m for m in _closing_markers()[1] if m[1] == system], schema)
    query = st.start_reconcile(
        spark, f"{work}/LEGACY/*/*.parquet", f"{work}/sink", f"{work}/checkpoint",
        files_per_trigger=1, new_landing=f"{work}/GOLD/*/*.parquet",
    )
    query.awaitTermination()
    out = spark.read.parquet(f"{work}/sink").filter(~F.col("document_id").startswith("end"))
    assert sorted((r["action"], r["document_id"]) for r in out.collect()) == [
        ("DEL", "d3"), ("DEL", "d5"), ("INS", "d4"), ("INS", "d5"), ("UPD", "d2"), ("UPD", "d6")
    ]
