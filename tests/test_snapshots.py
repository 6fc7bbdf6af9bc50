"""Part history and snapshot checks on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from snapsync.plans import history, preflight
from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import versions

JAN, FEB, MAR, APR = (dt.date(2026, month, 1) for month in (1, 2, 3, 4))


def _parts(spark, names, loaded=JAN):
    """Parts with a name, the other columns NULL."""
    schema = SCHEMAS["spare_part"]
    time = dt.datetime.combine(loaded, dt.time())
    rows = [{"part_no": part, "nomenclature": name, "last_update": time} for part, name in names.items()]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_history_keeps_every_version_with_its_days(spark, tmp_path):
    root = f"{tmp_path}/history"
    snapshots = {
        JAN: {"same": "x", "changed": "a", "gone": "g", "cleared": "c"},
        FEB: {"same": "x", "changed": "b", "new": None, "cleared": None},
        MAR: {"same": "x", "changed": "a", "gone": "g", "cleared": None},
    }
    for day, names in snapshots.items():
        history.load_snapshot(_parts(spark, names, day), root, day)
    rows = history.part_history(spark, root).collect()
    assert {(r["part_no"], r["nomenclature"], r["valid_from"], r["valid_to"]) for r in rows} == {
        ("same", "x", JAN, None),
        ("changed", "a", JAN, FEB), ("changed", "b", FEB, MAR), ("changed", "a", MAR, None),
        ("gone", "g", JAN, FEB), ("gone", "g", MAR, None),
        ("new", None, FEB, MAR),
        ("cleared", "c", JAN, FEB), ("cleared", None, FEB, None),
    }
    assert len(rows) == 9
    # Values come from the snapshot that began the version, the load time included.
    assert {r["last_update"].date() for r in rows if r["part_no"] == "same"} == {JAN}
    for day, names in snapshots.items():
        for asked in (day, day + dt.timedelta(days=20)):
            assert {(r["part_no"], r["nomenclature"]) for r in history.parts_as_of(spark, root, asked).collect()} == set(names.items())
    assert history.parts_as_of(spark, root, dt.date(2025, 12, 31)).isEmpty()
    report = history.load_report(history.part_history(spark, root)).collect()
    assert {tuple(r) for r in report} == {(JAN, 4, 0), (FEB, 3, 3), (MAR, 2, 2)}


def test_history_takes_its_newest_snapshot_again_and_no_older_one(spark, tmp_path):
    root = f"{tmp_path}/history"
    history.load_snapshot(_parts(spark, {"p": "x"}), root, FEB)
    history.load_snapshot(_parts(spark, {"p": "x"}, MAR), root, FEB)
    assert versions(spark, root) == [1]
    for names, day in (({"p": "y"}, FEB), ({"p": "x"}, JAN)):
        with pytest.raises(ValueError, match="already holds changes"):
            history.load_snapshot(_parts(spark, names), root, day)
    # An empty snapshot ends every version, and the history goes on from there.
    history.load_snapshot(_parts(spark, {}), root, MAR)
    history.load_snapshot(_parts(spark, {"p": "x"}), root, APR)
    found = history.part_history(spark, root).select("valid_from", "valid_to").collect()
    assert {tuple(r) for r in found} == {(FEB, MAR), (APR, None)}


def test_refused_snapshots_are_not_synced(spark, tmp_path):
    columns = "part_no string, loc_sid int"
    known = spark.createDataFrame([(f"P{i}",) for i in range(10)], "part_no string")
    stored = spark.createDataFrame([(f"P{i}", 1) for i in range(10)], columns)
    cases = {
        # Two of ten stored keys may be missing; NULL sites and the unknown part are set aside.
        "sound": [(f"P{i}", 1) for i in range(8)] + [("P1", None), ("X", 1)],
        "short": [(f"P{i}", 1) for i in range(7)],
        "doubled": [(f"P{i}", 1) for i in range(10)] * 2,
        "null_twice": [(f"P{i}", 1) for i in range(10)] + [("P1", None)] * 2,
        "empty": [],
    }
    synced = {}
    sync = lambda name: lambda rows: synced.__setitem__(name, {tuple(r) for r in rows.collect()})
    snapshots = [
        preflight.Snapshot(name, spark.createDataFrame(rows, columns), stored, ("part_no", "loc_sid"), sync=sync(name))
        for name, rows in cases.items()
    ]
    snapshots.append(preflight.Snapshot("detail", snapshots[2].staged, stored, ("part_no", "loc_sid"), repeats_keys=True))
    snapshots.append(preflight.Snapshot("first", snapshots[0].staged, stored.limit(0), ("part_no", "loc_sid")))
    report = preflight.run_guarded(snapshots, known, f"{tmp_path}/run").collect()
    assert {r["snapshot"]: tuple(r[c] for c in (*preflight.COUNTS, "accepted")) for r in report} == {
        "sound": (10, 1, 0, 10, 2, 1, True),
        "short": (7, 0, 0, 10, 3, 0, False),
        "doubled": (20, 0, 10, 10, 0, 0, False),
        "null_twice": (12, 2, 1, 10, 0, 0, False),
        "empty": (0, 0, 0, 10, 10, 0, False),
        "detail": (20, 0, 10, 10, 0, 0, True),
        "first": (10, 1, 0, 0, 0, 1, True),
    }
    assert synced == {"sound": {(f"P{i}", 1) for i in range(8)}}
    aside = spark.read.parquet(f"{tmp_path}/run/set_aside/sound").collect()
    assert {tuple(r) for r in aside} == {("P1", None), ("X", 1)}
