"""Snapshot diff: golden cases, edge cases and laws, on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapsync.functions.scalars import round4
from snapsync.operators import apply as apply_ops
from snapsync.operators import diff as d
from snapsync.spec import DiffSpec, key_only

KB = "key string, body string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_outcome_of_a_key(spark):
    old = spark.createDataFrame([("bolt", "steel"), ("seal", "rubber"), ("pump", "brass"), ("gear", "steel")], KB)
    new = spark.createDataFrame([("seal", "rubber"), ("gear", "bronze"), ("pump", "Brass"), ("hose", None)], KB)
    got = rows(d.diff(old, new, DiffSpec(keys=("key",))))
    assert got == [("DEL", "bolt", "steel"), ("INS", "hose", None), ("UPD", "gear", "bronze"), ("UPD", "pump", "Brass")]


NULLABLE = "part string, site int, qty int"
# A NULL in each part of the key, and in all of it.
OLD_ROWS = [("a", 1, 1), ("a", None, 2), (None, 1, 3), (None, None, 4), ("b", None, 5)]
NEW_ROWS = [("a", 1, 1), ("a", None, 9), (None, 1, 3), (None, None, None), (None, 2, 6)]
NULL_SAFE = DiffSpec(keys=("part", "site"), null_keys=True)


def test_null_keys_match_each_other_on_request(spark):
    old, new = spark.createDataFrame(OLD_ROWS, NULLABLE), spark.createDataFrame(NEW_ROWS, NULLABLE)
    want = {("UPD", "a", None, 9), ("UPD", None, None, None), ("INS", None, 2, 6), ("DEL", "b", None, 5)}
    changes = d.diff(old, new, NULL_SAFE)
    assert {tuple(r) for r in changes.collect()} == want
    after = apply_ops.apply_changes(old, changes, ("part", "site"), null_keys=True)
    assert {tuple(r) for r in after.collect()} == set(NEW_ROWS)
    assert d.diff(after, new, NULL_SAFE).isEmpty()
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan, plan


def test_two_snapshots_in_one_table_pair_without_a_join(spark):
    # The last row is an exact repeat, and the one before belongs to neither side.
    both = [(False, *r) for r in OLD_ROWS] + [(True, *r) for r in NEW_ROWS] + [(None, "z", 1, 1), (True, "a", 1, 1)]
    table = spark.createDataFrame(both, f"is_new boolean, {NULLABLE}")
    columns = ["part", "site", "qty"]
    changes = d.changes_in(d.side_by_side(table, F.col("is_new"), NULL_SAFE, columns), columns, NULL_SAFE)
    old, new = spark.createDataFrame(OLD_ROWS, NULLABLE), spark.createDataFrame(NEW_ROWS, NULLABLE)
    assert sorted(map(str, changes.collect())) == sorted(map(str, d.diff(old, new, NULL_SAFE).collect()))
    assert "Join" not in changes._jdf.queryExecution().executedPlan().toString()


def test_empty_sides(spark):
    some = spark.createDataFrame([("1", "a"), ("2", "b")], KB)
    empty = spark.createDataFrame([], KB)
    spec = DiffSpec(keys=("key",))
    assert {r["action"] for r in d.diff(empty, some, spec).collect()} == {"INS"}
    assert {r["action"] for r in d.diff(some, empty, spec).collect()} == {"DEL"}
    assert d.diff(empty, empty, spec).count() == 0


def test_composite_keys_are_not_concatenated(spark):
    schema = "a string, b string, v int"
    old = spark.createDataFrame([("ab", "c", 1)], schema)
    new = spark.createDataFrame([("a", "bc", 1)], schema)
    got = rows(d.diff(old, new, DiffSpec(keys=("a", "b"))))
    assert got == [("DEL", "ab", "c", 1), ("INS", "a", "bc", 1)]


def test_all_null_body_is_still_present(spark):
    schema = "k string, x int, y string"
    old = spark.createDataFrame([("k1", 1, "a"), ("k2", None, None)], schema)
    new = spark.createDataFrame([("k1", None, None), ("k2", None, None)], schema)
    got = rows(d.diff(old, new, DiffSpec(keys=("k",))))
    assert got == [("UPD", "k1", None, None)]


def test_null_against_zero(spark):
    schema = "k string, q int"
    old = spark.createDataFrame([("k", None)], schema)
    new = spark.createDataFrame([("k", 0)], schema)
    assert d.diff(old, new, DiffSpec(keys=("k",))).count() == 1
    coerced = DiffSpec(keys=("k",), normalize={"q": lambda c: F.coalesce(c, F.lit(0))})
    assert d.diff(old, new, coerced).count() == 0


def test_decimal_scale_and_nan(spark):
    schema = "k string, n decimal(10,2), x double"
    old = spark.createDataFrame([("k", decimal.Decimal("1.0"), math.nan)], schema)
    new = spark.createDataFrame([("k", decimal.Decimal("1.00"), math.nan)], schema)
    assert d.diff(old, new, DiffSpec(keys=("k",))).count() == 0


def test_rounding_to_four_places(spark):
    schema = "k string, c double"
    old = spark.createDataFrame([("a", 0.12341), ("b", 0.12341)], schema)
    new = spark.createDataFrame([("a", 0.12344), ("b", 0.12345)], schema)
    spec = DiffSpec(keys=("k",), normalize={"c": round4})
    got = [(r["action"], r["k"], r["c"]) for r in d.diff(old, new, spec).collect()]
    assert got == [("UPD", "b", decimal.Decimal("0.1235"))]


def test_prime_only_columns(spark):
    schema = "p string, prime_ind string, base string, extra string"
    old = spark.createDataFrame([("p1", "Y", "b", "x"), ("p2", "N", "b", "x"), ("p3", "y", "b", "x")], schema)
    new = spark.createDataFrame([("p1", "Y", "b", "z"), ("p2", "N", "b", "z"), ("p3", "y", "b", "z")], schema)
    spec = DiffSpec(
        keys=("p",), compare=("prime_ind", "base"),
        compare_when=((lambda new: new("prime_ind") == "Y", ("extra",)),),
    )
    assert [r["p"] for r in d.diff(old, new, spec).collect()] == ["p1"]


def test_force_update(spark):
    schema = "p string, v int, force_flag string, last_update timestamp"
    t = dt.datetime(2026, 5, 1)
    old = spark.createDataFrame([("p1", 1, "N", t), ("p2", 1, "N", t)], schema)
    new = spark.createDataFrame([("p1", 1, "y", t), ("p2", 1, "Y", dt.datetime(2026, 4, 1))], schema)

    def spec(last_run):
        def force(o, n):
            return (F.upper(n("force_flag")) == "Y") & (n("last_update") >= F.lit(last_run))

        return DiffSpec(keys=("p",), compare=("v",), force_update=force if last_run else None)

    assert [r["p"] for r in d.diff(old, new, spec(t)).collect()] == ["p1"]
    assert d.diff(old, new, spec(None)).count() == 0


def test_custom_comparator(spark):
    schema = "k string, name string"
    old = spark.createDataFrame([("a", "Smith"), ("b", "Jones")], schema)
    new = spark.createDataFrame([("a", "SMITH"), ("b", "Brown")], schema)
    spec = DiffSpec(keys=("k",), comparators={"name": lambda o, n: F.upper(o) == F.upper(n)})
    assert [r["k"] for r in d.diff(old, new, spec).collect()] == ["b"]


def test_key_only_sync_never_updates(spark):
    old = spark.createDataFrame([("1", "a"), ("2", "b")], KB)
    new = spark.createDataFrame([("1", "z"), ("3", "c")], KB)
    got = rows(d.diff(old, new, key_only(("key",))))
    assert got == [("DEL", "2", "b"), ("INS", "3", "c")]


def test_column_changes(spark):
    schema = "k string, a int, b string"
    old = spark.createDataFrame([("x", 1, "p"), ("y", 2, None)], schema)
    new = spark.createDataFrame([("x", 1, "q"), ("y", 3, "r")], schema)
    got = sorted(tuple(r) for r in d.column_changes(old, new, DiffSpec(keys=("k",))).collect())
    assert got == [("x", "b", "p", "q"), ("y", "a", "2", "3"), ("y", "b", None, "r")]


def test_summary_counts(spark):
    old = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], KB)
    new = spark.createDataFrame([("1", "a"), ("2", "x"), ("4", "d")], KB)
    s = d.summary(old, new, DiffSpec(keys=("key",))).first().asDict()
    assert s == {"old_rows": 3, "new_rows": 3, "inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}


def test_dedupe_last_wins(spark):
    schema = "k string, ts int, v string"
    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), ("b", None, "only")], schema)
    got = sorted(tuple(r) for r in d.dedupe_last_wins(df, ("k",), ("ts",)).collect())
    assert got == [("a", 3, "new"), ("b", None, "only")]


def test_repeated_key_is_rejected(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "b")], KB)
    with pytest.raises(ValueError):
        d.assert_unique_keys(df, ["key"])


def test_flawed_keys_are_named_by_snapshot(spark):
    good = spark.createDataFrame([("1", "a"), ("2", "b")], KB)
    twice = spark.createDataFrame([("1", "a"), ("1", "b")], KB)
    null = spark.createDataFrame([(None, "a")], KB)
    d.assert_unique_keys_in({"old": good, "new": good}, ["key"])
    with pytest.raises(ValueError, match="^new has .*{'key': '1', 'n': 2}"):
        d.assert_unique_keys_in({"old": good, "new": twice}, ["key"])
    with pytest.raises(ValueError, match="^old has .*{'key': None, 'n': 1}"):
        d.assert_unique_keys_in({"old": null, "new": twice}, ["key"])


def test_soft_delete_revives_returning_key(spark):
    schema = "k string, v int, action_code string"
    master = spark.createDataFrame([("a", 1, "A"), ("b", 2, "D"), ("c", 3, "A")], schema)
    changes = spark.createDataFrame(
        [("INS", "b", 5), ("DEL", "c", 3)], "action string, k string, v int"
    )
    applied = apply_ops.apply_changes(master, changes, ["k"], soft_delete="action_code")
    assert sorted(tuple(r) for r in applied.collect()) == [("a", 1, "A"), ("b", 5, "A"), ("c", 3, "D")]


def test_apply_keeps_rows_without_a_key_and_the_masters_types(spark):
    schema = "k bigint, v int, note string, action_code string"
    master = spark.createDataFrame([(None, 1, "no key", "A"), (None, None, None, None), (1, 1, "x", "A"), (2, 2, "y", "D"), (3, 3, "z", "A")], schema)
    changes = spark.createDataFrame([("UPD", 1.0, 7.0), ("INS", 2.0, 8.0), ("DEL", 3.0, 3.0), ("DEL", 9.0, 9.0)], "action string, k double, v double")
    soft = apply_ops.apply_changes(master, changes, ["k"], soft_delete="action_code")
    assert soft.schema.simpleString() == master.schema.simpleString()
    kept = {(None, 1, "no key", "A"), (None, None, None, None)}
    assert {tuple(r) for r in soft.collect()} == kept | {(1, 7, "x", "C"), (2, 8, "y", "A"), (3, 3, "z", "D")}
    hard = apply_ops.apply_changes(master.drop("action_code"), changes, ["k"])
    assert {tuple(r) for r in hard.collect()} == {r[:3] for r in kept} | {(1, 7, "x"), (2, 8, "y")}


# Laws over random small snapshots: key 0-7, two nullable body columns.
_row = st.tuples(st.integers(0, 7), st.one_of(st.none(), st.integers(0, 2)), st.one_of(st.none(), st.sampled_from(["a", "b"])))
_snapshot = st.lists(_row, max_size=8, unique_by=lambda r: r[0])
SCHEMA = "k int, x int, y string"


def _brute(old, new):
    o, n = {r[0]: r for r in old}, {r[0]: r for r in new}
    out = [("DEL", *o[k]) for k in o if k not in n]
    out += [("INS", *n[k]) for k in n if k not in o]
    out += [("UPD", *n[k]) for k in n if k in o and n[k] != o[k]]
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=_snapshot, new=_snapshot)
def test_diff_laws(spark, old, new):
    spec = DiffSpec(keys=("k",))
    o, n = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    changes = [tuple(r) for r in d.diff(o, n, spec).collect()]
    assert sorted(changes, key=repr) == _brute(old, new)
    swapped = {(r[0], r[1:]) for r in (tuple(x) for x in d.diff(n, o, spec).collect()) if r[0] != "UPD"}
    flip = {"INS": "DEL", "DEL": "INS"}
    assert {(flip[r[0]], r[1:]) for r in changes if r[0] != "UPD"} == swapped
    assert d.diff(n, n, spec).count() == 0
    applied = apply_ops.apply_changes(o, d.diff(o, n, spec), ["k"])
    assert sorted(tuple(r) for r in applied.collect()) == sorted(new)
    parts = d.inserts(o, n, spec).count() + d.deletes(o, n, spec).count() + d.updates(o, n, spec).count()
    assert parts == len(changes)
    shuffled = d.diff(o.repartition(3).orderBy(F.desc("k")), n.repartition(2), spec)
    assert sorted((tuple(r) for r in shuffled.collect()), key=repr) == _brute(old, new)


def test_dedupe_tie_breaks(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    schema = "part_no string, loc_sid bigint, inv_type string, inv_qty double, action_code string, load_ts timestamp"
    rows = [
        ("P", 1, "S", 9.0, "A", t1),
        ("P", 1, "S", None, "C", t2),
        ("P", 1, "S", 2.0, None, t2),
        ("P", 1, "S", 2.0, "A", t2),
        ("Q", None, "S", 1.0, "A", t1),
        ("Q", None, "S", 1.0, None, t1),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted(
        (tuple(r) for r in d.dedupe_last_wins(df, ("part_no", "loc_sid", "inv_type"), ("load_ts", "inv_qty", "action_code")).collect()),
        key=repr,
    )
    assert got == [("P", 1, "S", 2.0, "A", t2), ("Q", None, "S", 1.0, "A", t1)]
