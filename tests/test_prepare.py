"""Preparation steps and change policies on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapsync.operators import policies as pol
from snapsync.operators import prepare as p

OV = "part string, location string, override_type string, quantity int"


def test_nonzero_groups_drop_cancelling_groups_whole(spark):
    rows = [("A", "L", "TSL Fixed", 5), ("A", "L", "ROP Fixed", -5), ("A", "L", "TSL Min", 9),
            ("B", "L", "TSL Fixed", 3), ("B", "L", "TSL Min", None), ("C", "L", "TSL Fixed", None)]
    df = spark.createDataFrame(rows, OV)
    kept = p.nonzero_groups(df, ("part", "location"), "quantity", F.col("override_type").isin("TSL Fixed", "ROP Fixed"))
    assert sorted((r["part"], r["override_type"]) for r in kept.collect()) == [("B", "TSL Fixed"), ("B", "TSL Min")]


def test_lookup_required_and_optional(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (None, "w")], "loc_sid bigint, v string")
    sites = spark.createDataFrame([(1, "L1"), (2, None)], "loc_sid bigint, spo_location string")
    req = p.lookup(df, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="loc")
    assert [(r["v"], r["loc"]) for r in req.collect()] == [("x", "L1")]
    opt = p.lookup(df, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="loc", required=False)
    assert sorted((r["v"], r["loc"]) for r in opt.collect()) == [("w", None), ("x", "L1"), ("y", None), ("z", None)]


def test_parameter_must_exist_once_and_be_set(spark):
    params = spark.createDataFrame([("CAP", 40), ("EMPTY", None)], "name string, value int")
    assert p.parameter_value(params, "CAP") == 40
    for name in ("EMPTY", "ABSENT"):
        with pytest.raises(ValueError):
            p.parameter_value(params, name)


def test_filters(spark):
    df = spark.createDataFrame(
        [("R1", "A", 1.0), ("II2", "D", 0.0), ("X3", None, None), (None, "d", -1.0)], "code string, action_code string, q double"
    )
    assert [r["code"] for r in p.live(df).collect()] == ["R1", None]
    assert sorted(r["code"] for r in p.with_prefix(df, "code", ("R", "II")).collect()) == ["II2", "R1"]
    assert [r["code"] for r in p.positive(df, "q").collect()] == ["R1"]
    assert sorted(map(str, (r["code"] for r in p.exclude(df, "code", ["R1"]).collect()))) == ["II2", "None", "X3"]


def test_clamp_caps_every_action_and_keeps_null(spark):
    changes = spark.createDataFrame([("INS", 50), ("DEL", 60), ("UPD", None), ("UPD", 10)], "action string, quantity int")
    out = pol.clamp(changes, "quantity", F.lit(40))
    assert [(r["action"], r["quantity"], r["capped"]) for r in out.collect()] == [
        ("INS", 40, True), ("DEL", 40, True), ("UPD", None, False), ("UPD", 10, False)
    ]


def test_end_date_deletes_and_routing(spark):
    changes = spark.createDataFrame(
        [("INS", "a", None), ("DEL", "b", None)], "action string, k string, end_date date"
    )
    ended = pol.end_date_deletes(changes, "end_date", dt.date(2026, 7, 1))
    got = {r["k"]: (r["action"], r["counted_as"], r["end_date"]) for r in ended.collect()}
    assert got == {"a": ("INS", "INS", None), "b": ("UPD", "DEL", dt.date(2026, 7, 1))}
    separate = {r["k"]: r["sink"] for r in pol.route_deletes(changes, "separate").collect()}
    assert separate == {"a": "feed", "b": "deletes"}
    assert [r["k"] for r in pol.route_deletes(changes, "off").collect()] == ["a"]


def test_next_batch_and_manifest(spark):
    log = spark.createDataFrame([("X", 7, 70), ("Y", 9, 71)], "interface string, batch bigint, interface_sequence bigint")
    row = pol.next_batch(log).first()
    assert (row["batch"], row["interface_sequence"]) == (10, 72)
    assert pol.next_batch(log, batch=3).first()["batch"] == 3
    empty = spark.createDataFrame([], "interface string, batch bigint, interface_sequence bigint")
    assert tuple(pol.next_batch(empty).first()) == (1, 1)
    m = pol.manifest_row(pol.next_batch(log), "X").first()
    assert tuple(m) == ("X", 10, "Overlay", "INS", 72)


def test_union_sources_tagged(spark):
    a = spark.createDataFrame([("P1",), ("P1",), ("P2",)], "code string")
    b = spark.createDataFrame([("P1",)], "code string")
    assert sorted(r["code"] for r in p.union_sources(a, b).collect()) == ["P1", "P2"]
    tagged = sorted(tuple(r) for r in p.union_sources(a, b, tag="src", tags=["HR", "UIMS"]).collect())
    assert tagged == [("P1", "HR"), ("P1", "UIMS"), ("P2", "HR")]


def test_positive_balances_turn_zero_into_delete(spark):
    from snapsync.operators import diff as d
    from snapsync.spec import DiffSpec

    schema = "k string, q double"
    old = spark.createDataFrame([("a", 5.0), ("b", 0.0), ("c", 3.0), ("e", None)], schema)
    new = spark.createDataFrame([("a", 0.0), ("b", 4.0), ("c", 3.0), ("e", -1.0)], schema)
    changes = d.diff(p.positive(old, "q"), p.positive(new, "q"), DiffSpec(keys=("k",)))
    assert sorted((r["action"], r["k"], r["q"]) for r in changes.collect()) == [("DEL", "a", 5.0), ("INS", "b", 4.0)]


def test_code_checks_treat_null_as_false_and_count_characters(spark):
    from snapsync.functions.scalars import has_length, starts_with_digit, upper_equals

    rows = [("1abc", "ÉTÉ", "t"), ("X12", "AB", None), (None, None, "T")]
    df = spark.createDataFrame(rows, "emp string, code string, status string")
    got = [
        tuple(r)
        for r in df.select(
            starts_with_digit(F.col("emp")), has_length(F.col("code"), 3), upper_equals(F.col("status"), "T")
        ).collect()
    ]
    assert got == [(True, True, True), (False, False, False), (False, False, True)]
