"""Supply jobs against reference SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, sf_dir
from snapsync.plans import factors, supply


@pytest.mark.parametrize(
    "query, sql",
    [
        (supply.inventory_position, supply.INVENTORY_POSITION_SQL),
        (supply.backorder_sync_job, supply.BACKORDER_SYNC_SQL),
        (supply.user_part_sync, supply.USER_PART_SYNC_SQL),
        (supply.supply_sync_job, supply.SUPPLY_SYNC_SQL),
        (factors.part_factors_sync_job, factors.PART_FACTORS_SYNC_SQL),
    ],
)
def test_stored_tables_give_the_rows_of_the_sql(spark, query, sql):
    assert assert_matches_sql(query(spark, sf_dir("sf0.01")), sf_dir("sf0.01"), sql) > 0


def test_backorders_are_summed_by_prime_part_and_location(spark, tmp_path):
    docs = [
        # P2's prime part is P1, so these meet in one total.
        ("STORED", "amd_reqs", "P1", 1, 5, "A"), ("STAGED", "amd_reqs", "P1", 1, 2, None), ("STAGED", "amd_reqs", "P2", 1, 3, None),
        # Only stored, only staged, and a deleted row that does not count.
        ("STORED", "amd_reqs", "P3", 1, 7, "C"), ("STAGED", "amd_reqs", "P1", 2, None, None), ("STORED", "amd_reqs", "P1", 2, 9, "D"),
        # An unknown site, an unmapped one, an unknown part and another kind of document.
        ("STAGED", "amd_reqs", "P1", 8, 1, None), ("STAGED", "amd_reqs", "P1", 3, 1, None),
        ("STORED", "amd_reqs", "P9", 1, 1, "A"), ("STAGED", "on_order", "P1", 1, 4, None),
    ]
    docs = spark.createDataFrame(docs, "side string, source string, part_no string, loc_sid long, quantity int, action_code string")
    parts = spark.createDataFrame([("P1", "P1"), ("P2", "P1"), ("P3", "P3")], "part_no string, prime_part_no string")
    sites = spark.createDataFrame([(1, "L1"), (2, "L2"), (3, None)], "loc_sid long, spo_location string")
    changes = supply.run_backorder_sync(spark, docs, parts, sites, f"{tmp_path}/run")
    assert {tuple(r) for r in changes.collect()} == {("DEL", "P3", "L1", 7), ("INS", "P1", "L2", None)}
    totals = spark.read.parquet(f"{tmp_path}/run/backorders/v000001")
    assert {tuple(r) for r in totals.collect()} == {("P1", "L1", 5, "A"), ("P3", "L1", 7, "D"), ("P1", "L2", None, "A")}
    report = spark.read.parquet(f"{tmp_path}/run/report")
    assert {tuple(r) for r in report.collect()} == {("STAGED", 2), ("STORED", 1)}


DOC = "side string, source string, document_no string, loc_sid long, part_no string, order_date date, quantity int, repair_date date, due_date date, action_code string"


def test_supply_documents_sync_with_missing_order_dates_and_settle(spark, tmp_path):
    day = dt.date(2026, 5, 1)
    docs = [
        # A NULL order date equals another one; a NULL quantity reads as 0.
        ("STORED", "on_order", "O1", 1, "P", None, 5, None, None, "A"), ("STAGED", "on_order", "O1", 1, "P", None, 7, None, None, None),
        ("STORED", "on_order", "O2", 1, "P", None, None, None, None, "A"), ("STAGED", "on_order", "O2", 1, "P", None, 0, None, None, None),
        # Another date is another order, another part another requisition.
        ("STORED", "on_order", "O3", 1, "P", day, 1, None, None, "C"), ("STAGED", "on_order", "O3", 1, "P", None, 1, None, None, None),
        ("STORED", "amd_reqs", "Q1", 1, "P", None, 1, None, None, "A"), ("STAGED", "amd_reqs", "Q1", 1, "R", None, 1, None, None, None),
        # A deleted document returns.
        ("STORED", "in_repair", "W1", 2, "P", None, 3, day, None, "D"), ("STAGED", "in_repair", "W1", 2, "P", None, 3, day, None, None),
    ]
    docs = spark.createDataFrame(docs, DOC)
    changes = supply.run_supply_sync(docs, f"{tmp_path}/1")
    assert {(r["action"], r["document_no"], r["part_no"], r["order_date"], r["quantity"]) for r in changes.collect()} == {
        ("UPD", "O1", "P", None, 7), ("DEL", "O3", "P", day, 1), ("INS", "O3", "P", None, 1),
        ("DEL", "Q1", "P", None, 1), ("INS", "Q1", "R", None, 1), ("INS", "W1", "P", None, 3),
    }
    masters = spark.read.parquet(f"{tmp_path}/1/supply/v000001")
    codes = {(r["document_no"], r["part_no"], r["order_date"]): (r["quantity"], r["action_code"]) for r in masters.collect()}
    assert codes == {
        ("O1", "P", None): (7, "C"), ("O2", "P", None): (None, "A"), ("O3", "P", day): (1, "D"), ("O3", "P", None): (1, "A"),
        ("Q1", "P", None): (1, "D"), ("Q1", "R", None): (1, "A"), ("W1", "P", None): (3, "A"),
    }
    after = masters.withColumn("side", F.lit("STORED")).unionByName(docs.where("side = 'STAGED'"))
    assert supply.run_supply_sync(after, f"{tmp_path}/2").isEmpty()
    report = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/1/report").collect()}
    assert report == {("amd_reqs", 1, 0, 1), ("on_order", 1, 1, 1), ("in_repair", 1, 0, 0)}


def test_flagged_parts_send_equal_factors_again(spark, tmp_path):
    rows = [
        (side, part, 1, rate, 0.5, 0.5, code)
        for part, stored, staged in (("same", 0.1, 0.1), ("flagged", 0.1, 0.1), ("changed", 0.1, 0.2), ("gone", 0.1, None), ("unknown", 0.1, 0.9))
        for side, rate, code in (("STORED", stored, "A"), ("STAGED", staged, "A" if staged else "D"))
    ]
    rows = spark.createDataFrame(rows, "side string, part_no string, loc_sid long, cmdmd_rate double, pass_up_rate double, rts double, action_code string")
    now = dt.datetime(2026, 6, 2)
    parts = [("same", 1.0, "N", now, "A"), ("flagged", 2.0, "y", now, "A"), ("changed", 3.0, "Y", now, "C"), ("gone", 4.0, "Y", now, "A"), ("unknown", 5.0, "Y", now, "D")]
    parts = spark.createDataFrame(parts, "part_no string, criticality double, force_flag string, last_update timestamp, action_code string")
    found = lambda run, last: {(r["action"], r["part_no"], r["forced"]) for r in factors.run_factors_sync(rows, parts, f"{tmp_path}/{run}", last).collect()}
    usual = {("UPD", "changed", False), ("DEL", "gone", False)}
    assert found(1, factors.LAST_RUN) == usual | {("UPD", "flagged", True)}
    assert found(2, None) == usual
