"""Feeds and syncs that share masters and batch numbers: nights in a row, failures, and runs at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from helpers import assert_matches_sql, sf_dir
from snapsync.plans import requests
from snapsync.sources.batches import reserve_batch
from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import versions

DATA = sf_dir("sf0.001")


def _rows(df) -> dict:
    return {r["job"]: (r["inserted"], r["updated"], r["deleted"], r["batch"]) for r in df.collect()}


def test_runs_at_once_never_share_a_batch(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        got = list(pool.map(lambda _: reserve_batch(spark, f"{tmp_path}/log", 5), range(24)))
    assert sorted(got) == list(range(5, 29))


DOC = {f.name: None for f in SCHEMAS["planning_doc"].fields}


def _docs(spark, rows):
    docs = [tuple((DOC | {"doc_type": "REQUEST", **r}).values()) for r in rows]
    return spark.createDataFrame(docs, SCHEMAS["planning_doc"])


def test_requests_and_their_lines_go_out_as_two_batches(spark, tmp_path):
    rows = [
        {"system": "SPO", "name": "R1", "line": 0, "request_type": "Repair"}, {"system": "AMD", "name": "R1", "line": 0, "request_type": "Purchase"},
        {"system": "SPO", "name": "R2", "line": 0, "request_type": "Repair"}, {"system": "SPO", "name": "R2", "line": 1, "part": "P"},
        {"system": "AMD", "name": "R1", "line": 1, "part": 'P "x"'}, {"system": "AMD", "name": "R1", "line": 2, "doc_type": "BOM"},
    ]
    log = spark.createDataFrame([], SCHEMAS["batch_log"])
    feed = requests.run_request_feed(spark, _docs(spark, rows), log, f"{tmp_path}/run")
    got = {(r["record"], r["sink"], r["action"], r["confirmed_request"], r["line"], r["request_type"], r["part"], r["batch"]) for r in feed.rows.collect()}
    assert got == {
        ("REQUEST", "feed", "UPD", "R1", None, "Purchase", None, 1), ("REQUEST", "deletes", "DEL", "R2", None, "Repair", None, None),
        ("LINE", "feed", "INS", "R1", 1, None, 'P "x"', 2), ("LINE", "feed", "DEL", "R2", 1, None, "P", 2),
    }
    lines = [r[0] for r in spark.read.text(feed.exports[requests.REQUEST_INTERFACE].file_path).collect()]
    assert lines == ['"R1", "Purchase", "UPD", 1']
    assert [r[0] for r in spark.read.text(f"{tmp_path}/run/requests_to_delete").collect()] == ["R2"]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stored_requests_match_the_sql(spark, size):
    got = requests.confirmed_request_feed_job(spark, sf_dir(size))
    assert assert_matches_sql(got, sf_dir(size), requests.CONFIRMED_REQUEST_FEED_SQL) > 0
