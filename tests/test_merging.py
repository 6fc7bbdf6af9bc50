"""Merging personnel sources, on made-up people and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_matches_sql, sf_dir
from snapsync.plans import merging

FEED = "source_system string, person_id string, stable_email string, last_name string, first_name string, designator_code string, employee_status string"
USER = "person_id string, stable_email string, last_name string, first_name string, action_code string, last_update timestamp"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_tables_give_the_rows_of_the_sql(spark, size):
    assert assert_matches_sql(merging.person_merge_job(spark, sf_dir(size)), sf_dir(size), merging.PERSON_MERGE_SQL) > 0


def _feed(spark, *rows):
    return spark.createDataFrame([(*r, "ABC", "A") for r in rows], FEED)


def test_columns_merge_apart_and_contradictions_keep_the_stored_value(spark, tmp_path):
    then = dt.datetime(2026, 1, 1)
    master = spark.createDataFrame(
        [(i, "e", "L", "F", code, then) for i, code in (("one", "A"), ("both", "A"), ("null", "C"), ("same", "A"), ("back", "D"), ("gone", "A"))], USER
    )
    feed = _feed(
        spark,
        # One source offers an address, the other repeats the stored one.
        ("HR", "one", "new", "L", "F"), ("UIMS", "one", "e", "L", "F"),
        # Two addresses contradict each other; the first name is offered by both alike.
        ("HR", "both", "a", "L", "G"), ("UIMS", "both", "b", "L", "G"),
        # A missing value is an offer like any other, and contradicts another one.
        ("HR", "null", None, None, "F"), ("UIMS", "null", "e", "M", "F"),
        ("HR", "same", "e", "L", "F"),
        ("HR", "back", "e", "L", None),
        ("HR", "fresh", "x", "Y", "Z"), ("UIMS", "fresh", "x", "Y", "Z"),
        ("HR", "torn", "x", "Y", "Z"), ("UIMS", "torn", "x", "Y", "W"),
        ("HR", "nobody", None, None, None),
    )
    people = merging.run_person_merge(feed, master, f"{tmp_path}/1")
    assert {tuple(r) for r in people.collect()} == {
        ("one", "UPD", "new", "L", "F", None),
        ("both", "UPD", "e", "L", "G", "stable_email"),
        ("null", "UPD", None, "L", "F", "last_name"),
        ("back", "INS", "e", "L", None, None),
        ("fresh", "INS", "x", "Y", "Z", None),
        ("torn", None, "x", "Y", None, "first_name"),
    }
    stored = lambda run, table: spark.read.parquet(f"{tmp_path}/{run}/{table}")
    conflicts = stored(1, "conflicts").select("person_id", "column_name", "source_system", "value", "stored").collect()
    assert {tuple(r) for r in conflicts} == {
        ("both", "stable_email", "HR", "a", "e"), ("both", "stable_email", "UIMS", "b", "e"),
        ("null", "last_name", "HR", None, "L"), ("null", "last_name", "UIMS", "M", "L"),
        ("torn", "first_name", "HR", "Z", None), ("torn", "first_name", "UIMS", "W", None),
    }
    merged = stored(1, "user_master/v000001")
    assert {r["person_id"]: (r["stable_email"], r["first_name"], r["action_code"]) for r in merged.collect()} == {
        "one": ("new", "F", "C"), "both": ("e", "G", "C"), "null": (None, "F", "C"), "same": ("e", "F", "A"),
        "back": ("e", None, "A"), "gone": ("e", "F", "A"), "fresh": ("x", "Z", "A"),
    }
    assert tuple(stored(1, "report").first()) == (2, 3, 3)

    # Nothing is offered twice. Then one source gives in, which settles that column.
    assert merging.run_person_merge(feed, merged, f"{tmp_path}/2", before=stored(1, "said")).isEmpty()
    settled = feed.where("person_id = 'both' and source_system = 'HR'").unionByName(_feed(spark, ("UIMS", "both", "a", "L", "G")))
    again = merging.run_person_merge(settled, merged, f"{tmp_path}/3", before=stored(2, "said"))
    assert [tuple(r) for r in again.collect()] == [("both", "UPD", "a", "L", "G", None)]
