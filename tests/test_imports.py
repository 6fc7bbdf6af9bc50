"""Importing change files, on made-up parts and against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_matches_sql, sf_dir
from snapsync.plans import imports
from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import read_current, versions

# Text that a change file must give back as it is.
TEXTS = [None, "", "null", " a ", 'say "x", y', "two\nlines\r\nand\ttab", "back\\slash", "é \U0001f527", "{}"]


def _log(spark, *batches, interface=imports.PART_INTERFACE):
    schema = SCHEMAS["batch_log"]
    return spark.createDataFrame([tuple({"interface": interface, "batch": b}.get(c) for c in schema.names) for b in batches], schema)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_tables_give_the_rows_of_the_sql(spark, size):
    assert assert_matches_sql(imports.part_feed_import_job(spark, sf_dir(size)), sf_dir(size), imports.PART_FEED_IMPORT_SQL) > 0
