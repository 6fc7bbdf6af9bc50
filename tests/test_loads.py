"""The delimited on-hand load checked against Python's csv module on the stored lines."""

from __future__ import annotations

import csv
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from snapsync.sources import csv_lines

FIELDS = 5


def _fields(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader([line]))


def _expected(data_dir: str):
    table = pq.read_table(f"{data_dir}/load_lines.parquet").to_pylist()
    by_file = defaultdict(list)
    for r in table:
        if r["line_no"] > 1:
            by_file[r["file_name"]].append((r["line_no"], _fields(r["line"])))
    rejects, rows = set(), set()
    for name, lines in by_file.items():
        bad = {(name, no, len(f)) for no, f in lines if len(f) != FIELDS}
        rejects |= bad
        if not bad:
            rows |= {(name, no, *[v if v != "" else None for v in f]) for no, f in lines}
    return rejects, rows


def _lines(spark, *lines: str):
    """One made-up file with a header and the given lines."""
    rows = [("f", n, line) for n, line in enumerate(("a,b", *lines), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_open_quotes_damage_a_file(spark):
    rejected = csv_lines.rejects(_lines(spark, '1,2', '"1,2', '1,"2', '"1,""",2'), 2)
    assert sorted(tuple(r) for r in rejected.collect()) == [("f", 3, 1), ("f", 4, 2)]


def test_a_line_may_have_very_many_quotes(spark):
    lines = _lines(spark, '"' + '""' * 20_000 + '",2')
    assert csv_lines.rejects(lines, 2).count() == 0
    row = csv_lines.parse(csv_lines.good_lines(lines, 2), ["a", "b"]).first()
    assert row["a"] == '"' * 20_000 and row["b"] == "2"


def test_a_quoted_empty_number_is_null(spark):
    parsed = csv_lines.parse(_lines(spark, '"",""').where("line_no = 2"), ["a", "b"], {"b": T.LongType()})
    assert tuple(parsed.first())[2:] == ("", None)
