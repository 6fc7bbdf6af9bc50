"""Delimited text lines: field counting, validation and parsing by position.

Lines arrive one per row (file name, line number, text), so every file is
split, checked and parsed in parallel with built-in string functions. A comma
separates fields only outside double quotes; a quoted field loses its quotes
and a doubled quote inside becomes one quote. Every field of every line is
examined, so a short or long line is never hidden by column pruning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def raw_fields(line: Column, separator: str = ",", quote: str = '"') -> Column:
    """The line's fields as written, quotes included; an empty line has one empty field.

    Between quotes, every second piece lies outside of them. Only there a separator
    ends a field, so one pass over the line is enough, however many quotes it has.
    """
    end = "\n"
    pieces = F.split(line, re.escape(quote), -1)
    outside = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(separator), F.lit(end))).otherwise(piece))
    return F.split(F.array_join(outside, quote), end, -1)


def is_closed(line: Column, quote: str = '"') -> Column:
    """Whether every quote in the line has its partner."""
    return F.size(F.split(line, re.escape(quote), -1)) % 2 == 1


def field_value(raw: Column) -> Column:
    """A field's value: unquoted, doubled quotes undone; an empty unquoted field is NULL."""
    quoted = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw == "", F.lit(None).cast("string"))
        .when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def with_field_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``field_count`` (int) per line."""
    return lines.withColumn("field_count", F.size(raw_fields(F.col(line_col))).cast("int"))


def rejects(lines: DataFrame, expected: int, header_lines: int = 1) -> DataFrame:
    """Data lines that damage their file: file_name, line_no, field_count.

    A line is damaged if its field count differs from ``expected`` or a quote stays open.
    """
    data = lines.filter(F.col("line_no") > header_lines)
    counted = with_field_counts(data)
    return counted.filter((F.col("field_count") != expected) | ~is_closed(F.col("line"))).select("file_name", "line_no", "field_count")


def good_lines(lines: DataFrame, expected: int, header_lines: int = 1) -> DataFrame:
    """Data lines of files without any rejected line."""
    bad_files = rejects(lines, expected, header_lines).select("file_name").distinct()
    data = lines.filter(F.col("line_no") > header_lines)
    return data.join(bad_files, "file_name", "left_anti")


def parse(lines: DataFrame, names: Sequence[str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    """file_name, line_no and one column per field, bound by position (strings unless typed)."""
    types = dict(types or {})
    fields = F.transform(raw_fields(F.col("line")), field_value)
    cols = []
    for i, name in enumerate(names):
        col = F.get(fields, i)
        if name in types:
            # A quoted empty number is as absent as an unquoted one.
            col = F.when(col != "", col).cast(types[name])
        cols.append(col.alias(name))
    return lines.select("file_name", "line_no", *cols)


def load_new_files(parsed: DataFrame, staging_path: str, loaded: DataFrame | None) -> None:
    """Append parsed rows of files not yet in the staging table.

    ``loaded`` is the staging table as stored (None before the first load), so
    a rerun never loads a file twice.
    """
    fresh = parsed
    if loaded is not None:
        fresh = parsed.join(loaded.select("file_name").distinct(), "file_name", "left_anti")
    fresh.write.mode("append").parquet(staging_path)
