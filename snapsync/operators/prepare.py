"""Preparing snapshots: filters, projections, lookups, joins, summaries and unions.

Every function maps DataFrames to a DataFrame with built-in expressions, so
filters and column lists reach the Parquet scan and the planner picks the join
and aggregation strategy. Whether a lookup's dimension is broadcast is left to
the planner, which knows its size from statistics and at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def live(df: DataFrame, col: str = "action_code", dead: str = "D") -> DataFrame:
    """Drop tombstones: keep rows whose code is present and not ``dead`` (exact)."""
    return df.filter(F.col(col) != F.lit(dead))


def current(df: DataFrame, col: str = "end_date") -> DataFrame:
    """Keep rows still valid: ``col`` IS NULL."""
    return df.filter(F.col(col).isNull())


def with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    return df.dropna(how="any", subset=list(keys))


def exclude(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values`` (exact); NULL is kept."""
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def prefix_match(col: Column, prefixes: Sequence[str]) -> Column:
    """TRUE where ``col`` starts with one of ``prefixes`` (case-sensitive)."""
    return F.coalesce(reduce(lambda a, b: a | b, [col.startswith(p) for p in prefixes]), F.lit(False))


def with_prefix(df: DataFrame, col: str, prefixes: Sequence[str]) -> DataFrame:
    """Keep rows whose ``col`` starts with one of ``prefixes``; NULL is dropped."""
    return df.filter(prefix_match(F.col(col), prefixes))


def positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col``, with NULL read as 0, is greater than 0."""
    return df.filter(F.coalesce(F.col(col), F.lit(0)) > 0)


def align(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select and rename so a snapshot matches another schema.

    ``mapping`` is target name to source column, in target order, or a list of
    names kept as they are.
    """
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])
    return df.select(*list(mapping))


def lookup(
    df: DataFrame,
    mapping: DataFrame,
    on: str,
    key: str,
    value: str,
    as_: str,
    required: bool = True,
) -> DataFrame:
    """Attach ``mapping.value`` as ``as_`` where ``df.on = mapping.key``.

    With ``required`` a row whose key is NULL, unknown or maps to NULL is
    dropped; otherwise it is kept with NULL. The mapping key must be unique.
    """
    m = mapping.select(F.col(key).alias("__lk"), F.col(value).alias(as_))
    if required:
        m = m.filter(F.col(as_).isNotNull())
    how = "inner" if required else "left"
    return df.join(m, F.col(on) == F.col("__lk"), how).drop("__lk")


def semi(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Keep child rows with a matching parent row; each child row appears once."""
    p = parent.select(*[F.col(pc).alias(f"__p_{pc}") for pc in on.values()])
    cond = reduce(lambda a, b: a & b, [F.col(cc) == F.col(f"__p_{pc}") for cc, pc in on.items()])
    return child.join(p, cond, "left_semi")


def nonzero_groups(df: DataFrame, by: Sequence[str], qty: str, where: Column) -> DataFrame:
    """Keep every row of a group whose ``sum(qty)`` over rows matching ``where`` is non-NULL and not 0.

    The group sums are computed with a partial aggregation and joined back with
    a semi join, so a very large group is never gathered into one task.
    """
    by = list(by)
    sums = (
        df.groupBy(*by)
        .agg(F.sum(F.when(where, F.col(qty))).alias("__s"))
        .filter(F.col("__s").isNotNull() & (F.col("__s") != 0))
        .select(*[F.col(c).alias(f"__g_{c}") for c in by])
    )
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__g_{c}") for c in by])
    return df.join(sums, cond, "left_semi")


def parameter_value(params: DataFrame, name: str, name_col: str = "name", value_col: str = "value"):
    """The named parameter's value, read once on the driver.

    Raises if the name is missing, repeated or holds NULL, so a job never runs
    with a silently defaulted setting.
    """
    row = params.filter(F.col(name_col) == F.lit(name)).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col(value_col)).alias("v")
    ).first()
    if row["n"] != 1 or row["v"] is None:
        raise ValueError(f"parameter {name} is missing, repeated or NULL")
    return row["v"]


def with_parameter(df: DataFrame, params: DataFrame, name: str, as_: str | None = None, value_col: str = "value") -> DataFrame:
    """Attach a named scalar parameter to every row as a typed literal."""
    value = parameter_value(params, name, value_col=value_col)
    dtype = params.schema[value_col].dataType
    return df.withColumn(as_ or name.lower(), F.lit(value).cast(dtype))


def summarize(df: DataFrame, keys: Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """Group by ``keys`` and sum: ``sums`` maps output name to input column.

    Sums skip NULLs and are NULL when every input is NULL. Partial aggregation
    combines rows in each task before the shuffle.
    """
    return df.groupBy(*keys).agg(*[F.sum(F.col(src)).alias(dst) for dst, src in sums.items()])


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of a projection."""
    return df.select(*cols).distinct()


def union_sources(*dfs: DataFrame, tag: str | None = None, tags: Sequence[str] | None = None) -> DataFrame:
    """Distinct union by column name; with ``tag``, each input gets its tag in that column."""
    parts = list(dfs)
    if tag is not None:
        if tags is None or len(tags) != len(parts):
            raise ValueError("give one tag per input")
        parts = [d.withColumn(tag, F.lit(t)) for d, t in zip(parts, tags)]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def ordered(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Sort for output: ascending with NULLs last unless a Column says otherwise."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols])

