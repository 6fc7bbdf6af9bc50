"""Snapshot differential: classify each key of two snapshots as inserted, updated or deleted.

Both sides are joined once on the key columns. Each side carries a non-null
presence marker, so after a full outer join a NULL marker means "absent on that
side" even when every body column of the present row is NULL. Keys match with
``=``, which lets the planner reuse an existing hash or bucket partitioning of
either input. Comparisons are null-safe and written with built-in column
expressions, so the whole compare runs inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from snapsync.spec import DEL, INS, UPD, DiffSpec, Getter

OLD_IN = "__old_in"
NEW_IN = "__new_in"


def old_col(name: str) -> Column:
    """The old side's column in a paired frame."""
    return F.col(f"`__o_{name}`")


def new_col(name: str) -> Column:
    """The new side's column in a paired frame."""
    return F.col(f"`__n_{name}`")


def _side(df: DataFrame, columns: Sequence[str], spec: DiffSpec, prefix: str, marker: str) -> DataFrame:
    exprs = []
    for c in columns:
        col = F.col(f"`{c}`")
        if c in spec.normalize:
            col = spec.normalize[c](col)
        exprs.append(col.alias(f"{prefix}{c}"))
    exprs.append(F.lit(True).alias(marker))
    return df.select(*exprs)


def _check_columns(old: DataFrame, new: DataFrame, spec: DiffSpec) -> list[str]:
    columns = list(new.columns)
    missing = [c for c in columns if c not in old.columns]
    if missing:
        raise ValueError(f"old snapshot lacks columns {missing}; align both sides first")
    absent_keys = [k for k in spec.keys if k not in columns]
    if absent_keys:
        raise ValueError(f"key columns {absent_keys} are not in the snapshots")
    return columns


def paired(old: DataFrame, new: DataFrame, spec: DiffSpec, how: str = "full_outer") -> DataFrame:
    """Join old and new on the keys; columns become ``__o_<c>`` and ``__n_<c>``.

    The new side's column order defines the snapshot schema. Presence markers
    ``__old_in`` and ``__new_in`` are TRUE where the side has the key.
    """
    columns = _check_columns(old, new, spec)
    o = _side(old, columns, spec, "__o_", OLD_IN)
    n = _side(new, columns, spec, "__n_", NEW_IN)
    return o.join(n, keys_match(spec.keys, old_col, new_col, spec.null_keys), how)


def keys_match(keys: Sequence[str], left: Getter, right: Getter, null_keys: bool = False) -> Column:
    """Join condition on the keys; Spark plans both forms as an equi-join."""
    equal = (lambda k: left(k).eqNullSafe(right(k))) if null_keys else (lambda k: left(k) == right(k))
    return reduce(lambda a, b: a & b, map(equal, keys))


def side_by_side(rows: DataFrame, is_new: Column, spec: DiffSpec, columns: Sequence[str]) -> DataFrame:
    """``paired`` for two snapshots held in one table: one scan and one aggregation instead of a join.

    ``is_new`` is true on rows of the new side and false on rows of the old one; other
    rows are left out. NULLs in a key equal each other. Exact repeats of a row count
    once. ``columns`` are the snapshot's. The keys are also kept under their own names,
    so that rows dealt by some of them need not move again.
    """
    body = [c for c in columns if c not in spec.keys]
    normal = lambda c: spec.normalize[c](F.col(f"`{c}`")).alias(c) if c in spec.normalize else F.col(f"`{c}`")
    rows = rows.select(is_new.alias("__new"), *map(normal, columns))
    row = F.struct(F.lit(True).alias("in"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(body)])
    image_of = lambda new: F.max(F.when(F.col("__new") == new, row))
    both = rows.where("__new is not null").groupBy(*[f"`{k}`" for k in spec.keys]).agg(image_of(False).alias("__o"), image_of(True).alias("__n"))
    out = [F.col(f"`{k}`") for k in spec.keys]
    for side, prefix, marker in (("__o", "__o_", OLD_IN), ("__n", "__n_", NEW_IN)):
        held = F.col(side).isNotNull()
        out += [F.when(held, F.col(f"`{k}`")).alias(f"{prefix}{k}") for k in spec.keys]
        out += [F.col(f"{side}.c{i}").alias(f"{prefix}{c}") for i, c in enumerate(body)] + [F.col(f"{side}.in").alias(marker)]
    return both.select(*out)


def _column_differs(spec: DiffSpec, c: str) -> Column:
    if c in spec.comparators:
        return ~F.coalesce(spec.comparators[c](old_col(c), new_col(c)), F.lit(False))
    return ~old_col(c).eqNullSafe(new_col(c))


def _any(terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def differs(spec: DiffSpec, columns: Sequence[str]) -> Column:
    """TRUE where a matched pair differs in a compared column (conditions applied)."""
    terms = [_column_differs(spec, c) for c in spec.compared_columns(columns)]
    for condition, group in spec.compare_when:
        group_diff = _any([_column_differs(spec, c) for c in group])
        terms.append(F.coalesce(condition(new_col), F.lit(False)) & group_diff)
    return _any(terms)


def forced(spec: DiffSpec) -> Column:
    """TRUE where the spec forces an update of a matched pair."""
    if spec.force_update is None:
        return F.lit(False)
    return F.coalesce(spec.force_update(old_col, new_col), F.lit(False))


def action_column(spec: DiffSpec, columns: Sequence[str], codes: tuple[str, str, str] = (INS, UPD, DEL)) -> Column:
    """INS, UPD or DEL per paired row; NULL for an unchanged key."""
    ins, upd, dele = codes
    return (
        F.when(F.col(NEW_IN).isNull(), F.lit(dele))
        .when(F.col(OLD_IN).isNull(), F.lit(ins))
        .when(differs(spec, columns) | forced(spec), F.lit(upd))
    )


def image(c: str) -> Column:
    """The emitted row image of a column: old for a delete, new otherwise."""
    return F.when(F.col(NEW_IN).isNull(), old_col(c)).otherwise(new_col(c)).alias(c)


def diff(
    old: DataFrame,
    new: DataFrame,
    spec: DiffSpec,
    codes: tuple[str, str, str] = (INS, UPD, DEL),
    observation: Observation | None = None,
) -> DataFrame:
    """Change set turning ``old`` into ``new``: ``action`` then the snapshot columns.

    INS carries the new row, DEL the old row, UPD the whole new row. Keys whose
    compared columns are equal give no row. Each side must hold a key once.
    ``observation``, if given, collects ``old_rows`` and ``new_rows`` on the
    joined pairs, which run in the stage that consumes the change set, so the
    counts are taken once even when an earlier stage is rerun.
    """
    columns = _check_columns(old, new, spec)
    return changes_in(paired(old, new, spec), columns, spec, codes, observation)


def changes_in(
    pairs: DataFrame,
    columns: Sequence[str],
    spec: DiffSpec,
    codes: tuple[str, str, str] = (INS, UPD, DEL),
    observation: Observation | None = None,
) -> DataFrame:
    """The change set of pairs from ``paired`` or ``side_by_side``, as ``diff`` gives it."""
    if observation is not None:
        pairs = pairs.observe(
            observation,
            F.count_if(F.col(OLD_IN).isNotNull()).alias("old_rows"),
            F.count_if(F.col(NEW_IN).isNotNull()).alias("new_rows"),
        )
    out = pairs.select(action_column(spec, columns, codes).alias("action"), *[image(c) for c in columns])
    return out.filter(F.col("action").isNotNull())


def inserts(old: DataFrame, new: DataFrame, spec: DiffSpec) -> DataFrame:
    """New rows whose key is absent from old, with all new columns."""
    keys = list(spec.keys)
    return new.join(old.select(*keys), keys, "left_anti")


def deletes(old: DataFrame, new: DataFrame, spec: DiffSpec) -> DataFrame:
    """Old rows whose key is absent from new, with all old columns."""
    keys = list(spec.keys)
    return old.join(new.select(*keys), keys, "left_anti")


def updates(old: DataFrame, new: DataFrame, spec: DiffSpec) -> DataFrame:
    """Matched keys whose compared columns differ (or are forced), as new rows."""
    columns = _check_columns(old, new, spec)
    pairs = paired(old, new, spec, how="inner")
    return pairs.filter(differs(spec, columns) | forced(spec)).select(
        *[new_col(c).alias(c) for c in columns]
    )


def column_changes(old: DataFrame, new: DataFrame, spec: DiffSpec) -> DataFrame:
    """One row per matched key and differing compared column.

    Columns: the keys, ``column_name`` (lower case), ``old_value`` and
    ``new_value`` cast to string (NULL stays NULL).
    """
    columns = _check_columns(old, new, spec)
    return column_changes_in(paired(old, new, spec, how="inner"), columns, spec)


def column_changes_in(pairs: DataFrame, columns: Sequence[str], spec: DiffSpec) -> DataFrame:
    """``column_changes`` of pairs that have both sides."""
    conditions = {}
    for condition, group in spec.compare_when:
        for c in group:
            conditions[c] = F.coalesce(condition(new_col), F.lit(False))
    entries = []
    for c in spec.all_compared(columns):
        hit = _column_differs(spec, c)
        if c in conditions:
            hit = conditions[c] & hit
        entries.append(
            F.struct(
                F.lit(c.lower()).alias("column_name"),
                old_col(c).cast("string").alias("old_value"),
                new_col(c).cast("string").alias("new_value"),
                hit.alias("hit"),
            )
        )
    if not entries:
        raise ValueError("spec compares no columns")
    changed = F.filter(F.array(*entries), lambda e: e["hit"])
    exploded = pairs.select(*[new_col(k).alias(k) for k in spec.keys], F.inline(changed))
    return exploded.drop("hit")


def summary(old: DataFrame, new: DataFrame, spec: DiffSpec) -> DataFrame:
    """One row: rows read per side and keys inserted, updated, deleted, unchanged."""
    columns = _check_columns(old, new, spec)
    pairs = paired(old, new, spec)
    in_old = F.col(OLD_IN).isNotNull()
    in_new = F.col(NEW_IN).isNotNull()
    change = differs(spec, columns) | forced(spec)
    both = in_old & in_new
    return pairs.agg(
        F.count_if(in_old).alias("old_rows"),
        F.count_if(in_new).alias("new_rows"),
        F.count_if(~in_old).alias("inserted"),
        F.count_if(both & change).alias("updated"),
        F.count_if(~in_new).alias("deleted"),
        F.count_if(both & ~change).alias("unchanged"),
    )


def change_counts(changes: DataFrame, action: str = "action") -> DataFrame:
    """One row with the number of INS, UPD and DEL rows of a change set."""
    a = F.col(action)
    return changes.agg(
        F.count_if(a == INS).alias("inserted"),
        F.count_if(a == UPD).alias("updated"),
        F.count_if(a == DEL).alias("deleted"),
    )


def dedupe_last_wins(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` (NULL lowest), then by the other columns.

    Written as a ``max`` over a struct rather than a window, so each task
    combines its rows before the shuffle and a hot key never lands whole in
    one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("__last"))
    return latest.select(*[F.col(c) if c in keys else F.col("__last")[c].alias(c) for c in df.columns])


def assert_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "snapshot") -> None:
    """Raise if a key is NULL or repeated; runs one aggregation job."""
    assert_unique_keys_in({what: df}, keys)


def assert_unique_keys_in(snapshots: Mapping[str, DataFrame], keys: Sequence[str]) -> None:
    """``assert_unique_keys`` for several named snapshots in one aggregation job.

    The first snapshot with a flawed key is named. Every task gives at most one flawed
    key, so the whole result is looked through in one pass, not in growing takes.
    """
    keys = list(keys)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    tagged = [df.select(F.lit(i).alias("__snapshot"), *keys) for i, df in enumerate(snapshots.values())]
    bad = (
        reduce(DataFrame.unionAll, tagged)
        .groupBy("__snapshot", *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") > 1) | null_key)
        .orderBy("__snapshot")
        .limit(1)
        .collect()
    )
    if bad:
        key = bad[0].asDict()
        what = list(snapshots)[key.pop("__snapshot")]
        raise ValueError(f"{what} has a repeated or NULL key: {key}")
