"""Change policies: what a change set looks like on its way to a sink.

Each policy is a DataFrame-to-DataFrame step applied after the diff, so it can
change emitted values without affecting which keys were classified as changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.spec import DEL, INS, UPD

# Action codes an in-place master stores for inserted, changed and deleted rows.
MASTER_CODES = {INS: "A", UPD: "C", DEL: "D"}


def relabel(changes: DataFrame, codes: Mapping[str, str] = MASTER_CODES, action: str = "action", to: str = "action_code") -> DataFrame:
    """Replace the INS/UPD/DEL label with another code set, in column ``to``."""
    expr = None
    for src, dst in codes.items():
        expr = (F.when(F.col(action) == src, F.lit(dst)) if expr is None else expr.when(F.col(action) == src, F.lit(dst)))
    out = changes.withColumn(to, expr)
    return out.drop(action) if to != action else out


def end_date_deletes(changes: DataFrame, col: str, as_of, action: str = "action", counted: str = "counted_as") -> DataFrame:
    """Send a delete as an update of the old row ending on ``as_of``.

    ``counted`` keeps the true classification, so the row still counts as a
    delete. Inserts and updates keep ``col`` as it is.
    """
    is_del = F.col(action) == F.lit(DEL)
    return changes.withColumns(
        {
            counted: F.col(action),
            col: F.when(is_del, F.lit(as_of).cast("date")).otherwise(F.col(col)),
        }
    ).withColumn(action, F.when(is_del, F.lit(UPD)).otherwise(F.col(action)))


def route_deletes(changes: DataFrame, mode: str = "separate", action: str = "action", sink: str = "sink") -> DataFrame:
    """Tag each change with its sink: ``feed`` or ``deletes``.

    ``separate`` keeps every change, deletes routed to ``deletes``; ``off``
    drops deletes entirely so they are neither sent nor counted.
    """
    if mode == "separate":
        return changes.withColumn(sink, F.when(F.col(action) == DEL, F.lit("deletes")).otherwise(F.lit("feed")))
    if mode == "off":
        return changes.filter(F.col(action) != DEL).withColumn(sink, F.lit("feed"))
    raise ValueError(f"unknown delete routing mode {mode!r}")


def clamp(changes: DataFrame, col: str, limit: Column, flag: str = "capped") -> DataFrame:
    """Cap ``col`` at ``limit`` for every action; NULL stays NULL; ``flag`` marks lowered rows."""
    over = F.coalesce(F.col(col) > limit, F.lit(False))
    return changes.withColumns({flag: over, col: F.when(over, limit).otherwise(F.col(col))})


def with_defaults(changes: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Replace NULL on output only: column name to default value."""
    return changes.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()})


def next_batch(batch_log: DataFrame, batch: int | None = None) -> DataFrame:
    """One-row frame with the export batch and the next interface sequence.

    The batch is the given one, else one more than the largest batch in the
    manifest over every interface; the sequence is one more than the largest
    sequence. An empty manifest starts both at 1.
    """
    agg = batch_log.agg(
        F.max("batch").alias("__mb"), F.max("interface_sequence").alias("__ms")
    )
    chosen = F.lit(batch).cast("bigint") if batch is not None else F.coalesce(F.col("__mb"), F.lit(0)) + 1
    return agg.select(
        chosen.cast("bigint").alias("batch"),
        (F.coalesce(F.col("__ms"), F.lit(0)) + 1).cast("bigint").alias("interface_sequence"),
    )


def manifest_row(batch_row: DataFrame, interface: str, mode: str = "Overlay") -> DataFrame:
    """The manifest row that records a complete export of one batch."""
    return batch_row.select(
        F.lit(interface).alias("interface"),
        F.col("batch"),
        F.lit(mode).alias("batch_mode"),
        F.lit(INS).alias("action"),
        F.col("interface_sequence"),
    )
