"""Checking staged snapshots before their syncs write anything.

A snapshot that was cut short looks like thousands of deleted rows, and one that was
loaded twice breaks the rule of one row per key. Both are refused, and the syncs of
refused snapshots do not start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest share of stored keys that a sound snapshot may lack.
MOST_LOST = 0.2
COUNTS = ("staged_rows", "null_keys", "repeated_keys", "stored_keys", "lost_keys", "unknown_parts")


@dataclass(frozen=True)
class Snapshot:
    """A staged snapshot, the live stored rows it is to replace, and the sync that does so.

    Both frames hold ``keys``, and ``staged`` also ``part_no``. NULLs in a key equal each
    other. Detail that its sync sums up may repeat keys. ``sync`` gets the staged rows
    that were not set aside; without it the snapshot is only checked.
    """

    name: str
    staged: DataFrame
    stored: DataFrame
    keys: Sequence[str]
    repeats_keys: bool = False
    sync: Callable[[DataFrame], object] | None = None

    def null_key(self) -> Column:
        return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in self.keys])


def _counts(snapshot: Snapshot, parts: DataFrame) -> DataFrame:
    """The snapshot's counts in two rows: one from its keys, one from its parts."""
    side = lambda rows, staged, stored: rows.select(*snapshot.keys, F.lit(staged).alias("__staged"), F.lit(stored).alias("__stored"))
    rows = side(snapshot.staged, 1, 0).union(side(snapshot.stored, 0, 1))
    keys = rows.groupBy(*snapshot.keys).agg(F.sum("__staged").alias("__staged"), F.max("__stored").alias("__stored"))
    staged, stored = F.col("__staged"), F.col("__stored") == 1
    from_keys = keys.agg(
        F.sum(staged).alias("staged_rows"),
        F.sum(F.when(snapshot.null_key(), staged)).alias("null_keys"),
        F.count_if(staged > 1).alias("repeated_keys"),
        F.count_if(stored).alias("stored_keys"),
        F.count_if(stored & (staged == 0)).alias("lost_keys"),
    )
    named = snapshot.staged.select("part_no").where("part_no is not null").distinct()
    from_parts = named.join(parts, "part_no", "left_anti").agg(F.count(F.lit(1)).alias("unknown_parts"))
    return from_keys.unionByName(from_parts, allowMissingColumns=True).withColumn("snapshot", F.lit(snapshot.name))


def check_snapshots(snapshots: Sequence[Snapshot], parts: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """One row per snapshot: its counts, and whether its sync may run.

    ``parts`` are the known parts. A snapshot is refused if it lacks more than the share
    ``most_lost`` of the stored keys, or repeats a key and may not.
    """
    known = parts.select("part_no")
    counts = reduce(DataFrame.unionByName, [_counts(s, known) for s in snapshots]).groupBy("snapshot")
    counts = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    may_repeat = F.col("snapshot").isin([s.name for s in snapshots if s.repeats_keys])
    sound = (F.col("lost_keys") <= F.col("stored_keys") * most_lost) & (may_repeat | (F.col("repeated_keys") == 0))
    return counts.withColumn("accepted", sound)


def run_guarded(snapshots: Sequence[Snapshot], parts: DataFrame, work: str, most_lost: float = MOST_LOST) -> DataFrame:
    """Check all snapshots, then run the syncs of those accepted; returns the check's report.

    Nothing is synced before every snapshot is checked. Writes ``report`` and, for each
    snapshot, its rows with a NULL key or an unknown part under ``set_aside``.
    """
    spark = parts.sparkSession
    check_snapshots(snapshots, parts, most_lost).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    accepted = {r["snapshot"] for r in report.where("accepted").select("snapshot").collect()}
    known = parts.select("part_no").distinct().withColumn("__known", F.lit(True))
    for s in snapshots:
        rows = s.staged.join(known, "part_no", "left").withColumn("__flawed", s.null_key() | F.col("__known").isNull())
        split = lambda flawed, rows=rows, s=s: rows.where(F.col("__flawed") == flawed).select(*s.staged.columns)
        split(True).write.parquet(f"{work}/set_aside/{s.name}")
        if s.sync and s.name in accepted:
            s.sync(split(False))
    return report
