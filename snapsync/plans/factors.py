"""Demand factors per part and site, synced to their staged snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import apply as apply_ops
from snapsync.operators import diff as d
from snapsync.operators import prepare as p
from snapsync.session import run_dir
from snapsync.sources.tables import read_table, write_version
from snapsync.spec import DEL, INS, UPD, DiffSpec

KEY = ("part_no", "loc_sid")
RATES = ("cmdmd_rate", "pass_up_rate", "rts")
SPEC = DiffSpec(keys=KEY, compare=RATES)
LAST_RUN = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def run_factors_sync(factors: DataFrame, parts: DataFrame, work: str, last_run: dt.datetime | None) -> DataFrame:
    """Sync the stored factors of current parts; return the changes.

    Both snapshots are rows of ``factors`` and are paired in one scan. Equal factors are
    sent again if their part is flagged for it and changed since ``last_run``; without a
    last run none are. Writes ``changes``, a new version of the stored factors (deleted keys
    stay, coded 'D') and ``report`` with the counts.
    """
    spark = factors.sparkSession
    side = F.when(F.col("side") == "STAGED", True).when(F.col("side") == "STORED", False)
    pairs = d.side_by_side(p.live(factors), side, SPEC, [*KEY, *RATES])
    current = p.live(parts).select("part_no", "criticality", "force_flag", "last_update")
    pairs = pairs.join(current, "part_no").withColumn("changed", d.action_column(SPEC, [*KEY, *RATES]))
    since = F.col("last_update") >= F.lit(last_run) if last_run else F.lit(False)
    again = F.col("changed").isNull() & F.coalesce((F.upper("force_flag") == "Y") & since, F.lit(False))
    pairs = pairs.withColumn("forced", again).where("forced or changed is not null")
    action = F.coalesce("changed", F.lit(UPD)).alias("action")
    pairs.select(action, *KEY, *map(d.image, RATES), "criticality", "forced").write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    stored = factors.where("side = 'STORED'").drop("side")
    write_version(apply_ops.apply_changes(stored, changes, KEY, soft_delete="action_code"), f"{work}/part_factors")
    count = lambda action: F.count_if(F.col("action") == action)
    counts = changes.agg(count(INS).alias("inserted"), count(UPD).alias("updated"), count(DEL).alias("deleted"), F.count_if("forced").alias("forced"))
    counts.write.parquet(f"{work}/report")
    return changes


def part_factors_sync_job(spark: SparkSession, data_dir: str, last_run: dt.datetime | None = LAST_RUN) -> DataFrame:
    """Changed demand factors, and unchanged ones whose part was flagged since the last run."""
    factors, parts = (read_table(spark, data_dir, t) for t in ("part_factors", "part_master"))
    return run_factors_sync(factors, parts, run_dir(spark, "part_factors_sync"), last_run)


_IMAGES = ", ".join(f"CASE WHEN n.part_no IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in (*KEY, *RATES))
# Reference SQL of the factor changes.
PART_FACTORS_SYNC_SQL = f"""
WITH f AS (SELECT * FROM part_factors WHERE action_code <> 'D'), c AS (
  SELECT CASE WHEN n.part_no IS NULL THEN 'DEL' WHEN o.part_no IS NULL THEN 'INS'
              WHEN {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in RATES)} THEN 'UPD' END AS changed, {_IMAGES}
  FROM (FROM f WHERE side = 'STORED') o FULL OUTER JOIN (FROM f WHERE side = 'STAGED') n
    ON o.part_no = n.part_no AND o.loc_sid = n.loc_sid)
SELECT COALESCE(changed, 'UPD') AS action, c.part_no, loc_sid, {", ".join(RATES)}, criticality, changed IS NULL AS forced
FROM c JOIN part_master m ON c.part_no = m.part_no AND m.action_code <> 'D'
WHERE changed IS NOT NULL OR (upper(force_flag) = 'Y' AND m.last_update >= TIMESTAMP '2026-06-01')
"""
