"""On-hand inventory jobs: staged detail summed to the master's grain and synced.

The stored master ``onhand_master`` holds one row per (part_no, loc_sid) with
``sum_inv_qty`` and a tombstone code. The staged detail ``onhand_detail`` holds
many rows per key. The nightly sync sums live detail per key, diffs the sums
against the live master and writes a new master version.

Plan shape at scale: the detail is aggregated with partial (map-side)
aggregation, which also absorbs hot parts, and its hash partitioning on the
key is reused by the full outer join with the master, so the sync costs one
shuffle of the detail's partial sums and one of the master.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import apply as apply_ops
from snapsync.operators import diff as d
from snapsync.operators import prepare as p
from snapsync.operators.policies import relabel
from snapsync.session import run_dir
from snapsync.sources import replay
from snapsync.sources.tables import read_current, read_table, write_version
from snapsync.spec import DEL, INS, UPD, DiffSpec

KEYS = ("part_no", "loc_sid")
ONHAND_SPEC = DiffSpec(keys=KEYS)
# Planning-location prefixes of repair sites: RSP sites and depots.
REPAIR_PREFIXES = ("R", "II")


def live_detail(detail: DataFrame) -> DataFrame:
    """Detail rows that count: code present and not 'D'."""
    return p.live(detail)


def new_side(detail: DataFrame) -> DataFrame:
    """Live detail with a site, summed per (part_no, loc_sid) exactly as stored."""
    rows = live_detail(detail).filter(F.col("loc_sid").isNotNull())
    return p.summarize(rows, KEYS, {"sum_inv_qty": "inv_qty"})


def old_side(master: DataFrame) -> DataFrame:
    """Live master rows, key and sum only."""
    return p.live(master).select(*KEYS, "sum_inv_qty")


def onhand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change set of the on-hand sync: action, part_no, loc_sid, sum_inv_qty."""
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    return d.diff(old_side(master), new_side(detail), ONHAND_SPEC)


ONHAND_NEW_SQL = """
SELECT part_no, loc_sid, SUM(inv_qty) AS sum_inv_qty
FROM onhand_detail
WHERE action_code <> 'D' AND loc_sid IS NOT NULL
GROUP BY part_no, loc_sid
"""

# Reference SQL of the on-hand change set.
ONHAND_CHANGES_SQL = f"""
WITH n AS ({ONHAND_NEW_SQL}),
o AS (SELECT part_no, loc_sid, sum_inv_qty FROM onhand_master WHERE action_code <> 'D')
SELECT CASE WHEN n.part_no IS NULL THEN 'DEL' WHEN o.part_no IS NULL THEN 'INS' ELSE 'UPD' END AS action,
       COALESCE(n.part_no, o.part_no) AS part_no,
       COALESCE(n.loc_sid, o.loc_sid) AS loc_sid,
       CASE WHEN n.part_no IS NULL THEN o.sum_inv_qty ELSE n.sum_inv_qty END AS sum_inv_qty
FROM o FULL OUTER JOIN n ON o.part_no = n.part_no AND o.loc_sid = n.loc_sid
WHERE n.part_no IS NULL OR o.part_no IS NULL OR o.sum_inv_qty IS DISTINCT FROM n.sum_inv_qty
"""


def summary_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which on-hand balances must be inserted, updated or deleted (no write)."""
    return onhand_changes(spark, data_dir)


@dataclass
class SyncReport:
    """What one sync run read, changed and wrote."""

    old_rows: int
    new_rows: int
    inserted: int
    updated: int
    deleted: int
    dropped_null_site: int
    changes_path: str | None
    master_path: str | None


def run_onhand_sync(
    spark: SparkSession, data_dir: str, work: str | None, dry_run: bool = False, master_root: str | None = None,
    master: DataFrame | None = None,
) -> tuple[DataFrame, SyncReport | None]:
    """The nightly on-hand sync job.

    Reads both tables with declared schemas, diffs, materialises the change set
    once under ``work``, then writes the new master as a version under
    ``master_root`` (by default ``work/onhand_master``). A later run with the same
    ``master_root`` and a ``work`` folder of its own continues from that version, unless
    it is given its ``master``. INS rows are coded 'A', UPD 'C', DEL kept as 'D'
    tombstones, returning tombstoned keys revived. Counts are gathered with
    observations during the writes, so reporting costs no extra pass; the
    change and row counts are taken in the writing stages, while the count of
    rows dropped for a NULL site is taken at the scan. With
    ``dry_run`` nothing is written: the result is the one-row count frame
    (rows per side and keys per outcome) and no report.
    """
    detail = read_table(spark, data_dir, "onhand_detail")
    master_root = master_root or (f"{work}/onhand_master" if work else None)
    if master is None and master_root:
        master = read_current(spark, master_root)
    if master is None:
        master = read_table(spark, data_dir, "onhand_master")

    if dry_run:
        summary = d.summary(old_side(master), new_side(detail), ONHAND_SPEC)
        return summary, None

    read_obs = Observation("onhand_read")
    detail_obs = live_detail(detail).observe(
        read_obs, F.count_if(F.col("loc_sid").isNull()).alias("dropped_null_site")
    )
    rows = detail_obs.filter(F.col("loc_sid").isNotNull())
    new = p.summarize(rows, KEYS, {"sum_inv_qty": "inv_qty"})
    change_obs = Observation("onhand_changes")
    changes = d.diff(old_side(master), new, ONHAND_SPEC).observe(
        change_obs,
        F.count_if(F.col("action") == INS).alias("inserted"),
        F.count_if(F.col("action") == UPD).alias("updated"),
        F.count_if(F.col("action") == DEL).alias("deleted"),
    )
    changes_path = f"{work}/changes"
    changes.write.mode("errorifexists").parquet(changes_path)
    stored = spark.read.parquet(changes_path)

    c = change_obs.get
    # Counted on the rows being written (the final stage), so a rerun of an
    # earlier stage after a lost executor cannot count twice.
    written_obs = Observation("onhand_written")
    new_master = apply_ops.apply_changes(
        master,
        stored,
        KEYS,
        soft_delete="action_code",
        on_change={"last_update": F.current_timestamp()},
    ).observe(written_obs, F.count_if(F.col("action_code") != "D").alias("live_rows"))
    master_path = write_version(new_master, master_root)
    new_rows = written_obs.get["live_rows"]
    report = SyncReport(
        old_rows=new_rows + c["deleted"] - c["inserted"],
        new_rows=new_rows,
        inserted=c["inserted"],
        updated=c["updated"],
        deleted=c["deleted"],
        dropped_null_site=read_obs.get["dropped_null_site"],
        changes_path=changes_path,
        master_path=master_path,
    )
    write_report(spark, report, f"{work}/report")
    return stored, report


def write_report(spark: SparkSession, report: SyncReport, path: str) -> None:
    """Store a run report as one row beside the run's outputs."""
    fields = {k: v for k, v in vars(report).items()}
    schema = (
        "old_rows bigint, new_rows bigint, inserted bigint, updated bigint, deleted bigint, "
        "dropped_null_site bigint, changes_path string, master_path string"
    )
    spark.createDataFrame([tuple(fields.values())], schema).write.parquet(path)


def onhand_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly on-hand sync in a fresh run folder; return its change set."""
    changes, _ = run_onhand_sync(spark, data_dir, run_dir(spark, "onhand_sync"))
    return changes


def change_action_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-hand change set labelled with the master's codes A, C and D."""
    return relabel(onhand_changes(spark, data_dir)).select(*KEYS, "sum_inv_qty", "action_code")


CHANGE_ACTION_CODES_SQL = f"""
SELECT part_no, loc_sid, sum_inv_qty,
       CASE action WHEN 'INS' THEN 'A' WHEN 'UPD' THEN 'C' ELSE 'D' END AS action_code
FROM ({ONHAND_CHANGES_SQL})
"""


def apply_onhand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live master after applying the on-hand changes with hard deletes, written as a new version."""
    master = read_table(spark, data_dir, "onhand_master")
    target = old_side(master)
    changes = onhand_changes(spark, data_dir)
    work = run_dir(spark, "apply_changes")
    changes.write.parquet(f"{work}/changes")
    result = apply_ops.apply_changes(target, spark.read.parquet(f"{work}/changes"), KEYS)
    return spark.read.parquet(write_version(result, f"{work}/onhand_master"))


APPLY_CHANGES_SQL = ONHAND_NEW_SQL


def apply_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full master (tombstones included) after applying the on-hand changes as soft deletes."""
    master = read_table(spark, data_dir, "onhand_master")
    changes = onhand_changes(spark, data_dir)
    work = run_dir(spark, "apply_soft_delete")
    changes.write.parquet(f"{work}/changes")
    target = master.select(*KEYS, "sum_inv_qty", "action_code")
    result = apply_ops.apply_changes(
        target, spark.read.parquet(f"{work}/changes"), KEYS, soft_delete="action_code"
    )
    return spark.read.parquet(write_version(result, f"{work}/onhand_master"))


APPLY_SOFT_DELETE_SQL = f"""
WITH c AS ({ONHAND_CHANGES_SQL})
SELECT COALESCE(c.part_no, m.part_no) AS part_no,
       COALESCE(c.loc_sid, m.loc_sid) AS loc_sid,
       CASE WHEN c.action IN ('INS', 'UPD') THEN c.sum_inv_qty ELSE m.sum_inv_qty END AS sum_inv_qty,
       CASE c.action WHEN 'INS' THEN 'A' WHEN 'UPD' THEN 'C' WHEN 'DEL' THEN 'D' ELSE m.action_code END AS action_code
FROM onhand_master m FULL OUTER JOIN c ON m.part_no = c.part_no AND m.loc_sid = c.loc_sid
"""


def replay_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-hand changes as replayable SQL statements, also written as a text file."""
    changes = onhand_changes(spark, data_dir)
    statements = replay.to_statements(changes, "onhand_master", KEYS, [*KEYS, "sum_inv_qty"])
    work = run_dir(spark, "replay_script")
    statements.write.parquet(f"{work}/statements")
    stored = spark.read.parquet(f"{work}/statements")
    replay.write_statements(stored, f"{work}/statements_text")
    return stored


REPLAY_SCRIPT_SQL = f"""
WITH c AS ({ONHAND_CHANGES_SQL}),
l AS (
  SELECT action, part_no, loc_sid,
         '''' || replace(part_no, '''', '''''') || '''' AS p,
         CAST(loc_sid AS VARCHAR) AS l,
         COALESCE(CAST(sum_inv_qty AS VARCHAR), 'NULL') AS q
  FROM c)
SELECT part_no, loc_sid,
  CASE action
    WHEN 'INS' THEN 'INSERT INTO onhand_master (part_no, loc_sid, sum_inv_qty) VALUES (' || p || ', ' || l || ', ' || q || ')'
    WHEN 'UPD' THEN 'UPDATE onhand_master SET sum_inv_qty = ' || q || ' WHERE part_no = ' || p || ' AND loc_sid = ' || l
    ELSE 'DELETE FROM onhand_master WHERE part_no = ' || p || ' AND loc_sid = ' || l
  END AS statement
FROM l
"""


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts for the on-hand sync: rows per side and keys per outcome."""
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    return d.summary(old_side(master), new_side(detail), ONHAND_SPEC)


DIFF_SUMMARY_SQL = f"""
WITH n AS ({ONHAND_NEW_SQL}),
o AS (SELECT part_no, loc_sid, sum_inv_qty FROM onhand_master WHERE action_code <> 'D'),
j AS (SELECT o.part_no AS op, n.part_no AS np, o.sum_inv_qty IS DISTINCT FROM n.sum_inv_qty AS chg
      FROM o FULL OUTER JOIN n ON o.part_no = n.part_no AND o.loc_sid = n.loc_sid)
SELECT CAST(COUNT(op) AS BIGINT) AS old_rows,
       CAST(COUNT(np) AS BIGINT) AS new_rows,
       CAST(COUNT(*) FILTER (WHERE op IS NULL) AS BIGINT) AS inserted,
       CAST(COUNT(*) FILTER (WHERE op IS NOT NULL AND np IS NOT NULL AND chg) AS BIGINT) AS updated,
       CAST(COUNT(*) FILTER (WHERE np IS NULL) AS BIGINT) AS deleted,
       CAST(COUNT(*) FILTER (WHERE op IS NOT NULL AND np IS NOT NULL AND NOT chg) AS BIGINT) AS unchanged
FROM j
"""


def dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-hand sync's counts, computed without writing any table or file."""
    summary, _ = run_onhand_sync(spark, data_dir, work=None, dry_run=True)
    return summary


def diff_summary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand change counts and net quantity moved per planning location."""
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    sites = read_table(spark, data_dir, "site_loc")
    old, new = old_side(master), new_side(detail)
    columns = new.columns
    pairs = d.paired(old, new, ONHAND_SPEC)
    action = d.action_column(ONHAND_SPEC, columns)
    net = F.coalesce(d.new_col("sum_inv_qty"), F.lit(0.0)) - F.coalesce(d.old_col("sum_inv_qty"), F.lit(0.0))
    changed = pairs.select(
        action.alias("action"),
        F.coalesce(d.new_col("loc_sid"), d.old_col("loc_sid")).alias("loc_sid"),
        net.alias("net"),
    ).filter(F.col("action").isNotNull())
    located = p.lookup(changed, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="spo_location", required=False)
    return located.groupBy("spo_location").agg(
        F.count_if(F.col("action") == INS).alias("inserted"),
        F.count_if(F.col("action") == UPD).alias("updated"),
        F.count_if(F.col("action") == DEL).alias("deleted"),
        F.sum("net").alias("net_qty"),
    )


DIFF_SUMMARY_BY_LOCATION_SQL = f"""
WITH n AS ({ONHAND_NEW_SQL}),
o AS (SELECT part_no, loc_sid, sum_inv_qty FROM onhand_master WHERE action_code <> 'D'),
c AS (
  SELECT CASE WHEN n.part_no IS NULL THEN 'DEL' WHEN o.part_no IS NULL THEN 'INS' ELSE 'UPD' END AS action,
         COALESCE(n.loc_sid, o.loc_sid) AS loc_sid,
         COALESCE(n.sum_inv_qty, 0) - COALESCE(o.sum_inv_qty, 0) AS net
  FROM o FULL OUTER JOIN n ON o.part_no = n.part_no AND o.loc_sid = n.loc_sid
  WHERE n.part_no IS NULL OR o.part_no IS NULL OR o.sum_inv_qty IS DISTINCT FROM n.sum_inv_qty)
SELECT s.spo_location,
       CAST(COUNT(*) FILTER (WHERE action = 'INS') AS BIGINT) AS inserted,
       CAST(COUNT(*) FILTER (WHERE action = 'UPD') AS BIGINT) AS updated,
       CAST(COUNT(*) FILTER (WHERE action = 'DEL') AS BIGINT) AS deleted,
       SUM(net) AS net_qty
FROM c LEFT JOIN site_loc s ON c.loc_sid = s.loc_sid
GROUP BY s.spo_location
"""


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand sync where a balance of zero or less counts as absent."""
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    old = p.positive(old_side(master), "sum_inv_qty")
    new = p.positive(new_side(detail), "sum_inv_qty")
    return d.diff(old, new, ONHAND_SPEC)


FILTER_POSITIVE_SQL = f"""
WITH n AS (SELECT * FROM ({ONHAND_NEW_SQL}) WHERE COALESCE(sum_inv_qty, 0) > 0),
o AS (SELECT part_no, loc_sid, sum_inv_qty FROM onhand_master
      WHERE action_code <> 'D' AND COALESCE(sum_inv_qty, 0) > 0)
SELECT CASE WHEN n.part_no IS NULL THEN 'DEL' WHEN o.part_no IS NULL THEN 'INS' ELSE 'UPD' END AS action,
       COALESCE(n.part_no, o.part_no) AS part_no,
       COALESCE(n.loc_sid, o.loc_sid) AS loc_sid,
       CASE WHEN n.part_no IS NULL THEN o.sum_inv_qty ELSE n.sum_inv_qty END AS sum_inv_qty
FROM o FULL OUTER JOIN n ON o.part_no = n.part_no AND o.loc_sid = n.loc_sid
WHERE n.part_no IS NULL OR o.part_no IS NULL OR o.sum_inv_qty IS DISTINCT FROM n.sum_inv_qty
"""


def rolling_baseline_diff(spark: SparkSession, new_summary: DataFrame, baseline_root: str, initial: DataFrame) -> DataFrame:
    """Diff a summary against the last saved baseline, then save it as the next baseline.

    The change set is written first; only then is the summary saved as a new
    baseline version, so a failed run leaves the previous baseline current.
    Earlier versions stay readable.
    """
    baseline = read_current(spark, baseline_root)
    if baseline is None:
        baseline = initial
    # Summed once: the diff and the next baseline read the stored copy.
    summary = spark.read.parquet(write_version(new_summary, f"{baseline_root}_summaries"))
    changes = d.diff(baseline.select(*summary.columns), summary, ONHAND_SPEC)
    path = write_version(changes, f"{baseline_root}_changes")
    write_version(summary, baseline_root)
    return spark.read.parquet(path)


def rolling_onhand_baseline_job(spark: SparkSession, data_dir: str, baseline_root: str | None = None) -> DataFrame:
    """On-hand summary diffed against the saved baseline (the live master before any run).

    Runs that share a ``baseline_root`` each diff against the summary that the one
    before saved there; without one, a run starts a baseline of its own.
    """
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    root = baseline_root or f"{run_dir(spark, 'rolling_baseline')}/onhand_baseline"
    return rolling_baseline_diff(spark, new_side(detail), root, old_side(master))


def filter_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored on-hand master rows that are not tombstones."""
    return p.live(read_table(spark, data_dir, "onhand_master"))


FILTER_LIVE_SQL = "SELECT * FROM onhand_master WHERE action_code <> 'D'"


def filter_keys_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged on-hand rows with both key columns present."""
    return p.with_keys(read_table(spark, data_dir, "onhand_detail"), KEYS)


FILTER_KEYS_PRESENT_SQL = "SELECT * FROM onhand_detail WHERE part_no IS NOT NULL AND loc_sid IS NOT NULL"


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest staged on-hand row per (part_no, loc_sid, inv_type)."""
    detail = read_table(spark, data_dir, "onhand_detail")
    return d.dedupe_last_wins(detail, ("part_no", "loc_sid", "inv_type"), ("load_ts", "inv_qty", "action_code"))


DEDUPE_LAST_WINS_SQL = """
SELECT part_no, loc_sid, inv_type, inv_qty, action_code, load_ts FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY part_no, loc_sid, inv_type
                               ORDER BY load_ts DESC NULLS LAST, inv_qty DESC NULLS LAST,
                                        action_code DESC NULLS LAST) AS rn
  FROM onhand_detail) WHERE rn = 1
"""


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged on-hand rows with their planning location; rows without one are dropped."""
    detail = read_table(spark, data_dir, "onhand_detail")
    sites = read_table(spark, data_dir, "site_loc")
    return p.lookup(detail, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="spo_location")


JOIN_LOOKUP_SQL = """
SELECT d.*, s.spo_location FROM onhand_detail d JOIN site_loc s ON d.loc_sid = s.loc_sid
WHERE s.spo_location IS NOT NULL
"""


def _located_live_detail(spark: SparkSession, data_dir: str, prefixes=None) -> DataFrame:
    detail = read_table(spark, data_dir, "onhand_detail")
    sites = read_table(spark, data_dir, "site_loc")
    if prefixes:
        sites = p.with_prefix(sites, "spo_location", prefixes)
    return p.lookup(live_detail(detail), sites, on="loc_sid", key="loc_sid", value="spo_location", as_="spo_location")


def summary_by_mapped_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged on-hand quantity per part and planning location."""
    rows = _located_live_detail(spark, data_dir)
    return p.summarize(rows, ("part_no", "spo_location"), {"qty_on_hand": "inv_qty"})


SUMMARY_BY_MAPPED_KEY_SQL = """
SELECT d.part_no, s.spo_location, SUM(d.inv_qty) AS qty_on_hand
FROM onhand_detail d JOIN site_loc s ON d.loc_sid = s.loc_sid
WHERE d.action_code <> 'D' AND s.spo_location IS NOT NULL
GROUP BY d.part_no, s.spo_location
"""


def repair_inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged on-hand quantity per part at repair locations (codes starting R or II)."""
    rows = _located_live_detail(spark, data_dir, REPAIR_PREFIXES)
    out = p.summarize(rows, ("part_no", "spo_location"), {"qty_on_hand": "inv_qty"})
    return out.select("part_no", F.col("spo_location").alias("site_location"), "qty_on_hand")


REPAIR_INVENTORY_SUMMARY_SQL = """
SELECT d.part_no, s.spo_location AS site_location, SUM(d.inv_qty) AS qty_on_hand
FROM onhand_detail d JOIN site_loc s ON d.loc_sid = s.loc_sid
WHERE d.action_code <> 'D' AND (s.spo_location LIKE 'R%' OR s.spo_location LIKE 'II%')
GROUP BY d.part_no, s.spo_location
"""


def _part_primes(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = read_table(spark, data_dir, "spare_part")
    return parts.filter(F.col("prime_part_no").isNotNull()).select(
        F.col("part_no").alias("__pp"), F.col("prime_part_no").alias("spo_prime_part_no")
    )


def summary_by_prime_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged on-hand quantity per prime part and planning location, through two lookups.

    The detail is first summed per (part_no, loc_sid), so a very common part
    becomes one row per site before it meets the part join.
    """
    detail = read_table(spark, data_dir, "onhand_detail")
    sites = read_table(spark, data_dir, "site_loc")
    per_site = p.summarize(
        live_detail(detail).filter(F.col("loc_sid").isNotNull()), KEYS, {"q": "inv_qty"}
    )
    located = p.lookup(per_site, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="spo_location")
    primed = located.join(_part_primes(spark, data_dir), F.col("part_no") == F.col("__pp"), "inner")
    return p.summarize(primed, ("spo_prime_part_no", "spo_location"), {"sum_qty": "q"})


SUMMARY_BY_PRIME_PART_SQL = """
SELECT p.prime_part_no AS spo_prime_part_no, s.spo_location, SUM(d.inv_qty) AS sum_qty
FROM onhand_detail d
JOIN site_loc s ON d.loc_sid = s.loc_sid
JOIN spare_part p ON d.part_no = p.part_no
WHERE d.action_code <> 'D' AND s.spo_location IS NOT NULL AND p.prime_part_no IS NOT NULL
GROUP BY p.prime_part_no, s.spo_location
"""


def summary_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-hand summed per part and site, then per prime part."""
    detail = read_table(spark, data_dir, "onhand_detail")
    first = p.summarize(live_detail(detail), KEYS, {"q": "inv_qty"})
    primed = first.join(_part_primes(spark, data_dir), F.col("part_no") == F.col("__pp"), "inner")
    return p.summarize(primed, ("spo_prime_part_no",), {"qty": "q"})


SUMMARY_TWO_LEVEL_SQL = """
WITH f AS (SELECT part_no, loc_sid, SUM(inv_qty) AS q FROM onhand_detail
           WHERE action_code <> 'D' GROUP BY part_no, loc_sid)
SELECT p.prime_part_no AS spo_prime_part_no, SUM(f.q) AS qty
FROM f JOIN spare_part p ON f.part_no = p.part_no
WHERE p.prime_part_no IS NOT NULL
GROUP BY p.prime_part_no
"""


def rsp_classes(parts: DataFrame) -> DataFrame:
    """Each part's prime part and RSP override class from the prime's item type.

    A self-join of the part table: 'REP' primes give 'TSL Fixed', 'CON' primes
    'ROP Fixed'; parts whose prime has another type, none, or no row are left out.
    """
    prime_types = parts.select(F.col("part_no").alias("__prime"), F.col("item_type").alias("__prime_type"))
    return (
        parts.filter(F.col("prime_part_no").isNotNull())
        .select(F.col("part_no").alias("__part"), "prime_part_no")
        .join(prime_types, F.col("prime_part_no") == F.col("__prime"), "inner")
        .select(
            "__part",
            "prime_part_no",
            F.when(F.col("__prime_type") == "REP", F.lit("TSL Fixed"))
            .when(F.col("__prime_type") == "CON", F.lit("ROP Fixed"))
            .alias("override_type"),
        )
        .filter(F.col("override_type").isNotNull())
    )


def classified_sums(rows: DataFrame, qty: str, parts: DataFrame, sites: DataFrame) -> DataFrame:
    """Quantities at RSP sites per prime part, mobility group and override class.

    ``rows`` carry part_no, loc_sid and ``qty``. Sites with a mobility group
    become ``<mob>_RSP`` locations (a small table).
    """
    rsp = sites.filter(F.col("mob").isNotNull()).select(
        F.col("loc_sid").alias("__loc"), F.concat(F.col("mob"), F.lit("_RSP")).alias("rsp_location")
    )
    joined = rows.join(rsp_classes(parts), F.col("part_no") == F.col("__part"), "inner").join(
        rsp, F.col("loc_sid") == F.col("__loc"), "inner"
    )
    out = p.summarize(joined, ("prime_part_no", "rsp_location", "override_type"), {"qty_on_hand": qty})
    return out.select(F.col("prime_part_no").alias("part_no"), "rsp_location", "override_type", "qty_on_hand")


def summary_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live on-hand at RSP sites per prime part and mobility group, classed TSL or ROP Fixed.

    Each part is first resolved to its prime part and the prime's item type
    (a join of the part table with itself), so the master is joined once.
    """
    master = read_table(spark, data_dir, "onhand_master")
    parts = read_table(spark, data_dir, "spare_part")
    sites = read_table(spark, data_dir, "site_loc")
    return classified_sums(p.live(master), "sum_inv_qty", parts, sites)


RSP_KEYS = ("part_no", "rsp_location", "override_type")
RSP_SPEC = DiffSpec(keys=RSP_KEYS, compare=("qty_on_hand",))


def rsp_onhand_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which RSP on-hand summaries change: the live master's against the staged detail's, coded A, C or D.

    The detail is first summed per part and site (partial aggregation absorbs
    a hot part), so the class and site joins see one row per part and site.
    """
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    parts = read_table(spark, data_dir, "spare_part")
    sites = read_table(spark, data_dir, "site_loc")
    old = classified_sums(p.live(master), "sum_inv_qty", parts, sites)
    per_site = p.summarize(live_detail(detail).filter(F.col("loc_sid").isNotNull()), KEYS, {"q": "inv_qty"})
    new = classified_sums(per_site, "q", parts, sites)
    return relabel(d.diff(old, new, RSP_SPEC)).select(*RSP_KEYS, "qty_on_hand", "action_code")


def _classified_sql(rows: str, qty: str) -> str:
    return f"""
SELECT p.prime_part_no AS part_no, s.mob || '_RSP' AS rsp_location,
       CASE pp.item_type WHEN 'REP' THEN 'TSL Fixed' ELSE 'ROP Fixed' END AS override_type,
       SUM(m.{qty}) AS qty_on_hand
FROM ({rows}) m
JOIN spare_part p ON m.part_no = p.part_no
JOIN spare_part pp ON p.prime_part_no = pp.part_no
JOIN site_loc s ON m.loc_sid = s.loc_sid
WHERE s.mob IS NOT NULL AND pp.item_type IN ('REP', 'CON')
GROUP BY 1, 2, 3
"""


SUMMARY_CLASSIFIED_SQL = _classified_sql("SELECT * FROM onhand_master WHERE action_code <> 'D'", "sum_inv_qty")

# Reference SQL of the RSP on-hand sync.
RSP_ONHAND_SYNC_SQL = f"""
WITH o AS ({SUMMARY_CLASSIFIED_SQL}),
n AS ({_classified_sql("SELECT * FROM onhand_detail WHERE action_code <> 'D' AND loc_sid IS NOT NULL", "inv_qty")})
SELECT COALESCE(n.part_no, o.part_no) AS part_no,
       COALESCE(n.rsp_location, o.rsp_location) AS rsp_location,
       COALESCE(n.override_type, o.override_type) AS override_type,
       CASE WHEN n.part_no IS NULL THEN o.qty_on_hand ELSE n.qty_on_hand END AS qty_on_hand,
       CASE WHEN n.part_no IS NULL THEN 'D' WHEN o.part_no IS NULL THEN 'A' ELSE 'C' END AS action_code
FROM o FULL OUTER JOIN n
  ON o.part_no = n.part_no AND o.rsp_location = n.rsp_location AND o.override_type = n.override_type
WHERE n.part_no IS NULL OR o.part_no IS NULL OR o.qty_on_hand IS DISTINCT FROM n.qty_on_hand
"""


def join_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One part-site snapshot from the live on-hand master, part master and site map."""
    master = p.live(read_table(spark, data_dir, "onhand_master"))
    parts = p.live(read_table(spark, data_dir, "part_master")).select(
        F.col("part_no").alias("__part"), "nomenclature", "item_type", "prime_part_no"
    )
    sites = p.live(read_table(spark, data_dir, "site_loc")).select(
        F.col("loc_sid").alias("__loc"), "spo_location", "loc_type"
    )
    rows = master.join(parts, F.col("part_no") == F.col("__part"), "inner").join(
        sites, F.col("loc_sid") == F.col("__loc"), "inner"
    )
    return rows.select(
        "part_no", "loc_sid", "sum_inv_qty", "nomenclature", "item_type", "prime_part_no", "spo_location", "loc_type"
    )


JOIN_DENORMALIZE_SQL = """
SELECT m.part_no, m.loc_sid, m.sum_inv_qty, p.nomenclature, p.item_type, p.prime_part_no,
       s.spo_location, s.loc_type
FROM onhand_master m
JOIN part_master p ON m.part_no = p.part_no
JOIN site_loc s ON m.loc_sid = s.loc_sid
WHERE m.action_code <> 'D' AND p.action_code <> 'D' AND s.action_code <> 'D'
"""


LOCATION_KEYS = ("part_no", "spo_location")
LOCATION_SPEC = DiffSpec(keys=LOCATION_KEYS, compare=("qty_on_hand",))


def by_location(rows: DataFrame, sites: DataFrame, qty: str, prefixes=None) -> DataFrame:
    """Rows mapped to their planning location (unmapped dropped) and summed per part and location."""
    if prefixes:
        sites = p.with_prefix(sites, "spo_location", prefixes)
    located = p.lookup(rows, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="spo_location")
    return p.summarize(located, LOCATION_KEYS, {"qty_on_hand": qty})


def location_changes(spark: SparkSession, data_dir: str, prefixes=None) -> DataFrame:
    """On-hand changes at the planning-location grain, labelled with the master codes A, C and D.

    Old: the live on-hand master rolled up to (part_no, spo_location). New: the
    live staged detail rolled up the same way. Both roll-ups aggregate before
    the join, so the diff moves one row per part and location.
    """
    detail = read_table(spark, data_dir, "onhand_detail")
    master = read_table(spark, data_dir, "onhand_master")
    sites = read_table(spark, data_dir, "site_loc")
    old = by_location(p.live(master), sites, "sum_inv_qty", prefixes)
    new = by_location(live_detail(detail), sites, "inv_qty", prefixes)
    changes = relabel(d.diff(old, new, LOCATION_SPEC))
    return changes.select(*LOCATION_KEYS, "qty_on_hand", "action_code")


def onhand_location_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which on-hand balances per part and planning location change, coded A, C or D."""
    return location_changes(spark, data_dir)


def repair_onhand_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location-grain on-hand sync restricted to repair locations (codes starting R or II)."""
    out = location_changes(spark, data_dir, REPAIR_PREFIXES)
    return out.select("part_no", F.col("spo_location").alias("site_location"), "qty_on_hand", "action_code")


def _location_changes_sql(prefix_filter: str = "") -> str:
    return f"""
WITH o AS (
  SELECT m.part_no, s.spo_location, SUM(m.sum_inv_qty) AS qty_on_hand
  FROM onhand_master m JOIN site_loc s ON m.loc_sid = s.loc_sid
  WHERE m.action_code <> 'D' AND s.spo_location IS NOT NULL {prefix_filter}
  GROUP BY m.part_no, s.spo_location),
n AS (
  SELECT d.part_no, s.spo_location, SUM(d.inv_qty) AS qty_on_hand
  FROM onhand_detail d JOIN site_loc s ON d.loc_sid = s.loc_sid
  WHERE d.action_code <> 'D' AND s.spo_location IS NOT NULL {prefix_filter}
  GROUP BY d.part_no, s.spo_location)
SELECT COALESCE(n.part_no, o.part_no) AS part_no,
       COALESCE(n.spo_location, o.spo_location) AS spo_location,
       CASE WHEN n.part_no IS NULL THEN o.qty_on_hand ELSE n.qty_on_hand END AS qty_on_hand,
       CASE WHEN n.part_no IS NULL THEN 'D' WHEN o.part_no IS NULL THEN 'A' ELSE 'C' END AS action_code
FROM o FULL OUTER JOIN n ON o.part_no = n.part_no AND o.spo_location = n.spo_location
WHERE n.part_no IS NULL OR o.part_no IS NULL OR o.qty_on_hand IS DISTINCT FROM n.qty_on_hand
"""


# Reference SQL of the location-grain on-hand sync.
ONHAND_LOCATION_SYNC_SQL = _location_changes_sql()
# Reference SQL of the repair-location on-hand sync.
REPAIR_ONHAND_SYNC_SQL = f"""
SELECT part_no, spo_location AS site_location, qty_on_hand, action_code
FROM ({_location_changes_sql("AND (s.spo_location LIKE 'R%' OR s.spo_location LIKE 'II%')")})
"""
