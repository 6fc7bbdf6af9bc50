"""Part master jobs: the staged part master ``spare_part`` against the stored ``part_master``.

The stored master keeps tombstoned rows (action_code 'D'); only live rows take
part in a diff. Keys are ``part_no`` compared exactly. All diffs here are one
full outer (or inner, or anti) join on ``part_no``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.functions.scalars import concat_skip_nulls, round4
from snapsync.operators import apply as apply_ops
from snapsync.operators import diff as d
from snapsync.operators import prepare as p
from snapsync.operators.policies import end_date_deletes, with_defaults
from snapsync.plans.feeds import export_changes
from snapsync.session import run_dir
from snapsync.sources import replay
from snapsync.sources.schemas import PART_COLUMNS
from snapsync.sources.tables import read_table, write_version
from snapsync.spec import DEL, INS, UPD, DiffSpec

KEY = ("part_no",)
COLUMNS = [name for name, _ in PART_COLUMNS]

# Columns compared for every part in the part master sync.
BASE_GROUP = (
    "nsn", "nomenclature", "mfgr", "prime_ind", "order_uom",
    "unit_cost", "order_lead_time", "shelf_life", "unit_volume", "date_icp",
)
# Columns compared only when the staged row marks the part as prime.
PRIME_GROUP = (
    "item_type", "planner_code", "smr_code", "mtbdr", "criticality",
    "time_to_repair_off_base", "cost_to_repair_off_base",
)


def is_prime(new) -> "F.Column":
    """The staged row marks its part as prime: prime_ind is exactly 'Y'."""
    return new("prime_ind") == F.lit("Y")


# Every column but the key and the load time.
FULL_SPEC = DiffSpec(keys=KEY, ignore=("last_update",))
# The part master sync: prime-only attributes count only for prime parts.
SYNC_SPEC = DiffSpec(
    keys=KEY,
    compare=BASE_GROUP,
    compare_when=((is_prime, PRIME_GROUP),),
    ignore=("prime_part_no", "force_flag", "last_update"),
)
# The downstream part feed compares everything but the flag and the load time.
FEED_SPEC = DiffSpec(keys=KEY, ignore=("force_flag", "last_update"))


def sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(old, new): live stored parts without their code, and staged parts."""
    old = p.live(read_table(spark, data_dir, "part_master")).drop("action_code")
    new = read_table(spark, data_dir, "spare_part")
    return old, new


OLD_PARTS_SQL = "SELECT * EXCLUDE (action_code) FROM part_master WHERE action_code <> 'D'"
_COLS = ", ".join(COLUMNS)


def _diff_sql(compared: list[str], prime_cond: str | None = None, prime_cols=()) -> str:
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in compared)
    if prime_cond:
        prime = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in prime_cols)
        differs = f"{differs} OR ({prime_cond} AND ({prime}))"
    images = ", ".join(f"CASE WHEN n.part_no IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in COLUMNS)
    return f"""
SELECT CASE WHEN n.part_no IS NULL THEN 'DEL' WHEN o.part_no IS NULL THEN 'INS' ELSE 'UPD' END AS action,
       {images}
FROM ({OLD_PARTS_SQL}) o FULL OUTER JOIN spare_part n ON o.part_no = n.part_no
WHERE n.part_no IS NULL OR o.part_no IS NULL OR {differs}
"""


# Reference SQL of the full part snapshot diff.
SNAPSHOT_DIFF_SQL = _diff_sql([c for c in COLUMNS if c not in ("part_no", "last_update")])
# Reference SQL of the part master sync change set.
PART_SYNC_SQL = _diff_sql(list(BASE_GROUP), "n.prime_ind = 'Y'", PRIME_GROUP)
# Reference SQL of the full diff without the force flag.
FEED_DIFF_SQL = _diff_sql([c for c in COLUMNS if c not in ("part_no", "last_update", "force_flag")])


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every changed part key: INS, UPD or DEL with the row image."""
    old, new = sides(spark, data_dir)
    return d.diff(old, new, FULL_SPEC)


def diff_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged parts whose key has no live stored row."""
    old, new = sides(spark, data_dir)
    return d.inserts(old, new, FULL_SPEC)


DIFF_INSERTS_SQL = f"SELECT * FROM spare_part WHERE part_no NOT IN (SELECT part_no FROM ({OLD_PARTS_SQL}))"


def diff_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live stored parts whose key is absent from staging."""
    old, new = sides(spark, data_dir)
    return d.deletes(old, new, FULL_SPEC)


DIFF_DELETES_SQL = f"SELECT * FROM ({OLD_PARTS_SQL}) WHERE part_no NOT IN (SELECT part_no FROM spare_part)"


def diff_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts in both snapshots whose compared columns differ, with the staged values."""
    old, new = sides(spark, data_dir)
    return d.updates(old, new, FULL_SPEC)


DIFF_UPDATES_SQL = f"SELECT {_COLS} FROM ({SNAPSHOT_DIFF_SQL}) WHERE action = 'UPD'"


def write_bucketed(df: DataFrame, table: str, path: str, keys, buckets: int) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``keys``; return the stored table.

    Rows are dealt by key first, so every bucket is one file.
    """
    (
        df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucketed_diff(spark: SparkSession, old: DataFrame, new: DataFrame, spec: DiffSpec, work: str, buckets: int) -> DataFrame:
    """Diff two snapshots after storing both bucketed by the key.

    With equal bucket counts on the same key, the full outer join reads
    matching buckets side by side and moves no rows between tasks; later diffs
    against a stored side reuse its layout.
    """
    tag = uuid.uuid4().hex[:12]
    o = write_bucketed(old, f"snapsync_old_{tag}", f"{work}/old", spec.keys, buckets)
    n = write_bucketed(new, f"snapsync_new_{tag}", f"{work}/new", spec.keys, buckets)
    return d.diff(o, n, spec)


def diff_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The part snapshot diff over sides stored bucketed and sorted by part_no.

    There are as many buckets as the session has shuffle partitions, a setting that
    follows the data's size.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    old, new = sides(spark, data_dir)
    return bucketed_diff(spark, old, new, FULL_SPEC, run_dir(spark, "diff_bucketed"), buckets)


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each changed compared column of a matched part, with old and new text."""
    old, new = sides(spark, data_dir)
    return d.column_changes(old, new, FULL_SPEC)


DIFF_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT n.part_no, '{c}' AS column_name, CAST(o.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value "
    f"FROM ({OLD_PARTS_SQL}) o JOIN spare_part n ON o.part_no = n.part_no WHERE o.{c} IS DISTINCT FROM n.{c}"
    for c in COLUMNS
    if c not in ("part_no", "last_update")
)


def compare_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part updates under the prime-only rule, with the reason: 'base' or 'prime'."""
    old, new = sides(spark, data_dir)
    pairs = d.paired(old, new, SYNC_SPEC, how="inner")
    base = DiffSpec(keys=KEY, compare=BASE_GROUP)
    base_differs = d.differs(base, COLUMNS)
    return pairs.filter(d.differs(SYNC_SPEC, COLUMNS)).select(
        d.new_col("part_no").alias("part_no"),
        d.new_col("prime_ind").alias("prime_ind"),
        F.when(base_differs, F.lit("base")).otherwise(F.lit("prime")).alias("reason"),
    )


_BASE_DIFF = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in BASE_GROUP)
_PRIME_DIFF = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in PRIME_GROUP)
COMPARE_CONDITIONAL_SQL = f"""
SELECT n.part_no, n.prime_ind, CASE WHEN {_BASE_DIFF} THEN 'base' ELSE 'prime' END AS reason
FROM ({OLD_PARTS_SQL}) o JOIN spare_part n ON o.part_no = n.part_no
WHERE ({_BASE_DIFF}) OR (n.prime_ind = 'Y' AND ({_PRIME_DIFF}))
"""


def last_run_start(spark: SparkSession, data_dir: str):
    """Start of the last sync run: the latest load time written into the stored master."""
    return read_table(spark, data_dir, "part_master").agg(F.max("last_update")).first()[0]


def force_spec(last_run) -> DiffSpec:
    """Full compare plus a forced resend of flagged rows loaded since ``last_run`` (none if None)."""
    if last_run is None:
        return DiffSpec(keys=KEY, ignore=("force_flag", "last_update"))
    return DiffSpec(
        keys=KEY,
        ignore=("force_flag", "last_update"),
        force_update=lambda old, new: (F.upper(new("force_flag")) == F.lit("Y"))
        & (new("last_update") >= F.lit(last_run)),
    )


def compare_force_update(spark: SparkSession, data_dir: str, last_run=None) -> DataFrame:
    """Part updates plus equal rows flagged for a forced resend since ``last_run``.

    Without a last run nothing is forced; ``last_run_start`` gives the stored master's.
    """
    spec = force_spec(last_run)
    old, new = sides(spark, data_dir)
    pairs = d.paired(old, new, spec, how="inner")
    changed = d.differs(spec, COLUMNS)
    return pairs.filter(changed | d.forced(spec)).select(
        d.new_col("part_no").alias("part_no"), (~changed).alias("forced")
    )


_FEED_DIFF = " OR ".join(
    f"o.{c} IS DISTINCT FROM n.{c}" for c in COLUMNS if c not in ("part_no", "last_update", "force_flag")
)
# Reference SQL without a last run.
COMPARE_FORCE_UPDATE_SQL = f"""
SELECT n.part_no, false AS forced
FROM ({OLD_PARTS_SQL}) o JOIN spare_part n ON o.part_no = n.part_no
WHERE {_FEED_DIFF}
"""


def compare_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts whose criticality differs after rounding both sides to 4 places."""
    old, new = sides(spark, data_dir)
    spec = DiffSpec(keys=KEY, compare=("criticality",), normalize={"criticality": round4})
    cols = ["part_no", "criticality"]
    pairs = d.paired(old.select(*cols), new.select(*cols), spec, how="inner")
    return pairs.filter(d.differs(spec, cols)).select(
        d.new_col("part_no").alias("part_no"),
        d.old_col("criticality").alias("old_criticality"),
        d.new_col("criticality").alias("new_criticality"),
    )


COMPARE_ROUNDED_SQL = f"""
WITH r AS (
  SELECT n.part_no,
         CAST(round(CAST(CAST(o.criticality AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) AS old_criticality,
         CAST(round(CAST(CAST(n.criticality AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) AS new_criticality
  FROM ({OLD_PARTS_SQL}) o JOIN spare_part n ON o.part_no = n.part_no)
SELECT * FROM r WHERE old_criticality IS DISTINCT FROM new_criticality
"""


def custom_spec() -> DiffSpec:
    """A part diff with job-supplied equality per column.

    Names compare without surrounding spaces, manufacturer codes without case,
    and criticality at four decimal places; everything else is null-safe exact.
    """

    def trimmed(o, n):
        return F.trim(o).eqNullSafe(F.trim(n))

    def no_case(o, n):
        return F.upper(o).eqNullSafe(F.upper(n))

    def four_places(o, n):
        return round4(o).eqNullSafe(round4(n))

    return DiffSpec(
        keys=KEY,
        ignore=("last_update",),
        comparators={"nomenclature": trimmed, "mfgr": no_case, "criticality": four_places},
    )


def custom_comparator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part diff where the job supplies its own equality for some columns."""
    old, new = sides(spark, data_dir)
    return d.diff(old, new, custom_spec())


CUSTOM_COMPARATOR_SQL = _diff_sql(
    [c for c in COLUMNS if c not in ("part_no", "last_update", "nomenclature", "mfgr", "criticality")]
).replace(
    "WHERE n.part_no IS NULL OR o.part_no IS NULL OR ",
    "WHERE n.part_no IS NULL OR o.part_no IS NULL "
    "OR trim(o.nomenclature) IS DISTINCT FROM trim(n.nomenclature) "
    "OR upper(o.mfgr) IS DISTINCT FROM upper(n.mfgr) "
    "OR CAST(round(CAST(CAST(o.criticality AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) IS DISTINCT FROM "
    "CAST(round(CAST(CAST(n.criticality AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) OR ",
)


def part_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part master sync change set."""
    old, new = sides(spark, data_dir)
    return d.diff(old, new, SYNC_SPEC)


def sync_part_master(spark: SparkSession, master: DataFrame, staged: DataFrame, master_root: str):
    """One part master sync round: diff live rows, write changes, their counts and a new master version.

    Returns (changes, counts row, new master path).
    """
    old = p.live(master).drop("action_code")
    changes = d.diff(old, staged, SYNC_SPEC)
    changes_path = write_version(changes, f"{master_root}_changes")
    stored = spark.read.parquet(changes_path)
    counts_path = f"{changes_path}_counts"
    d.change_counts(stored).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path).first()
    new_master = apply_ops.apply_changes(master, stored, KEY, soft_delete="action_code")
    return stored, counts, write_version(new_master, master_root)


def part_master_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored part master to staging and write the new master; return the changes."""
    master = read_table(spark, data_dir, "part_master")
    staged = read_table(spark, data_dir, "spare_part")
    changes, _, _ = sync_part_master(spark, master, staged, f"{run_dir(spark, 'part_master_sync')}/part_master")
    return changes


def sync_until_quiet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the part master sync against its own output until a round changes nothing.

    Each round's master is a new version. Only the per-round counts reach the
    driver. Raises if a round changes as much as the one before, which means that
    the changes do not settle.
    """
    staged = read_table(spark, data_dir, "spare_part")
    root = f"{run_dir(spark, 'sync_until_quiet')}/part_master"
    master = read_table(spark, data_dir, "part_master")
    rounds: list[tuple] = []
    while True:
        _, counts, path = sync_part_master(spark, master, staged, root)
        found = (counts.inserted, counts.updated, counts.deleted)
        if rounds and any(found) and found == rounds[-1][1:]:
            raise RuntimeError(f"the part master sync does not settle: round {len(rounds) + 1} repeats {found}")
        rounds.append((len(rounds) + 1, *found))
        if not any(found):
            return spark.createDataFrame(rounds, "round int, inserted bigint, updated bigint, deleted bigint")
        master = spark.read.parquet(path)


def part_replay_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part master sync changes as replayable SQL statements, also written as text."""
    statements = replay.to_statements(part_changes(spark, data_dir), "part_master", KEY, COLUMNS)
    work = run_dir(spark, "part_replay_script")
    statements.write.parquet(f"{work}/statements")
    stored = spark.read.parquet(f"{work}/statements")
    replay.write_statements(stored, f"{work}/statements_text")
    return stored


PART_INTERFACE = "X_IMP_SPO_PART"
# Change-file columns of the downstream part feed, in file order.
FEED_COLUMNS = [c for c in COLUMNS if c not in ("force_flag", "last_update")] + ["end_date", "action", "batch"]


def staged_as_of(spark: SparkSession, data_dir: str):
    """The date the staged snapshot was taken: its latest load time's date."""
    return read_table(spark, data_dir, "spare_part").agg(F.to_date(F.max("last_update"))).first()[0]


def part_feed_rows(master: DataFrame, staged: DataFrame, as_of) -> DataFrame:
    """Part changes as the downstream system gets them: deletes as end-dated updates, a NULL cost as 0.0."""
    old = p.live(master).select(*staged.columns)
    changes = d.diff(old, staged, FEED_SPEC).withColumn("end_date", F.lit(None).cast("date"))
    ended = end_date_deletes(changes, "end_date", as_of)
    return with_defaults(ended, {"unit_cost": 0.0}).select(*FEED_COLUMNS[:-1], "counted_as")


def spo_part_feed(spark: SparkSession, data_dir: str, work: str, as_of=None, batch: int | None = None,
                  master: DataFrame | None = None, batch_log: DataFrame | None = None, manifest_path: str | None = None,
                  as_records: bool = False):
    """Feed part changes downstream; returns the export (stamped rows, batch, file and log paths).

    ``master`` and ``batch_log`` default to the stored tables. ``as_records`` writes the
    change file that ``imports.import_part_files`` reads.
    """
    if as_of is None:
        as_of = staged_as_of(spark, data_dir)
    if master is None:
        master = read_table(spark, data_dir, "part_master")
    log = batch_log if batch_log is not None else read_table(spark, data_dir, "batch_log")
    return export_changes(
        spark, part_feed_rows(master, read_table(spark, data_dir, "spare_part"), as_of), FEED_COLUMNS, log,
        PART_INTERFACE, work, date_pattern="dd-MMM-yyyy", batch=batch, manifest_path=manifest_path, as_records=as_records,
    )


def spo_part_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the downstream part feed in a fresh run folder; return its stamped rows.

    The run's counts (inserted, updated, end-dated) are written beside the file.
    """
    work = run_dir(spark, "spo_part_feed")
    export = spo_part_feed(spark, data_dir, work)
    c = F.col("counted_as")
    export.rows.agg(
        F.count_if(c == INS).alias("inserted"),
        F.count_if(c == UPD).alias("updated"),
        F.count_if(c == DEL).alias("end_dated"),
    ).write.parquet(f"{work}/counts")
    return export.rows.select(*FEED_COLUMNS)


SPO_PART_FEED_SQL = f"""
WITH c AS ({FEED_DIFF_SQL})
SELECT {", ".join(("COALESCE(unit_cost, 0.0) AS unit_cost" if c == "unit_cost" else c) for c in FEED_COLUMNS[:-3])},
       CASE WHEN action = 'DEL' THEN (SELECT CAST(max(last_update) AS DATE) FROM spare_part) END AS end_date,
       CASE WHEN action = 'DEL' THEN 'UPD' ELSE action END AS action,
       (SELECT max(batch) + 1 FROM batch_log) AS batch
FROM c
"""


def scalar_derived_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part: grouping label, override class, defaulted cost and 4-place criticality."""
    parts = read_table(spark, data_dir, "spare_part")
    return parts.select(
        "part_no",
        concat_skip_nulls(F.col("prime_part_no"), F.lit("_"), F.col("planner_code")).alias("label"),
        F.when(F.col("item_type") == "REP", F.lit("TSL Fixed")).otherwise(F.lit("ROP Fixed")).alias("override_class"),
        F.coalesce(F.col("unit_cost"), F.lit(0.0)).alias("cost"),
        round4(F.col("criticality")).alias("crit4"),
    )


SCALAR_DERIVED_VALUES_SQL = """
SELECT part_no,
       COALESCE(prime_part_no, '') || '_' || COALESCE(planner_code, '') AS label,
       CASE WHEN item_type = 'REP' THEN 'TSL Fixed' ELSE 'ROP Fixed' END AS override_class,
       COALESCE(unit_cost, 0.0) AS cost,
       CAST(round(CAST(CAST(criticality AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DECIMAL(10, 4)) AS crit4
FROM spare_part
"""


# Reference SQL of the rerun: round 1 applies the sync's changes, round 2 finds none.
SYNC_UNTIL_QUIET_SQL = f"""
SELECT CAST(1 AS INTEGER) AS round,
       CAST(COUNT(*) FILTER (WHERE action = 'INS') AS BIGINT) AS inserted,
       CAST(COUNT(*) FILTER (WHERE action = 'UPD') AS BIGINT) AS updated,
       CAST(COUNT(*) FILTER (WHERE action = 'DEL') AS BIGINT) AS deleted
FROM ({PART_SYNC_SQL})
UNION ALL
SELECT CAST(2 AS INTEGER), CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
"""
