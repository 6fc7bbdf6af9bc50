"""Location-part override jobs: the upstream system ('AMD') fed to the downstream one ('SPO').

``override_view`` holds both systems' rows. Rows that agree on system, part,
location and type are exact copies (redeliveries), so each side is reduced to
one row per key with ``dropDuplicates`` on the key. That aggregation already
hash-partitions each side by the key, and the diff's join on the same key
reuses it. The feed itself pairs both systems in one scan and one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.functions.scalars import export_value, null_text
from snapsync.operators import apply as apply_ops
from snapsync.operators import diff as d
from snapsync.operators import prepare as p
from snapsync.operators.policies import clamp, end_date_deletes, route_deletes, with_defaults
from snapsync.plans.feeds import Export, export_changes
from snapsync.session import run_dir
from snapsync.sources.batches import added_batches
from snapsync.sources.snapshots import Source, read_snapshot
from snapsync.sources.tables import read_table, write_version
from snapsync.spec import DEL, INS, UPD, DiffSpec

UPSTREAM = "AMD"
DOWNSTREAM = "SPO"
KEY = ("part", "location", "override_type")
COLUMNS = (
    "part", "location", "override_type", "override_user", "quantity",
    "override_reason", "begin_date", "end_date", "last_update",
)
SPEC = DiffSpec(keys=KEY, compare=("override_user", "quantity"))
# Override types whose quantities must not cancel out for a part and location.
FIXED_TYPES = ("TSL Fixed", "ROP Fixed", "ROQ Fixed")
CAP_PARAMETER = "MAX_OVERRIDE_VALUE"
DEFAULT_USER = "SPO"
INTERFACE = "X_IMP_LP_OVERRIDE"
# Change-file columns of the override feed, in file order.
FEED_COLUMNS = (
    "part", "location", "override_type", "override_user", "quantity",
    "override_reason", "begin_date", "end_date", "action", "batch",
)


def system_rows(view: DataFrame, system: str) -> DataFrame:
    """One system's overrides, one row per key (repeats are exact copies)."""
    return view.filter(F.col("system") == F.lit(system)).select(*COLUMNS).dropDuplicates(list(KEY))


def sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(old, new): downstream and upstream overrides."""
    view = read_table(spark, data_dir, "override_view")
    return system_rows(view, DOWNSTREAM), system_rows(view, UPSTREAM)


def override_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic override change set: action then every override column."""
    old, new = sides(spark, data_dir)
    return d.diff(old, new, SPEC)


_SIDE_SQL = "SELECT DISTINCT part, location, override_type, override_user, quantity, override_reason, begin_date, end_date, last_update FROM override_view WHERE system = '{}'"
OLD_SQL = _SIDE_SQL.format(DOWNSTREAM)
NEW_SQL = _SIDE_SQL.format(UPSTREAM)


def _changes_sql(old_sql: str = OLD_SQL, new_sql: str = NEW_SQL, differs: str | None = None) -> str:
    differs = differs or "o.override_user IS DISTINCT FROM n.override_user OR o.quantity IS DISTINCT FROM n.quantity"
    images = ", ".join(f"CASE WHEN n.part IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in COLUMNS)
    return f"""
SELECT CASE WHEN n.part IS NULL THEN 'DEL' WHEN o.part IS NULL THEN 'INS' ELSE 'UPD' END AS action, {images}
FROM ({old_sql}) o FULL OUTER JOIN ({new_sql}) n
  ON o.part = n.part AND o.location = n.location AND o.override_type = n.override_type
WHERE n.part IS NULL OR o.part IS NULL OR {differs}
"""


# Reference SQL of the basic override change set.
OVERRIDE_CHANGES_SQL = _changes_sql()


def compare_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys in both systems whose user or quantity differ null-safely, with both values."""
    old, new = sides(spark, data_dir)
    pairs = d.paired(old, new, SPEC, how="inner")
    return pairs.filter(d.differs(SPEC, COLUMNS)).select(
        *[d.new_col(k).alias(k) for k in KEY],
        d.old_col("override_user").alias("old_user"),
        d.new_col("override_user").alias("new_user"),
        d.old_col("quantity").alias("old_quantity"),
        d.new_col("quantity").alias("new_quantity"),
    )


COMPARE_NULL_SAFE_SQL = f"""
SELECT n.part, n.location, n.override_type, o.override_user AS old_user, n.override_user AS new_user,
       o.quantity AS old_quantity, n.quantity AS new_quantity
FROM ({OLD_SQL}) o JOIN ({NEW_SQL}) n
  ON o.part = n.part AND o.location = n.location AND o.override_type = n.override_type
WHERE o.override_user IS DISTINCT FROM n.override_user OR o.quantity IS DISTINCT FROM n.quantity
"""


def compare_ignore_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates by user or quantity only; carried columns ride along in the new image."""
    old, new = sides(spark, data_dir)
    spec = DiffSpec(keys=KEY, ignore=("override_reason", "begin_date", "end_date", "last_update"))
    return d.updates(old, new, spec)


COMPARE_IGNORE_COLUMNS_SQL = f"SELECT {', '.join(COLUMNS)} FROM ({OVERRIDE_CHANGES_SQL}) WHERE action = 'UPD'"


def compare_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override changes with quantities bound as plain integers: NULL reads as 0 on both sides."""
    old, new = sides(spark, data_dir)
    spec = DiffSpec(keys=KEY, compare=("override_user", "quantity"), normalize={"quantity": lambda c: F.coalesce(c, F.lit(0))})
    return d.diff(old, new, spec).select("action", *KEY, "override_user", "quantity")


COMPARE_COERCED_SQL = f"""
SELECT action, part, location, override_type, override_user, quantity FROM ({_changes_sql(
    OLD_SQL.replace("quantity,", "COALESCE(quantity, 0) AS quantity,"),
    NEW_SQL.replace("quantity,", "COALESCE(quantity, 0) AS quantity,"),
)})
"""


def snapshot_date(spark: SparkSession, data_dir: str):
    """Date of the upstream snapshot: its latest change time's date."""
    view = read_table(spark, data_dir, "override_view")
    return view.filter(F.col("system") == UPSTREAM).agg(F.to_date(F.max("last_update"))).first()[0]


def delete_as_end_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Current overrides: a vanished key is sent as an update ending on ``as_of``, counted as a delete."""
    if as_of is None:
        as_of = snapshot_date(spark, data_dir)
    old, new = sides(spark, data_dir)
    changes = d.diff(p.current(old), p.current(new), SPEC)
    ended = end_date_deletes(changes, "end_date", as_of)
    return ended.select("action", "counted_as", *KEY, "override_user", "quantity", "end_date")


DELETE_AS_END_DATE_SQL = f"""
SELECT CASE WHEN action = 'DEL' THEN 'UPD' ELSE action END AS action, action AS counted_as,
       part, location, override_type, override_user, quantity,
       CASE WHEN action = 'DEL'
            THEN (SELECT CAST(max(last_update) AS DATE) FROM override_view WHERE system = '{UPSTREAM}')
            ELSE end_date END AS end_date
FROM ({_changes_sql(OLD_SQL + " AND end_date IS NULL", NEW_SQL + " AND end_date IS NULL")})
"""


def delete_routing(spark: SparkSession, data_dir: str, mode: str = "separate") -> DataFrame:
    """Override changes tagged with their sink; both sinks are written from one stored change set."""
    work = run_dir(spark, "delete_routing")
    override_changes(spark, data_dir).write.parquet(f"{work}/changes")
    stored = spark.read.parquet(f"{work}/changes")
    routed = route_deletes(stored, mode).select("sink", "action", *KEY, "override_user", "quantity")
    routed.write.partitionBy("sink").parquet(f"{work}/sinks")
    return spark.read.parquet(f"{work}/sinks").select("sink", "action", *KEY, "override_user", "quantity")


DELETE_ROUTING_SQL = f"""
SELECT CASE WHEN action = 'DEL' THEN 'deletes' ELSE 'feed' END AS sink, action,
       part, location, override_type, override_user, quantity
FROM ({OVERRIDE_CHANGES_SQL})
"""


def with_cap(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Attach the configured override cap as ``max_override_value`` (error if missing or NULL)."""
    return p.with_parameter(df, read_table(spark, data_dir, "job_param"), CAP_PARAMETER, as_="max_override_value")


def clamp_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override changes with quantities capped after the diff, flagged where lowered.

    The capped change set is stored once, and the number of capped rows is
    reported beside it.
    """
    capped = clamp(with_cap(spark, data_dir, override_changes(spark, data_dir)), "quantity", F.col("max_override_value"))
    work = run_dir(spark, "clamp_quantity")
    capped.select("action", *KEY, "quantity", "capped").write.parquet(f"{work}/changes")
    stored = spark.read.parquet(f"{work}/changes")
    stored.agg(F.count_if("capped").alias("capped")).write.parquet(f"{work}/report")
    return stored


_CAP_SQL = f"(SELECT value FROM job_param WHERE name = '{CAP_PARAMETER}')"
CLAMP_QUANTITY_SQL = f"""
SELECT action, part, location, override_type,
       CASE WHEN quantity > {_CAP_SQL} THEN {_CAP_SQL} ELSE quantity END AS quantity,
       COALESCE(quantity > {_CAP_SQL}, false) AS capped
FROM ({OVERRIDE_CHANGES_SQL})
"""


def output_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override changes compared on raw values, missing users filled with the default on output."""
    changes = override_changes(spark, data_dir)
    return with_defaults(changes, {"override_user": DEFAULT_USER}).select("action", *KEY, "override_user", "quantity")


OUTPUT_DEFAULTS_SQL = f"""
SELECT action, part, location, override_type, COALESCE(override_user, '{DEFAULT_USER}') AS override_user, quantity
FROM ({OVERRIDE_CHANGES_SQL})
"""


def batch_stamp(spark: SparkSession, data_dir: str, interface: str = INTERFACE, batch: int | None = None) -> DataFrame:
    """Export the override changes under the next batch; return the manifest row appended after it."""
    work = run_dir(spark, "batch_stamp")
    export = export_changes(
        spark, override_changes(spark, data_dir), list(FEED_COLUMNS),
        read_table(spark, data_dir, "batch_log"), interface, work, batch=batch,
    )
    return added_batches(spark, export.manifest_path).select(
        "interface", "batch", "batch_mode", "action", "interface_sequence"
    )


BATCH_STAMP_SQL = f"""
SELECT '{INTERFACE}' AS interface, max(batch) + 1 AS batch, 'Overlay' AS batch_mode, 'INS' AS action,
       max(interface_sequence) + 1 AS interface_sequence
FROM batch_log
"""


def cross_source_diff(spark: SparkSession, old_source: Source, new_source: Source, old_columns: dict,
                      new_columns: dict, old_filter=None, new_filter=None) -> DataFrame:
    """Diff overrides held by two systems, each read from its own source and aligned by name.

    A source is a Parquet path, a catalog table or a database table or query.
    """
    old = read_snapshot(spark, old_source)
    new = read_snapshot(spark, new_source)
    if old_filter is not None:
        old = old.filter(old_filter)
    if new_filter is not None:
        new = new.filter(new_filter)
    old = p.align(old, old_columns).dropDuplicates(list(KEY))
    new = p.align(new, new_columns).dropDuplicates(list(KEY))
    return d.diff(old, new, DiffSpec(keys=KEY, compare=("override_user", "quantity")))


# Column mapping of each system's override source, target name to source column.
OVERRIDE_ALIGNMENT = {c: c for c in COLUMNS if c != "last_update"}


def cross_source_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overrides of the two systems read as two independent sources and diffed."""
    path = f"{data_dir.rstrip('/')}/override_view.parquet"
    return cross_source_diff(
        spark, path, path, OVERRIDE_ALIGNMENT, OVERRIDE_ALIGNMENT,
        old_filter=F.col("system") == DOWNSTREAM, new_filter=F.col("system") == UPSTREAM,
    )


CROSS_SOURCE_DIFF_SQL = f"""
SELECT action, part, location, override_type, override_user, quantity, override_reason, begin_date, end_date
FROM ({OVERRIDE_CHANGES_SQL})
"""


def feed_side(rows: DataFrame) -> DataFrame:
    """Rows of a (part, location) whose fixed-type quantities do not cancel to zero."""
    return p.nonzero_groups(rows, ("part", "location"), "quantity", F.col("override_type").isin(list(FIXED_TYPES)))


def feed_pairs(view: DataFrame) -> DataFrame:
    """Both systems' overrides side by side, without groups that cancel to zero in their system.

    One scan and one shuffle by part and location serve the pairing and both systems'
    sums. A group has at most one pair per override type, so none is large.
    """
    rows = view.repartition("part", "location")
    is_new = F.when(F.col("system") == UPSTREAM, True).when(F.col("system") == DOWNSTREAM, False)
    pairs = d.side_by_side(rows, is_new, SPEC, COLUMNS)
    fixed = F.col("override_type").isin(list(FIXED_TYPES))
    group = Window.partitionBy("part", "location")
    uncancelled = lambda quantity: F.sum(F.when(fixed, quantity)).over(group) != 0
    pairs = pairs.withColumns({
        d.OLD_IN: F.when(uncancelled(d.old_col("quantity")), F.col(d.OLD_IN)),
        d.NEW_IN: F.when(uncancelled(d.new_col("quantity")), F.col(d.NEW_IN)),
    })
    return pairs.where(F.col(d.OLD_IN).isNotNull() | F.col(d.NEW_IN).isNotNull())


def feed_changes(view: DataFrame, cap: int) -> DataFrame:
    """Override feed rows before stamping: diff, cap every action, default the user.

    Keeps ``capped`` and ``defaulted_user`` flags for the run report.
    """
    changes = d.changes_in(feed_pairs(view), COLUMNS, SPEC)
    capped = clamp(changes, "quantity", F.lit(cap).cast("int"))
    flagged = capped.withColumn("defaulted_user", F.col("override_user").isNull())
    shaped = with_defaults(flagged, {"override_user": DEFAULT_USER})
    return shaped.select(*FEED_COLUMNS[:-1], "capped", "defaulted_user")


@dataclass
class FeedRun:
    export: Export
    report: DataFrame


def run_override_feed(spark: SparkSession, data_dir: str, work: str, old: DataFrame | None = None,
                      batch_log: DataFrame | None = None, manifest_path: str | None = None) -> FeedRun:
    """One override feed run: change file written, manifest appended, report counted.

    ``old`` replaces the downstream side (for a rerun against updated rows).
    """
    view = read_table(spark, data_dir, "override_view")
    if old is not None:
        held = old.select(F.lit(DOWNSTREAM).alias("system"), *COLUMNS)
        view = view.where(F.col("system") == UPSTREAM).unionByName(held)
    cap = p.parameter_value(read_table(spark, data_dir, "job_param"), CAP_PARAMETER)
    rows = feed_changes(view, cap)
    log = batch_log if batch_log is not None else read_table(spark, data_dir, "batch_log")
    export = export_changes(spark, rows, list(FEED_COLUMNS), log, INTERFACE, work, manifest_path=manifest_path)
    report = export.rows.agg(
        F.count_if(F.col("action") == INS).alias("inserted"),
        F.count_if(F.col("action") == UPD).alias("updated"),
        F.count_if(F.col("action") == DEL).alias("deleted"),
        F.count_if("capped").alias("capped"),
        F.count_if("defaulted_user").alias("defaulted_user"),
        F.lit(export.batch).cast("bigint").alias("batch"),
    )
    report.write.parquet(f"{work}/report")
    return FeedRun(export, spark.read.parquet(f"{work}/report"))


def override_feed_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export upstream override changes as a batch-stamped change file; return the stamped rows."""
    run = run_override_feed(spark, data_dir, run_dir(spark, "override_feed"))
    return run.export.rows.select(*FEED_COLUMNS)


_FIXED = ", ".join(f"'{t}'" for t in FIXED_TYPES)


def _nonzero_sql(side_sql: str) -> str:
    return f"""
SELECT s.* FROM ({side_sql}) s
WHERE (s.part, s.location) IN (
  SELECT part, location FROM ({side_sql}) g
  GROUP BY part, location
  HAVING SUM(CASE WHEN override_type IN ({_FIXED}) THEN quantity END) IS NOT NULL
     AND SUM(CASE WHEN override_type IN ({_FIXED}) THEN quantity END) <> 0)
"""


OVERRIDE_FEED_SQL = f"""
SELECT part, location, override_type,
       COALESCE(override_user, '{DEFAULT_USER}') AS override_user,
       CASE WHEN quantity > {_CAP_SQL} THEN {_CAP_SQL} ELSE quantity END AS quantity,
       override_reason, begin_date, end_date, action,
       (SELECT max(batch) + 1 FROM batch_log) AS batch
FROM ({_changes_sql(_nonzero_sql(OLD_SQL), _nonzero_sql(NEW_SQL))})
"""


def change_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The override feed's change-file lines, as written to the batch's text output."""
    run = run_override_feed(spark, data_dir, run_dir(spark, "change_file_export"))
    return spark.read.text(run.export.file_path).withColumnRenamed("value", "line")


def _line_sql(source: str) -> str:
    def s(c):
        return f"""COALESCE('"' || replace({c}, '"', '""') || '"', 'null')"""

    def n(c):
        return f"COALESCE(CAST({c} AS VARCHAR), 'null')"

    def dte(c):
        return f"COALESCE(strftime({c}, '%d-%b-%y'), '')"

    parts = [s("part"), s("location"), s("override_type"), s("override_user"), n("quantity"), s("override_reason"),
             dte("begin_date"), dte("end_date"), s("action"), n("batch")]
    sep = " || ', ' || "
    return f"SELECT {sep.join(parts)} AS line FROM ({source})"


CHANGE_FILE_EXPORT_SQL = _line_sql(OVERRIDE_FEED_SQL)


def override_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one override export run did: changes per action, capped rows, defaulted users, batch."""
    return run_override_feed(spark, data_dir, run_dir(spark, "override_report")).report


OVERRIDE_CHANGE_REPORT_SQL = f"""
WITH c AS ({_changes_sql(_nonzero_sql(OLD_SQL), _nonzero_sql(NEW_SQL))})
SELECT CAST(COUNT(*) FILTER (WHERE action = 'INS') AS BIGINT) AS inserted,
       CAST(COUNT(*) FILTER (WHERE action = 'UPD') AS BIGINT) AS updated,
       CAST(COUNT(*) FILTER (WHERE action = 'DEL') AS BIGINT) AS deleted,
       CAST(COUNT(*) FILTER (WHERE quantity > {_CAP_SQL}) AS BIGINT) AS capped,
       CAST(COUNT(*) FILTER (WHERE override_user IS NULL) AS BIGINT) AS defaulted_user,
       (SELECT max(batch) + 1 FROM batch_log) AS batch
FROM c
"""


def apply_feed(downstream: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Downstream overrides after a feed run: emitted images replace or add rows, deletes remove them."""
    changes = feed_rows.select("action", *[c for c in COLUMNS if c in feed_rows.columns])
    return apply_ops.apply_changes(downstream, changes, KEY)


def override_perpetual_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a second feed run resends after the first run's output was applied downstream."""
    work = run_dir(spark, "override_perpetual")
    first = run_override_feed(spark, data_dir, f"{work}/run1")
    old, _ = sides(spark, data_dir)
    applied_path = write_version(apply_feed(old, first.export.rows), f"{work}/downstream")
    downstream = spark.read.parquet(applied_path)
    log = read_table(spark, data_dir, "batch_log").select(
        "interface", "batch", "batch_mode", "action", "interface_sequence"
    ).unionByName(added_batches(spark, first.export.manifest_path).select(
        "interface", "batch", "batch_mode", "action", "interface_sequence"))
    second = run_override_feed(spark, data_dir, f"{work}/run2", old=downstream, batch_log=log)
    return second.export.rows.select(*FEED_COLUMNS[:-1])


def filter_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overrides of both systems with no end date."""
    return p.current(read_table(spark, data_dir, "override_view"))


FILTER_CURRENT_SQL = "SELECT * FROM override_view WHERE end_date IS NULL"


def upstream_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream override rows as stored, repeats kept."""
    view = read_table(spark, data_dir, "override_view")
    return view.filter(F.col("system") == UPSTREAM)


def join_current_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream overrides whose part has a live row in the stored part master."""
    parts = p.live(read_table(spark, data_dir, "part_master"))
    return p.semi(upstream_rows(spark, data_dir), parts, {"part": "part_no"})


JOIN_CURRENT_PARENT_SQL = f"""
SELECT * FROM override_view v WHERE system = '{UPSTREAM}'
  AND EXISTS (SELECT 1 FROM part_master m WHERE m.part_no = v.part AND m.action_code <> 'D')
"""


def join_exists_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every override of a (system, part, location) whose fixed-type quantities do not cancel."""
    group = ["system", "part", "location"]
    view = read_table(spark, data_dir, "override_view").repartition(*group).dropDuplicates(["system", *KEY])
    # A group has one row per override type at most, so its sum needs no join back.
    fixed = F.when(F.col("override_type").isin(list(FIXED_TYPES)), F.col("quantity"))
    return view.withColumn("fixed", F.sum(fixed).over(Window.partitionBy(*group))).where("fixed <> 0").drop("fixed")


JOIN_EXISTS_NONZERO_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM override_view)
SELECT * FROM v WHERE (system, part, location) IN (
  SELECT system, part, location FROM v GROUP BY system, part, location
  HAVING SUM(CASE WHEN override_type IN ({_FIXED}) THEN quantity END) IS NOT NULL
     AND SUM(CASE WHEN override_type IN ({_FIXED}) THEN quantity END) <> 0)
"""


def join_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream overrides with the configured cap attached."""
    rows = upstream_rows(spark, data_dir).select(*KEY, "quantity")
    return with_cap(spark, data_dir, rows)


JOIN_PARAMETER_SQL = f"""
SELECT part, location, override_type, quantity, {_CAP_SQL} AS max_override_value
FROM override_view WHERE system = '{UPSTREAM}'
"""


def ordered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream overrides in part, location, type order (code point order, NULLs last)."""
    return p.ordered(upstream_rows(spark, data_dir), list(KEY))


ORDERED_SNAPSHOT_SQL = f"SELECT * FROM override_view WHERE system = '{UPSTREAM}'"


def scalar_export_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream override values formatted for the downstream import."""
    rows = upstream_rows(spark, data_dir)
    return rows.select(
        *KEY,
        export_value(F.col("begin_date"), rows.schema["begin_date"].dataType, "dd-MMM-yy").alias("begin_text"),
        export_value(F.col("end_date"), rows.schema["end_date"].dataType, "dd-MMM-yyyy").alias("end_text"),
        null_text(F.col("quantity")).alias("quantity_text"),
        null_text(F.col("override_user")).alias("user_text"),
    )


SCALAR_EXPORT_FORMAT_SQL = f"""
SELECT part, location, override_type,
       COALESCE(strftime(begin_date, '%d-%b-%y'), '') AS begin_text,
       COALESCE(strftime(end_date, '%d-%b-%Y'), '') AS end_text,
       COALESCE(CAST(quantity AS VARCHAR), 'null') AS quantity_text,
       COALESCE(override_user, 'null') AS user_text
FROM override_view WHERE system = '{UPSTREAM}'
"""



def _feed_rows_sql(old_sql: str) -> str:
    return f"""
SELECT part, location, override_type,
       COALESCE(override_user, '{DEFAULT_USER}') AS override_user,
       CASE WHEN quantity > {_CAP_SQL} THEN {_CAP_SQL} ELSE quantity END AS quantity,
       override_reason, begin_date, end_date, action
FROM ({_changes_sql(_nonzero_sql(old_sql), _nonzero_sql(NEW_SQL))})
"""


_FIRST_RUN_SQL = _feed_rows_sql(OLD_SQL)
_DOWNSTREAM_AFTER_FIRST_RUN_SQL = f"""
SELECT o.* FROM ({OLD_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_FIRST_RUN_SQL}) r
                  WHERE r.part = o.part AND r.location = o.location AND r.override_type = o.override_type)
UNION ALL
SELECT part, location, override_type, override_user, quantity, override_reason, begin_date, end_date,
       CAST(NULL AS TIMESTAMP) AS last_update
FROM ({_FIRST_RUN_SQL}) WHERE action IN ('INS', 'UPD')
"""
# Reference SQL: the second feed run against the downstream side with the first run applied.
OVERRIDE_PERPETUAL_UPDATES_SQL = _feed_rows_sql(_DOWNSTREAM_AFTER_FIRST_RUN_SQL)
