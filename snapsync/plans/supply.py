"""Supply jobs: what parts are owed and due at each site, and who plans them.

``supply_doc`` holds requisitions, orders and repairs told apart by ``source``, each
as a stored and a staged copy told apart by ``side``. Quantities are summed at the
documents' own part and site before any lookup, so a busy site is small when joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import apply as apply_ops
from snapsync.operators import diff as d
from snapsync.operators import prepare as p
from snapsync.plans.feeds import Export, export_changes
from snapsync.session import run_dir
from snapsync.sources.tables import read_table, write_version
from snapsync.spec import DEL, INS, UPD, DiffSpec, key_only

SITE = ("part_no", "loc_sid")
# Output column of each source of supply documents.
BALANCES = {"on_order": "on_order", "in_repair": "in_repair", "amd_reqs": "owed"}
BACKORDER_KEY = ("spo_prime_part_no", "spo_location")
BACKORDER_SPEC = DiffSpec(keys=BACKORDER_KEY, compare=("sum_qty",))
USER_PART_KEY = ("spo_user", "part")
USER_PART_INTERFACE = "X_IMP_USER_PART"


def inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each part has at each site: on hand and due in, less what is owed.

    The rows of all sources are stacked and summed in one aggregation, each into its
    own column, so no source multiplies another's rows and a missing one counts as 0.
    """

    def entries(rows: DataFrame, balance: Column, quantity: str, site: str = "loc_sid") -> DataFrame:
        return rows.select("part_no", F.col(site).alias("loc_sid"), balance.alias("balance"), F.col(quantity).cast("double").alias("quantity"))

    transit = read_table(spark, data_dir, "transit_feed").where("source_system = 'GOLD'").distinct()
    supply = p.live(read_table(spark, data_dir, "supply_doc")).where((F.col("side") == "STORED") & F.col("source").isin(list(BALANCES)))
    stacked = entries(p.live(read_table(spark, data_dir, "onhand_master")), F.lit("on_hand"), "sum_inv_qty")
    stacked = stacked.union(entries(transit, F.lit("in_transit"), "quantity", "to_loc_sid"))
    stacked = stacked.union(entries(supply, F.col("source"), "quantity"))
    names = {"on_hand": "on_hand", "in_transit": "in_transit", **BALANCES}
    total = lambda source: F.coalesce(F.sum(F.when(F.col("balance") == source, F.col("quantity"))), F.lit(0.0))
    sums = stacked.groupBy(*SITE).agg(*[total(source).alias(name) for source, name in names.items()])
    return sums.withColumn("position", F.expr("on_hand + in_transit + on_order + in_repair - owed"))


# Reference SQL of the inventory position.
INVENTORY_POSITION_SQL = """
WITH entries AS (
  SELECT part_no, loc_sid, 'on_hand' AS balance, CAST(sum_inv_qty AS DOUBLE) AS quantity
  FROM onhand_master WHERE action_code <> 'D'
  UNION ALL
  SELECT part_no, loc_sid, source, quantity FROM supply_doc WHERE side = 'STORED' AND action_code <> 'D'
  UNION ALL
  SELECT part_no, to_loc_sid, 'in_transit', quantity
  FROM (SELECT DISTINCT * FROM transit_feed WHERE source_system = 'GOLD')
), sums AS (
  SELECT part_no, loc_sid,
         COALESCE(SUM(quantity) FILTER (WHERE balance = 'on_hand'), 0) AS on_hand,
         COALESCE(SUM(quantity) FILTER (WHERE balance = 'in_transit'), 0) AS in_transit,
         COALESCE(SUM(quantity) FILTER (WHERE balance = 'on_order'), 0) AS on_order,
         COALESCE(SUM(quantity) FILTER (WHERE balance = 'in_repair'), 0) AS in_repair,
         COALESCE(SUM(quantity) FILTER (WHERE balance = 'amd_reqs'), 0) AS owed
  FROM entries GROUP BY part_no, loc_sid)
SELECT *, on_hand + in_transit + on_order + in_repair - owed AS position FROM sums
"""


def run_backorder_sync(spark: SparkSession, docs: DataFrame, parts: DataFrame, sites: DataFrame, work: str) -> DataFrame:
    """Sync backorder totals and store under ``work`` what the run found.

    Writes the mapped requisition sums, ``changes``, the new totals (deleted pairs
    stay, coded 'D') and ``report``: requisitions of either side that were dropped
    because their part or site is unknown. Returns the changes.
    """
    counts = (F.col("side") == "STAGED") | ((F.col("side") == "STORED") & (F.col("action_code") != "D"))
    sums = docs.where((F.col("source") == "amd_reqs") & counts).groupBy("side", *SITE)
    sums = sums.agg(F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("requisitions"))
    mapped = p.lookup(sums, sites, on="loc_sid", key="loc_sid", value="spo_location", as_="spo_location", required=False)
    mapped = p.lookup(mapped, parts, on="part_no", key="part_no", value="prime_part_no", as_="spo_prime_part_no", required=False)
    mapped.write.parquet(f"{work}/mapped")
    mapped = spark.read.parquet(f"{work}/mapped")

    known = F.col("spo_prime_part_no").isNotNull() & F.col("spo_location").isNotNull()
    side = lambda name: p.summarize(mapped.where(known & (F.col("side") == name)), BACKORDER_KEY, {"sum_qty": "quantity"})
    d.diff(side("STORED"), side("STAGED"), BACKORDER_SPEC).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    totals = side("STORED").withColumn("action_code", F.lit("A"))
    write_version(apply_ops.apply_changes(totals, changes, BACKORDER_KEY, soft_delete="action_code"), f"{work}/backorders")
    dropped = mapped.where(~known).groupBy("side").agg(F.sum("requisitions").alias("dropped"))
    dropped.write.parquet(f"{work}/report")
    return changes


def backorder_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the quantity owed per prime part and planning location, staged against stored."""
    docs, parts, sites = (read_table(spark, data_dir, t) for t in ("supply_doc", "spare_part", "site_loc"))
    return run_backorder_sync(spark, docs, parts, sites, run_dir(spark, "backorder_sync"))


def _owed_sql(rows: str) -> str:
    return f"""
SELECT s.prime_part_no AS spo_prime_part_no, l.spo_location, SUM(q.quantity) AS sum_qty
FROM supply_doc q JOIN spare_part s ON q.part_no = s.part_no JOIN site_loc l ON q.loc_sid = l.loc_sid
WHERE q.source = 'amd_reqs' AND {rows} AND s.prime_part_no IS NOT NULL AND l.spo_location IS NOT NULL
GROUP BY s.prime_part_no, l.spo_location"""


# Reference SQL of the backorder changes.
BACKORDER_SYNC_SQL = f"""
WITH o AS ({_owed_sql("q.side = 'STORED' AND q.action_code <> 'D'")}), n AS ({_owed_sql("q.side = 'STAGED'")})
SELECT CASE WHEN n.spo_location IS NULL THEN 'DEL' WHEN o.spo_location IS NULL THEN 'INS' ELSE 'UPD' END AS action,
       COALESCE(n.spo_prime_part_no, o.spo_prime_part_no) AS spo_prime_part_no,
       COALESCE(n.spo_location, o.spo_location) AS spo_location,
       CAST(CASE WHEN n.spo_location IS NULL THEN o.sum_qty ELSE n.sum_qty END AS BIGINT) AS sum_qty
FROM o FULL OUTER JOIN n ON o.spo_prime_part_no = n.spo_prime_part_no AND o.spo_location = n.spo_location
WHERE n.spo_location IS NULL OR o.spo_location IS NULL OR o.sum_qty IS DISTINCT FROM n.sum_qty
"""


def run_user_part_feed(
    spark: SparkSession, data_dir: str, work: str, batch_log: DataFrame | None = None, manifest_path: str | None = None
) -> Export:
    """Feed of user-part assignments to add and to remove, written as a stamped change file.

    Assignments stored under a part that is no longer current count as absent, so they
    are never removed and are sent again while the upstream system holds them. The run
    folder also gets a report of the rows read per side and the changes per action.
    """
    held = read_table(spark, data_dir, "user_part")
    side = lambda system: held.where(F.col("system") == system).select(*USER_PART_KEY).distinct()
    old = p.semi(side("SPO"), p.live(read_table(spark, data_dir, "part_master")), {"part": "part_no"})
    read = Observation("user_part_read")
    changes = d.diff(old, side("AMD"), key_only(USER_PART_KEY), observation=read).select(*USER_PART_KEY, "action")
    log = batch_log if batch_log is not None else read_table(spark, data_dir, "batch_log")
    export = export_changes(spark, changes, [*USER_PART_KEY, "action", "batch"], log, USER_PART_INTERFACE, work, manifest_path=manifest_path)
    rows = {name: F.lit(read.get[name]).cast("bigint") for name in ("old_rows", "new_rows")}
    d.change_counts(export.rows).withColumns(rows).write.parquet(f"{work}/report")
    return export


def user_part_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-part assignments to add and to remove downstream, as exported."""
    export = run_user_part_feed(spark, data_dir, run_dir(spark, "user_part_sync"))
    return export.rows.select(*USER_PART_KEY, "action", "batch")


# Reference SQL of the user-part changes.
USER_PART_SYNC_SQL = """
WITH n AS (SELECT DISTINCT spo_user, part FROM user_part WHERE system = 'AMD'),
o AS (SELECT DISTINCT spo_user, part FROM user_part
      WHERE system = 'SPO' AND part IN (SELECT part_no FROM part_master WHERE action_code <> 'D'))
SELECT spo_user, part, action, (SELECT max(batch) + 1 FROM batch_log) AS batch
FROM (SELECT *, 'INS' AS action FROM (FROM n EXCEPT FROM o) UNION ALL SELECT *, 'DEL' FROM (FROM o EXCEPT FROM n))
"""


# Sources of supply documents and, for each, what it compares besides the quantity.
SOURCES = {"amd_reqs": (), "on_order": ("part_no", "due_date"), "in_repair": ("repair_date", "due_date")}
# An order is known by its date, the other documents by their part; either is NULL where it does not count.
SUPPLY_KEY = ("source", "document_no", "loc_sid", "key_date", "key_part")
SUPPLY_BODY = ("part_no", "order_date", "quantity", "repair_date", "due_date")
SUPPLY_SPEC = DiffSpec(
    keys=SUPPLY_KEY,
    compare=("quantity",),
    compare_when=[(lambda new, s=s: new("source") == s, columns) for s, columns in SOURCES.items() if columns],
    normalize={"quantity": lambda c: F.coalesce(c, F.lit(0))},
    null_keys=True,
)


def keyed_supply(docs: DataFrame) -> DataFrame:
    """Supply documents with the columns of their key."""
    order = F.col("source") == "on_order"
    return docs.where(F.col("source").isin(list(SOURCES))).withColumns(
        {"key_date": F.when(order, F.col("order_date")), "key_part": F.when(~order, F.col("part_no"))}
    )


def run_supply_sync(docs: DataFrame, work: str) -> DataFrame:
    """Sync the requisition, on-order and in-repair masters to their staged snapshots.

    All three are paired in one scan of ``docs``. Writes ``changes``, a new version of
    the masters under ``supply`` (one folder per source; deleted documents stay, coded
    'D', returning ones are live again) and ``report`` with the changes per source.
    """
    spark = docs.sparkSession
    docs = keyed_supply(docs)
    counts = F.when(F.col("side") == "STAGED", True).when((F.col("side") == "STORED") & (F.col("action_code") != "D"), False)
    columns = [*SUPPLY_KEY, *SUPPLY_BODY]
    d.changes_in(d.side_by_side(docs, counts, SUPPLY_SPEC, columns), columns, SUPPLY_SPEC).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")

    masters = docs.where("side = 'STORED'").drop("side")
    synced = apply_ops.apply_changes(masters, changes, SUPPLY_KEY, soft_delete="action_code", null_keys=True)
    write_version(synced.drop("key_date", "key_part"), f"{work}/supply", partition_by=("source",))
    count = lambda source, action: F.count_if((F.col("source") == source) & (F.col("action") == action)).alias(action)
    found = [F.struct(F.lit(s).alias("source"), *[count(s, a) for a in (INS, UPD, DEL)]) for s in SOURCES]
    changes.agg(F.array(*found).alias("found")).select(F.inline("found")).write.parquet(f"{work}/report")
    return changes


def supply_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of requisitions, orders and repairs, staged against stored, after syncing all three masters."""
    changes = run_supply_sync(read_table(spark, data_dir, "supply_doc"), run_dir(spark, "supply_sync"))
    due = F.when(F.col("source") != "amd_reqs", F.col("due_date")).alias("due_date")
    return changes.select(
        F.col("source").alias("job"), "action", "document_no", F.col("key_date").alias("order_date"), "part_no", "loc_sid", "quantity", due
    )


def _documents_sql(rows: str) -> str:
    return f"""
SELECT source AS job, document_no, loc_sid, part_no, COALESCE(quantity, 0) AS quantity, repair_date,
       CASE WHEN source = 'on_order' THEN order_date END AS order_date,
       CASE WHEN source <> 'amd_reqs' THEN due_date END AS due_date,
       CASE WHEN source <> 'on_order' THEN part_no END AS key_part
FROM supply_doc WHERE {rows}"""


_SUPPLY_COLUMNS = ("job", "document_no", "order_date", "part_no", "loc_sid", "quantity", "due_date")
# Reference SQL of the supply documents' changes.
SUPPLY_SYNC_SQL = f"""
WITH o AS ({_documents_sql("side = 'STORED' AND action_code <> 'D'")}), n AS ({_documents_sql("side = 'STAGED'")})
SELECT CASE WHEN n.job IS NULL THEN 'DEL' WHEN o.job IS NULL THEN 'INS' ELSE 'UPD' END AS action,
       {", ".join(f"CASE WHEN n.job IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in _SUPPLY_COLUMNS)}
FROM o FULL OUTER JOIN n ON o.job = n.job AND o.document_no = n.document_no AND o.loc_sid = n.loc_sid
  AND o.order_date IS NOT DISTINCT FROM n.order_date AND o.key_part IS NOT DISTINCT FROM n.key_part
WHERE n.job IS NULL OR o.job IS NULL OR o.quantity <> n.quantity
   OR (n.job <> 'amd_reqs' AND o.due_date IS DISTINCT FROM n.due_date)
   OR (n.job = 'on_order' AND o.part_no <> n.part_no)
   OR (n.job = 'in_repair' AND o.repair_date IS DISTINCT FROM n.repair_date)
"""
