"""Confirmed requests and their lines, fed downstream as two batches.

Both are rows of ``planning_doc``: line 0 is the request itself, the others are its
lines. One scan pairs the upstream rows with the downstream ones; the request file,
the list of requests to delete and the line file are then written in that order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import diff as d
from snapsync.plans.feeds import Export, export_changes
from snapsync.session import run_dir
from snapsync.sources.tables import read_table
from snapsync.spec import DEL, DiffSpec

REQUEST_INTERFACE = "X_IMP_CONFIRMED_REQUEST"
LINE_INTERFACE = "X_IMP_CONFIRMED_REQUEST_LINE"
LINE_COLUMNS = (
    "location", "part", "proposed_request", "request_date", "due_date", "quantity_ordered", "quantity_received",
    "request_status", "supplier_location", *[f"attribute_{i}" for i in range(1, 9)],
)
KEY = ("name", "line")
SPEC = DiffSpec(
    keys=KEY,
    compare=(),
    compare_when=[(lambda new: new("line") == 0, ("request_type",)), (lambda new: new("line") != 0, LINE_COLUMNS)],
)
COLUMNS = ("record", "sink", "action", "confirmed_request", "line", "request_type", *LINE_COLUMNS, "batch")


def request_changes(docs: DataFrame) -> DataFrame:
    """Changed requests and lines; a deleted request goes to the sink ``deletes``, all else to ``feed``."""
    system = F.col("system")
    is_new = F.when(system == "AMD", True).when(system == "SPO", False)
    columns = [*KEY, "request_type", *LINE_COLUMNS]
    pairs = d.side_by_side(docs.where("doc_type = 'REQUEST'"), is_new, SPEC, columns)
    is_request = F.col("line") == 0
    changes = d.changes_in(pairs, columns, SPEC).select(
        F.when(is_request, "REQUEST").otherwise("LINE").alias("record"),
        F.when(is_request & (F.col("action") == DEL), "deletes").otherwise("feed").alias("sink"),
        "action",
        F.col("name").alias("confirmed_request"),
        F.when(~is_request, F.col("line")).alias("line"),
        F.when(is_request, F.col("request_type")).alias("request_type"),
        *[F.when(~is_request, F.col(c)).alias(c) for c in LINE_COLUMNS],
    )
    return changes


@dataclass(frozen=True)
class RequestFeed:
    """Every change with its sink and batch, and the two exports by interface."""

    rows: DataFrame
    exports: dict[str, Export]


def run_request_feed(spark: SparkSession, docs: DataFrame, batch_log: DataFrame, work: str, manifest_path: str | None = None) -> RequestFeed:
    """Publish the changed requests, then the requests to delete, then the changed lines.

    Each file has its own batch, recorded once the file is complete, so a run that
    fails in between leaves no batch for the file it lacks.
    """
    manifest_path = manifest_path or f"{work}/batch_log"
    request_changes(docs).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    feed = changes.where("sink = 'feed'")

    def export(record: str, interface: str, columns: list[str]) -> Export:
        rows = feed.where(F.col("record") == record)
        columns = ["confirmed_request", *columns, "action", "batch"]
        return export_changes(
            spark, rows, columns, batch_log, interface, f"{work}/{record.lower()}s", date_pattern="dd-MMM-yyyy", manifest_path=manifest_path
        )

    requests = export("REQUEST", REQUEST_INTERFACE, ["request_type"])
    deletes = changes.where("sink = 'deletes'")
    deletes.select("confirmed_request").write.text(f"{work}/requests_to_delete")
    lines = export("LINE", LINE_INTERFACE, ["line", *LINE_COLUMNS])
    unsent = deletes.withColumn("batch", F.lit(None).cast("bigint"))
    rows = requests.rows.unionByName(lines.rows).unionByName(unsent).select(*COLUMNS)
    return RequestFeed(rows, {REQUEST_INTERFACE: requests, LINE_INTERFACE: lines})


def confirmed_request_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed changed confirmed requests and their lines downstream; return every change with its sink and batch."""
    docs, log = (read_table(spark, data_dir, t) for t in ("planning_doc", "batch_log"))
    return run_request_feed(spark, docs, log, run_dir(spark, "confirmed_request_feed")).rows


_IMAGES = ", ".join(f"CASE WHEN n.name IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in (*KEY, "request_type", *LINE_COLUMNS))
_DIFFERENT = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in LINE_COLUMNS)
_BATCH = "(SELECT max(batch) FROM batch_log)"
# Reference SQL of the changed requests and lines.
CONFIRMED_REQUEST_FEED_SQL = f"""
WITH r AS (SELECT * FROM planning_doc WHERE doc_type = 'REQUEST'), c AS (
  SELECT CASE WHEN n.name IS NULL THEN 'DEL' WHEN o.name IS NULL THEN 'INS' ELSE 'UPD' END AS action, {_IMAGES}
  FROM (FROM r WHERE system = 'SPO') o FULL OUTER JOIN (FROM r WHERE system = 'AMD') n ON o.name = n.name AND o.line = n.line
  WHERE n.name IS NULL OR o.name IS NULL OR (n.line = 0 AND o.request_type IS DISTINCT FROM n.request_type)
     OR (n.line <> 0 AND ({_DIFFERENT})))
SELECT 'REQUEST' AS record, CASE action WHEN 'DEL' THEN 'deletes' ELSE 'feed' END AS sink, action, name AS confirmed_request,
       CAST(NULL AS INTEGER) AS line, request_type, {", ".join(f"NULL AS {c}" for c in LINE_COLUMNS)},
       CASE action WHEN 'DEL' THEN NULL ELSE {_BATCH} + 1 END AS batch
FROM c WHERE line = 0
UNION ALL
SELECT 'LINE', 'feed', action, name, line, NULL, {", ".join(LINE_COLUMNS)}, {_BATCH} + 2 FROM c WHERE line <> 0
"""
