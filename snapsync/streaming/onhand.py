"""Running on-hand sums per part and site while staged detail streams in.

A streaming aggregation keeps one state row per (part_no, loc_sid); Spark
combines each micro-batch's rows per key in the tasks before the shuffle, so a
hot part costs one partial sum per task and batch. Each batch's changed sums
are written to the sink folder of that batch; a rerun of a batch after a
restart overwrites its own folder, so nothing is counted twice. The current
sums are the latest batch's value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsync.operators import prepare as p
from snapsync.plans.onhand import KEYS
from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import read_current, write_version
from snapsync.streaming import reconcile as r


def detail_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed staged detail as a stream, with its declared schema."""
    return r.read_landing(spark, landing, SCHEMAS["onhand_detail"], files_per_trigger)


def running_sums(detail: DataFrame) -> DataFrame:
    """Live detail with a site, summed per (part_no, loc_sid); NULL quantities are skipped."""
    rows = p.live(detail).filter(F.col("loc_sid").isNotNull())
    return p.summarize(rows, KEYS, {"sum_inv_qty": "inv_qty"})


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent;
        # the folder name becomes the batch_id column when the sink is read.
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def start_running_sums(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit each batch's updated sums to ``sink``, one folder per batch."""
    writer = (
        running_sums(detail_stream(spark, landing, files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sums(spark: SparkSession, sink: str, snapshots: str | None = None) -> DataFrame:
    """The latest emitted sum per key: part_no, loc_sid, sum_inv_qty.

    With ``snapshots``, the latest compacted snapshot is read with only the
    batches after it (the ``batch_id`` filter prunes older batch folders), so
    the cost follows the recent updates, not the whole history. Written as a
    ``max_by`` aggregation, so each task reduces its rows before the shuffle.
    """
    updates = spark.read.parquet(sink).select(*KEYS, "sum_inv_qty", "batch_id")
    base = read_current(spark, snapshots) if snapshots else None
    if base is not None:
        upto = base.agg(F.max("upto_batch")).first()[0]
        updates = updates.filter(F.col("batch_id") > F.lit(upto)).unionByName(
            base.select(*KEYS, "sum_inv_qty", F.col("upto_batch").alias("batch_id"))
        )
    latest = updates.groupBy(*KEYS).agg(F.max_by(F.struct("sum_inv_qty"), F.col("batch_id")).alias("__last"))
    return latest.select(*KEYS, F.col("__last.sum_inv_qty").alias("sum_inv_qty"))


def compact_sums(spark: SparkSession, sink: str, snapshots: str) -> str:
    """Save the current sums as a new snapshot version tagged with the last batch it covers.

    Nothing is removed: older batch folders and snapshots stay readable, and
    readers given ``snapshots`` skip the batches a snapshot already holds.
    """
    last = spark.read.parquet(sink).agg(F.max("batch_id")).first()[0]
    current = current_sums(spark, sink, snapshots).withColumn("upto_batch", F.lit(last).cast("bigint"))
    return write_version(current, snapshots)
