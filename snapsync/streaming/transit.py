"""Streaming in-transit jobs: deduplicate the feed and reconcile its two systems as rows arrive.

The feed carries both systems' messages; a message may be redelivered as an
exact copy within an hour of its event time, and rows arrive up to an hour
after their event time. The watermark delay covers both, so no row is dropped
as late and redelivery state is kept for exactly as long as a copy can come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsync.plans.transit import COLUMNS, NEW_SYSTEM, OLD_SYSTEM, SPEC
from snapsync.sources.schemas import SCHEMAS
from snapsync.streaming import reconcile as r

TIME_COL = "event_ts"
MESSAGE_KEY = ("document_id", "source_system")
# How far behind event time a row or a redelivery may arrive.
ARRIVAL_DELAY = "1 hour"
# Default largest event-time gap between a message's two system versions.
DEFAULT_WINDOW = "2 hours"


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed in-transit feed as a stream, with its declared schema."""
    return r.read_landing(spark, landing, SCHEMAS["transit_feed"], files_per_trigger)


def deduplicated(feed: DataFrame, delay: str = ARRIVAL_DELAY) -> DataFrame:
    """One row per message (document and system); copies within ``delay`` are dropped."""
    return r.drop_redeliveries(feed, MESSAGE_KEY, TIME_COL, delay)


def reconcile(old_feed: DataFrame, new_feed: DataFrame, window: str = DEFAULT_WINDOW, delay: str = ARRIVAL_DELAY) -> DataFrame:
    """Streaming change set of LEGACY (old) against GOLD (new) matched within ``window``.

    Each input is its own stream (its own source and watermark), filtered to
    its system and cleared of redeliveries before the join, so every stateful
    operator gets an eviction watermark of its own.
    """
    old = deduplicated(old_feed.filter(F.col("source_system") == OLD_SYSTEM), delay)
    new = deduplicated(new_feed.filter(F.col("source_system") == NEW_SYSTEM), delay)
    return r.diff_streams(old, new, SPEC, COLUMNS, TIME_COL, window)


def start_reconcile(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    window: str = DEFAULT_WINDOW,
    available_now: bool = True,
    name: str | None = None,
    files_per_trigger: int | None = None,
    new_landing: str | None = None,
) -> StreamingQuery:
    """Run the reconciliation from a landing folder into a sink table.

    The folder is read as two sources, one per system; when the systems land
    in separate folders, give the new system's as ``new_landing`` so each
    source scans only its own deliveries. ``name`` labels the query; active
    queries of one session need distinct names.
    """
    old_feed = feed_stream(spark, landing, files_per_trigger)
    new_feed = feed_stream(spark, new_landing or landing, files_per_trigger)
    return r.start_append(reconcile(old_feed, new_feed, window), sink, checkpoint, available_now, name)


def start_dedupe(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the feed without redeliveries into a sink table."""
    feed = feed_stream(spark, landing, files_per_trigger)
    return r.start_append(deduplicated(feed), sink, checkpoint, available_now, name)
