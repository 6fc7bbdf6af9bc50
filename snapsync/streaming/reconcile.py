"""Reconciling two keyed feeds continuously with Structured Streaming.

Rows land as files in a landing folder (one file per upstream delivery) and
are read with the file stream source. Each side is watermarked on its event
time, redeliveries are dropped with ``dropDuplicatesWithinWatermark`` and the
two sides meet in a stream-stream full outer join on the key with an event-time
bound. A pair whose event times differ by at most the window is matched and
gives an update when a compared column differs; a row left unmatched once the
watermark passes its time plus the window becomes a delete (old side) or an
insert (new side). The time bound and the watermarks let Spark evict each
row's state after roughly window + delay of event time, so state stays
proportional to the rows of that span, not to the whole history.

Results go to a Parquet sink whose commit log, together with the query's
checkpoint, makes a restarted query neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapsync.operators import diff as d
from snapsync.spec import DiffSpec


def read_landing(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder in arrival order.

    ``files_per_trigger`` caps the files of one micro-batch (default: all that
    have landed). A cap of 1 processes deliveries one at a time, so the
    watermark advances between them, as when replaying a stored table.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def drop_redeliveries(stream: DataFrame, keys: Sequence[str], time_col: str, delay: str) -> DataFrame:
    """Keep the first copy of each message; state for a key lasts ``delay`` of event time.

    A redelivery must arrive while the watermark has not passed the first
    copy's event time plus ``delay``.
    """
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(list(keys))


def _side(stream: DataFrame, columns: Sequence[str], time_col: str, prefix: str, marker: str) -> DataFrame:
    cols = [F.col(c).alias(f"{prefix}{c}") for c in columns]
    cols.append(F.col(time_col).alias(f"{prefix}{time_col}"))
    cols.append(F.lit(True).alias(marker))
    return stream.select(*cols)


def diff_streams(
    old: DataFrame,
    new: DataFrame,
    spec: DiffSpec,
    columns: Sequence[str],
    time_col: str,
    window: str,
) -> DataFrame:
    """Streaming change set of two watermarked feeds; ``action`` then ``columns``.

    Both inputs must carry a watermark on ``time_col`` and hold each key at
    most once within the window (drop redeliveries first). Keys match with
    ``=`` and the new row's time must lie within ``window`` of the old row's.
    Output rows: UPD with the new image for a differing matched pair, DEL with
    the old image and INS with the new image for rows left unmatched.
    """
    o = _side(old, columns, time_col, "__o_", d.OLD_IN)
    n = _side(new, columns, time_col, "__n_", d.NEW_IN)
    o_ts, n_ts = F.col(f"__o_{time_col}"), F.col(f"__n_{time_col}")
    bound = F.expr(f"INTERVAL {window}")
    same_key = reduce(lambda a, b: a & b, [d.old_col(k) == d.new_col(k) for k in spec.keys])
    cond = same_key & (n_ts >= o_ts - bound) & (n_ts <= o_ts + bound)
    pairs = o.join(n, cond, "full_outer")
    action = d.action_column(spec, list(columns))
    out = pairs.select(action.alias("action"), *[d.image(c) for c in columns])
    return out.filter(F.col("action").isNotNull())


def start_append(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append a streaming result to a Parquet sink table with exactly-once commits."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed to a Parquet sink (its commit log hides partial writes)."""
    return spark.read.parquet(sink)

