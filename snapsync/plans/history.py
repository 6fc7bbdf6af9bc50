"""Part history: every version of each part with the days it was valid.

Each load of a part snapshot writes one version folder of the history table, split by
``state``: the part versions that are open after the load, and those that the load
ended. A load thus reads and writes only open versions, however long the history is,
and becomes visible all at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsync.operators import diff as d
from snapsync.plans.parts import KEY
from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import path_exists, version_path, versions, write_version
from snapsync.spec import DEL, INS, UPD, DiffSpec

SCHEMA = T.StructType([*SCHEMAS["spare_part"].fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
# The load time does not make a new version, nor do the days themselves.
SPEC = DiffSpec(keys=KEY, ignore=("last_update", "valid_from", "valid_to"))


def _rows(spark: SparkSession, root: str, loads: list[int], state: str) -> DataFrame:
    folders = [f"{version_path(root, n)}/state={state}" for n in loads]
    folders = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def part_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all parts; ``valid_to`` is NULL while a version is open."""
    loads = versions(spark, root)
    return _rows(spark, root, loads[-1:], "open").unionByName(_rows(spark, root, loads, "ended"))


def parts_as_of(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The part master as it was on ``day``."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return part_history(spark, root).where(valid).drop("valid_from", "valid_to")


def load_snapshot(parts: DataFrame, root: str, day: dt.date) -> None:
    """Carry the history at ``root`` on with the snapshot of ``day``.

    A part that is new, changed or back begins a version on that day; one that changed
    or is gone ends its open version. ``parts`` must hold each part once. The newest
    snapshot may be loaded again, which changes nothing. An earlier day, or other parts
    for a day that already changed the history, are an error.
    """
    spark = parts.sparkSession
    loads = versions(spark, root)
    held = _rows(spark, root, loads[-1:], "open")
    last = held.select("valid_from").union(_rows(spark, root, loads[-1:], "ended").select("valid_to")).agg(F.max("valid_from")).first()[0]
    staged = parts.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")}).select(*SCHEMA.names)
    pairs = d.paired(held, staged, SPEC).withColumn("change", d.action_column(SPEC, SCHEMA.names))
    if last and day <= last:
        if day < last or not pairs.where("change is not null").isEmpty():
            raise ValueError(f"the history already holds changes of {last}; it can not take a different snapshot of {day}")
        return

    change = F.col("change")
    body = SCHEMA.names[:-1]

    def version(state, column, valid_to):
        return F.struct(state.alias("state"), *[column(c).alias(c) for c in body], valid_to.cast("date").alias("valid_to"))

    ends = change.isin(UPD, DEL)
    before = version(F.when(ends, F.lit("ended")).otherwise(F.lit("open")), d.old_col, F.when(ends, F.lit(day)))
    after = version(F.lit("open"), d.new_col, F.lit(None))
    both = F.array(F.when(F.col(d.OLD_IN).isNotNull(), before), F.when(change.isin(INS, UPD), after))
    write_version(pairs.select(F.inline(F.filter(both, lambda v: v.isNotNull()))), root, partition_by=("state",))


def load_report(history: DataFrame) -> DataFrame:
    """Versions begun and ended by each load that changed something: ``day``, ``begun``, ``ended``."""
    events = F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("valid_to").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )
    days = history.select(F.inline(events)).where("day is not null").groupBy("day")
    return days.agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
