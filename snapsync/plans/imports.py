"""Importing the part feed's change files into the parts held downstream.

The held parts are a versioned table. Each part names the batch that it came from, so
the table itself says which batches it has taken, and a run that was stopped goes on
where the last complete version ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsync.operators import apply as apply_ops
from snapsync.operators import prepare as p
from snapsync.plans.parts import FEED_COLUMNS, KEY, OLD_PARTS_SQL, PART_INTERFACE, spo_part_feed
from snapsync.session import run_dir
from snapsync.sources.batches import all_batches
from snapsync.sources.change_file import read_records
from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import _fs, read_current, read_table, write_version
from snapsync.spec import INS, UPD

HELD = FEED_COLUMNS[: FEED_COLUMNS.index("end_date")]
_TYPES = {f.name: f.dataType for f in SCHEMAS["spare_part"].fields}
_TYPES |= {"end_date": T.DateType(), "action": T.StringType(), "batch": T.LongType()}
RECORD = T.StructType([T.StructField(c, _TYPES[c]) for c in FEED_COLUMNS])
AS_OF = dt.date(2026, 7, 1)


def waiting_batches(spark: SparkSession, files: str, after: int | None) -> list[int]:
    """Numbers of the change files in folder ``files`` behind batch ``after``, ascending."""
    fs, path = _fs(spark, files)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    numbers = sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))
    return [n for n in numbers if after is None or n > after]


def hold_parts(parts: DataFrame, root: str) -> None:
    """Begin the table at ``root`` with parts that came from no batch."""
    write_version(parts.select(*HELD, F.lit(None).cast("date").alias("end_date"), F.lit(None).cast("long").alias("loaded_batch")), root)


def import_part_files(spark: SparkSession, files: str, batch_log: DataFrame, root: str) -> list[tuple[int, str, int, int, int]]:
    """Load the waiting change files into the parts held at ``root``, in the order of their batches.

    A line replaces all values of the held part with its number or adds a part; others stay
    as they are. A file without a row in ``batch_log`` is not complete, and one with a damaged
    line or a part on two lines is refused whole. Either ends the run, since later
    files build on it. Returns for each file looked at its batch, what became of it
    ('imported', 'unlogged' or 'damaged'), and the parts added, replaced and end-dated.
    """
    held = read_current(spark, root)
    if held is None:
        raise ValueError(f"no parts are held at {root}")
    report = []
    for batch in waiting_batches(spark, files, held.agg(F.max("loaded_batch")).first()[0]):
        if batch_log.where((F.col("interface") == PART_INTERFACE) & (F.col("batch") == batch)).isEmpty():
            return [*report, (batch, "unlogged", 0, 0, 0)]
        lines = read_records(spark, f"{files}/batch={batch}", RECORD)
        sound = ~F.col("damaged") & F.col("part_no").isNotNull() & F.col("action").isin(INS, UPD) & (F.col("batch") == batch)
        per_part = lines.groupBy("part_no").agg(F.count(F.lit(1)).alias("n"), F.bool_and(F.coalesce(sound, F.lit(False))).alias("sound"))
        if not per_part.where("n > 1 or not sound").isEmpty():
            return [*report, (batch, "damaged", 0, 0, 0)]
        changes = lines.drop("damaged").withColumnRenamed("batch", "loaded_batch")
        known = changes.select("part_no", "end_date").join(held.select("part_no", F.lit(True).alias("held")), "part_no", "left")
        counts = known.agg(F.count_if(F.col("held").isNull()), F.count_if("held"), F.count_if(F.col("end_date").isNotNull()))
        report.append((batch, "imported", *counts.first()))
        write_version(apply_ops.apply_changes(held, changes, KEY), root)
        held = read_current(spark, root)
    return report


def part_feed_import_job(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Run the part feed, then import its change file; returns the parts held downstream.

    The run's ``report`` has a row for each file.
    """
    work = run_dir(spark, "part_feed_import")
    export = spo_part_feed(spark, data_dir, work, as_of, as_records=True)
    hold_parts(p.live(read_table(spark, data_dir, "part_master")), f"{work}/held")
    report = import_part_files(spark, f"{work}/change_file", all_batches(spark, data_dir, export.manifest_path), f"{work}/held")
    spark.createDataFrame(report, "batch long, outcome string, added long, replaced long, end_dated long").write.parquet(f"{work}/report")
    return read_current(spark, f"{work}/held")


_BODY = [c for c in HELD if c != "part_no"]
_VALUES = ", ".join(f"COALESCE(n.{c}, 0.0) AS {c}" if c == "unit_cost" else f"n.{c}" for c in HELD)
_NEXT = "(SELECT max(batch) + 1 FROM batch_log)"
# Reference SQL of the held parts: unchanged ones as stored, changed and new ones as staged, missing ones end-dated.
PART_FEED_IMPORT_SQL = f"""
WITH o AS ({OLD_PARTS_SQL}), same AS (
  SELECT o.part_no FROM o JOIN spare_part n ON o.part_no = n.part_no AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _BODY)})
SELECT {", ".join(HELD)}, NULL::DATE AS end_date, NULL::BIGINT AS loaded_batch FROM o WHERE part_no IN (FROM same)
UNION ALL SELECT {_VALUES}, NULL, {_NEXT} FROM spare_part n WHERE part_no NOT IN (FROM same)
UNION ALL SELECT {_VALUES}, DATE '{AS_OF}', {_NEXT} FROM o n WHERE part_no NOT IN (SELECT part_no FROM spare_part)
"""
