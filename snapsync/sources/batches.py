"""The batch log that runs share: numbers that no two runs can take, and one row per complete export.

Every added row is a small Parquet folder of its own, so runs that finish at the
same time do not write to one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync.sources.schemas import SCHEMAS
from snapsync.sources.tables import path_exists, read_table


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; of several callers at once, one gets True.

    Safe on local disks and on HDFS. An object store without atomic creation can not
    serve as the folder of reservations.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(p.getParent())
    if fs.getUri().getScheme() == "file":
        return jvm.java.io.File(p.toUri().getPath()).createNewFile()
    try:
        fs.create(p, False).close()
    except Exception:
        if fs.exists(p):
            return False
        raise
    return True


def reserve_batch(spark: SparkSession, root: str, at_least: int) -> int:
    """The first batch number from ``at_least`` on that no run has reserved under ``root``.

    A run that fails leaves its number unused, as a database sequence does.
    """
    folder = f"{root.rstrip('/')}_reserved"
    batch = at_least
    if path_exists(spark, folder):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        names = [s.getPath().getName() for s in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]
        batch = max([batch, *[int(n) + 1 for n in names if n.isdigit()]])
    while not create_once(spark, f"{folder}/{batch}"):
        batch += 1
    return batch


def record_batch(row: DataFrame, root: str, batch: int) -> None:
    """Add the row of one complete export to the log under ``root``."""
    row.coalesce(1).write.parquet(f"{root.rstrip('/')}/{batch}")


def added_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows that runs added under ``root``."""
    reader = spark.read.schema(SCHEMAS["batch_log"]).option("recursiveFileLookup", "true")
    return reader.parquet(root) if path_exists(spark, root) else spark.createDataFrame([], SCHEMAS["batch_log"])


def all_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored batch log and what runs added under ``root``."""
    log = read_table(spark, data_dir, "batch_log")
    return log.unionByName(added_batches(spark, root)) if root else log
