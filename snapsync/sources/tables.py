"""Reading snapshot tables and writing versioned tables.

A versioned table is a folder of version folders ``v000001``, ``v000002`` ...
Each version is written completely by Spark (which leaves ``_SUCCESS`` last),
and readers take the highest complete version, so a new master becomes visible
all at once and the version being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapsync.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    """Versions under ``root``, ascending; by default only complete ones."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path.

    The number follows every version folder, complete or left incomplete by a
    failed run, and the write fails if that folder exists, so two writers
    never share a version.
    """
    spark = df.sparkSession
    have = versions(spark, root, complete_only=False)
    path = version_path(root, (have[-1] + 1) if have else 1)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The highest complete version at ``root``, or None if there is none."""
    have = versions(spark, root)
    if not have:
        return None
    return spark.read.parquet(version_path(root, have[-1]))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))
