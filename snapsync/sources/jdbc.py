"""Reading snapshots from a database and pushing change sets into one.

Reads use Spark's JDBC source: a table or a query, a fetch size, and
partitioned reads over a numeric or date column so each task reads its own
range. Writes go through a staging table: the change set is written by the
executors in batches, then one set-based transaction on the Spark driver
merges it into the target by key (delete, update, insert), so the target sees
all of the changes or none of them and a failure stops the run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from snapsync.spec import DEL, INS, UPD


@dataclass(frozen=True)
class JdbcSource:
    """Where and how to read one snapshot.

    Give ``table`` or ``query``. With ``partition_column`` and bounds the read
    is split into ``num_partitions`` ranges; rows outside the bounds still go
    to the first or last range.
    """

    url: str
    table: str | None = None
    query: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = 5000
    partition_column: str | None = None
    lower_bound: int | str | None = None
    upper_bound: int | str | None = None
    num_partitions: int | None = None


def read_snapshot(spark: SparkSession, source: JdbcSource) -> DataFrame:
    """A database table or query as a DataFrame; filters and column lists are pushed to the database."""
    if (source.table is None) == (source.query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", source.url).option("fetchsize", source.fetch_size)
    for k, v in source.properties.items():
        reader = reader.option(k, v)
    if source.table is not None:
        reader = reader.option("dbtable", source.table)
    else:
        if source.partition_column:
            reader = reader.option("dbtable", f"({source.query}) snapshot_query")
        else:
            reader = reader.option("query", source.query)
    if source.partition_column:
        if source.lower_bound is None or source.upper_bound is None or not source.num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", source.partition_column)
            .option("lowerBound", str(source.lower_bound))
            .option("upperBound", str(source.upper_bound))
            .option("numPartitions", source.num_partitions)
        )
    return reader.load()


def merge_statements(target: str, staging: str, keys: Sequence[str], columns: Sequence[str], action: str = "action") -> list[str]:
    """Set-based statements that apply a staged change set to ``target`` by key.

    Deletes and updates remove the stored rows with a staged key first, then
    inserts and updates add the staged rows, so each key ends with the staged
    image or none.
    """
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    cols = ", ".join(columns)
    return [
        f"DELETE FROM {target} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {on} "
        f"AND s.{action} IN ('{DEL}', '{UPD}'))",
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} WHERE {action} IN ('{INS}', '{UPD}')",
    ]


def apply_jdbc(
    changes: DataFrame,
    url: str,
    target: str,
    keys: Sequence[str],
    properties: Mapping[str, str] | None = None,
    staging: str | None = None,
    batch_size: int = 10000,
    column_types: str | None = None,
) -> int:
    """Push a change set into ``target``; returns the number of staged changes.

    The change set is written to a staging table (replaced on each run), then
    the merge runs in one transaction that is rolled back on any error, which
    is raised.
    """
    properties = dict(properties or {})
    staging = staging or f"{target}_changes"
    columns = [c for c in changes.columns if c != "action"]
    writer = changes.write.format("jdbc").option("url", url).option("dbtable", staging).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
    spark = changes.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in merge_statements(target, staging, keys, columns):
                stmt.executeUpdate(sql)
            count = stmt.executeQuery(f"SELECT COUNT(*) FROM {staging}")
            count.next()
            staged = count.getLong(1)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
    return staged
