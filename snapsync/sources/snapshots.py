"""One call to read a snapshot, wherever it is stored.

A source is a Parquet path (a string), a catalog table, or a database table
or query (``JdbcSource``). Each side of a diff may come from a different kind
of source; ``align`` then maps both to one schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapsync.sources import jdbc


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the session's catalog."""

    name: str


Source = str | CatalogTable | jdbc.JdbcSource


def read_snapshot(spark: SparkSession, source: Source, schema: T.StructType | None = None) -> DataFrame:
    """Read a snapshot from a Parquet path, a catalog table or a database.

    ``schema`` declares the Parquet columns instead of taking them from the files.
    """
    if isinstance(source, jdbc.JdbcSource):
        return jdbc.read_snapshot(spark, source)
    if isinstance(source, CatalogTable):
        return spark.table(source.name)
    if isinstance(source, str):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(source)
    raise TypeError(f"unknown snapshot source {source!r}")
