"""Bills of materials: which assemblies contain a part, at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators.closure import reachable
from snapsync.sources.tables import read_table


def where_used(docs: DataFrame) -> DataFrame:
    """Each part with every assembly of the same bill of materials that contains it.

    ``docs`` holds planning documents; the upstream system's bills count. A shortage of
    ``included_part`` affects ``part``, which is ``levels`` steps above it.
    """
    steps = docs.where((F.col("doc_type") == "BOM") & (F.col("system") == "AMD"))
    return reachable(steps.withColumnRenamed("name", "bom"), "part", "included_part", within=["bom"])


def bom_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every part, the assemblies that contain it at any depth, to see what a shortage affects."""
    return where_used(read_table(spark, data_dir, "planning_doc"))


# Reference SQL of the assemblies: a recursion that keeps the fewest steps of every pair.
BOM_WHERE_USED_SQL = """
WITH RECURSIVE step AS (
  SELECT DISTINCT name AS bom, part, included_part FROM planning_doc
  WHERE doc_type = 'BOM' AND system = 'AMD' AND part IS NOT NULL AND included_part IS NOT NULL),
reach(bom, part, included_part, levels) USING KEY (bom, part, included_part) AS (
  SELECT *, 1 FROM step
  UNION
  SELECT r.bom, r.part, s.included_part, min(r.levels + 1) AS levels
  FROM reach r JOIN step s ON s.bom = r.bom AND s.part = r.included_part
  LEFT JOIN recurring.reach k ON k.bom = r.bom AND k.part = r.part AND k.included_part = s.included_part
  WHERE k.levels IS NULL OR r.levels + 1 < k.levels
  GROUP BY r.bom, r.part, s.included_part)
SELECT * FROM reach
"""
