"""Site map jobs over ``site_loc`` (site id to planning location)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync.operators import prepare as p
from snapsync.sources.tables import read_table

# Planning-location prefixes of repair sites: RSP sites and depots.
REPAIR_PREFIXES = ("R", "II")


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair sites: planning location starts with R or II (case-sensitive)."""
    return p.with_prefix(read_table(spark, data_dir, "site_loc"), "spo_location", REPAIR_PREFIXES)


FILTER_PREFIX_SQL = "SELECT * FROM site_loc WHERE spo_location LIKE 'R%' OR spo_location LIKE 'II%'"
