"""Merging what several personnel sources say into the user master, column by column.

A source *says* a value of a column about a person. What it says anew, against its
last run, and what differs from the stored value is an *offer*. One offered value
replaces the stored one; several contradict each other and leave it as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import apply as apply_ops
from snapsync.operators import prepare as p
from snapsync.plans.people import COUNTS_SQL, KEY, OLD_USERS_SQL, USER_COLUMNS, counts_as_user
from snapsync.session import run_dir
from snapsync.sources.tables import read_table, write_version
from snapsync.spec import INS, UPD

# Columns that sources may offer, in the order in which conflicts name them.
MERGED = USER_COLUMNS[1:]
SAID = ("person_id", "source_system", "column_name", "value")


def _by_column(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for each column of ``rows`` that is merged: ``column_name`` and ``value``."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MERGED])
    return rows.select(*keys, F.inline(entries))


def _new_offers(said: DataFrame, before: DataFrame | None, users: DataFrame) -> DataFrame:
    """What is said anew and differs from the stored value, which comes along as ``stored``."""
    if before is not None:
        a, b = said.alias("a"), before.alias("b")
        said = a.join(b, reduce(lambda x, y: x & y, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SAID]), "left_anti")
    offers = said.join(users.select("person_id", F.struct(*MERGED).alias("stored")), "person_id", "left")
    held = reduce(lambda rest, c: F.when(F.col("column_name") == c, F.col(f"stored.{c}")).otherwise(rest), MERGED, F.lit(None))
    return offers.withColumn("stored", held).where("not value <=> stored")


def _merged_people(offers: DataFrame, users: DataFrame) -> DataFrame:
    """One row per person with an offer: ``action``, the merged values and ``conflicts``.

    Each column's offers are reduced to their least and greatest value and whether one of
    them is NULL, which tells one value from several without gathering them.
    """
    sums: list[Column] = []
    for c in MERGED:
        here = F.col("column_name") == c
        value = F.when(here, F.col("value"))
        sums += [F.min(value).alias(f"low_{c}"), F.max(value).alias(f"high_{c}"), F.max(here & F.col("value").isNull()).alias(f"null_{c}")]
    people = offers.groupBy("person_id").agg(*sums)
    people = people.join(users.select("person_id", F.struct(*MERGED).alias("stored")), "person_id", "left")

    low = lambda c: F.col(f"low_{c}")
    conflict = {c: F.coalesce((low(c) != F.col(f"high_{c}")) | (low(c).isNotNull() & F.col(f"null_{c}")), F.lit(False)) for c in MERGED}
    replaced = {c: (low(c).isNotNull() | F.col(f"null_{c}")) & ~conflict[c] for c in MERGED}
    either = lambda terms: reduce(lambda a, b: a | b, terms.values())
    new = F.col("stored").isNull()
    action = F.when(new & ~either(conflict), F.lit(INS)).when(~new & either(replaced), F.lit(UPD))
    names = F.concat_ws(",", *[F.when(conflict[c], F.lit(c)) for c in MERGED])
    merged = [F.when(replaced[c], low(c)).otherwise(F.col(f"stored.{c}")).alias(c) for c in MERGED]
    return people.select("person_id", action.alias("action"), *merged, F.when(names != "", names).alias("conflicts"))


def run_person_merge(feed: DataFrame, master: DataFrame, work: str, before: DataFrame | None = None) -> DataFrame:
    """Merge the sources' changes into the user master; returns one row per person with an offer.

    ``before`` is the ``said`` table of the last run; without one everything is new. A
    value that a source merely repeats is no offer, so an edit of the master made since
    then stays. Writes

    - ``said``: what each source says now, for the next run,
    - ``people``: the result,
    - ``conflicts``: each contradicted column's stored value, and the offers with their sources,
    - ``user_master``: a new version with the inserted and updated persons, and
    - ``report``: the counts.
    """
    spark = feed.sparkSession
    counted = feed.where(counts_as_user())
    _by_column(counted, "person_id", "source_system").distinct().write.parquet(f"{work}/said")
    users = p.live(master).select(*USER_COLUMNS)
    _new_offers(spark.read.parquet(f"{work}/said"), before, users).write.parquet(f"{work}/offers")
    offers = spark.read.parquet(f"{work}/offers")
    _merged_people(offers, users).write.parquet(f"{work}/people")
    people = spark.read.parquet(f"{work}/people")

    contradicted = people.select("person_id", F.explode(F.split("conflicts", ",")).alias("column_name"))
    offers.join(contradicted, ["person_id", "column_name"]).write.parquet(f"{work}/conflicts")
    changes = people.where("action is not null").drop("conflicts")
    synced = apply_ops.apply_changes(master, changes, KEY, soft_delete="action_code", on_change={"last_update": F.current_timestamp()})
    write_version(synced, f"{work}/user_master")
    people.agg(
        F.count_if(F.col("action") == INS).alias("inserted"),
        F.count_if(F.col("action") == UPD).alias("updated"),
        F.count_if(F.col("conflicts").isNotNull()).alias("in_conflict"),
    ).write.parquet(f"{work}/report")
    return people


def person_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What two personnel sources change in the user master, and where they contradict each other."""
    feed, master = (read_table(spark, data_dir, t) for t in ("person_feed", "user_master"))
    return run_person_merge(feed, master, run_dir(spark, "person_merge"))


def _offers_sql(c: str) -> str:
    return f"""
SELECT f.person_id, '{c}' AS c, count(DISTINCT f.{c}) + max(CASE WHEN f.{c} IS NULL THEN 1 ELSE 0 END) AS n, max(f.{c}) AS v
FROM f LEFT JOIN s ON f.person_id = s.person_id WHERE f.{c} IS DISTINCT FROM s.{c} GROUP BY f.person_id"""


_VALUES = ", ".join(f"CASE WHEN bool_or(c = '{c}' AND n = 1) THEN max(v) FILTER (WHERE c = '{c}') ELSE any_value(s.{c}) END AS {c}" for c in MERGED)
_ORDER = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(MERGED))
# Reference SQL of the merge without an earlier run.
PERSON_MERGE_SQL = f"""
WITH f AS (SELECT * FROM person_feed WHERE {COUNTS_SQL}), s AS ({OLD_USERS_SQL}),
o AS ({" UNION ALL ".join(map(_offers_sql, MERGED))})
SELECT o.person_id, {_VALUES},
       CASE WHEN count(s.person_id) = 0 AND max(n) = 1 THEN 'INS' WHEN count(s.person_id) > 0 AND min(n) = 1 THEN 'UPD' END AS action,
       string_agg(c, ',' ORDER BY CASE c {_ORDER} END) FILTER (WHERE n > 1) AS conflicts
FROM o LEFT JOIN s ON o.person_id = s.person_id GROUP BY o.person_id
"""
