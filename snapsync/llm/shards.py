"""A uniform shuffle of a corpus into shards of exact size, with DataFrame operations only.

How many rows of each input part go to each shard is drawn first: the counts of
a uniform shuffle follow the multivariate hypergeometric distribution. Given this
matrix of counts, every part deals its rows out in an order of its own, the rows
are exchanged once, and every shard permutes what it got.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.session import checkpointed

# Rows that one task numbers within a part or shard.
NUMBERED_TOGETHER = 1 << 20


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, out of ``good`` and ``bad`` ones without replacement.

    Exact at any population: the probabilities around the mean come from the ratios
    of neighbouring ones, as far out as a double can tell them from nothing.
    """
    least, most = max(0, drawn - bad), min(good, drawn)
    if least == most:
        return least
    total = good + bad
    spread = np.sqrt(drawn * (good / total) * (bad / total) * max(total - drawn, 1) / max(total - 1, 1))
    mean = drawn * good // total
    reach = int(40 * spread + 40)
    k = np.arange(max(least, mean - reach), min(most, mean + reach) + 1, dtype=np.float64)
    # log of P(k + 1) / P(k)
    steps = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    weight = np.concatenate(([0.0], steps.cumsum()))
    chance = np.exp(weight - weight.max()).cumsum()
    return int(k[min(np.searchsorted(chance, rng.random() * chance[-1], "right"), len(k) - 1)])


def communication_matrix(parts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows of every part for every shard, as a uniform shuffle would give them.

    Row sums are ``parts``; column sums differ by one at most.
    """
    rng = np.random.default_rng(seed)
    total = sum(parts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(parts), shards), np.int64)
    for p, rows in enumerate(parts):
        left, rest = rows, sum(room)
        for s in range(shards):
            rest -= room[s]
            matrix[p, s] = hypergeometric(rng, room[s], rest, left)
            left -= matrix[p, s]
            room[s] -= matrix[p, s]
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Assign every row of ``docs`` to a shard and a place in it, uniformly at random.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8; a null text has none),
    ``text_crc32``, ``law`` (``rows``: shard sizes differ by one row at most),
    ``shard``, ``slot`` (from 0 without gaps) and ``grown_shard`` (always null: under
    this law a further shard would deal all rows anew). Rows without an id, repeated
    rows and equal texts are dealt like any others.

    The same rows and seed give the same shuffle as long as the input is split alike.
    Only row counts per part, shard and group of rows reach Spark's driver.
    """
    body = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    # A part is a stretch of an input split, so that one task can number it.
    rows = checkpointed(rows.withColumn("part", F.expr(f"row div {NUMBERED_TOGETHER}")))
    parts = [(r["part"], r["count"]) for r in rows.groupBy("part").count().orderBy("part").collect()]
    if not parts:
        return _shape(rows.withColumns({"shard": F.lit(0), "slot": F.lit(0)}))
    matrix = communication_matrix([n for _, n in parts], shards, seed)
    ends = [{"part": part, "ends": row} for (part, _), row in zip(parts, matrix.cumsum(axis=1).tolist())]
    listed = F.from_json(F.lit(json.dumps(ends)), "array<struct<part: long, ends: array<long>>>")
    ends = docs.sparkSession.range(1).select(F.inline(listed))

    # The part's own order decides which of its rows go where.
    dealt = rows.selectExpr("*", f"row_number() over (partition by part order by xxhash64({seed}, 1, row), row) - 1 as place")
    dealt = dealt.join(ends, "part").withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("place"))))

    # Each shard orders its rows by a second random number; groups of that order are numbered apart.
    groups = max(1, -(-sum(n for _, n in parts) // (shards * NUMBERED_TOGETHER)) * 2)
    dealt = dealt.withColumn("draw", F.xxhash64(F.lit(seed), F.lit(2), F.col("row")))
    dealt = checkpointed(dealt.withColumn("group", F.pmod(F.shiftrightunsigned("draw", 32), F.lit(groups))).drop("ends", "place", "part"))
    counts = dealt.groupBy("shard", "group").count()
    before = counts.selectExpr(
        "shard", "group", "sum(count) over (partition by shard order by group) - count as before"
    )
    placed = dealt.selectExpr("*", "row_number() over (partition by shard, group order by draw, row) - 1 as place").join(before, ["shard", "group"])
    return _shape(placed.withColumn("slot", F.col("before") + F.col("place")))


def _shape(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
