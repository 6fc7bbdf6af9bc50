"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.session import checkpointed


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest member of every node's component: columns ``node`` and ``root``.

    Nodes that are the smallest of their component, alone or not, are left out.
    ``links`` are undirected; order, repeats and links of a node to itself do not
    matter, and links with a null end are ignored. Each pass first hangs all larger neighbours of a node on its
    smallest neighbour and then does the same with the smaller ones, so long
    chains shrink by more than half a pass and every component ends as a star
    around its smallest node. A node with very many links meets them in a
    partial aggregation and a join that Spark may split, never in one task. All
    passes keep the links in the shared checkpoint folder.
    """
    known = F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(known)
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = hung.distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpointed(moved.union(least).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
