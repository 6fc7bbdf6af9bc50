"""Everything that can be reached over a table of steps, such as parts inside assemblies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.session import checkpointed

# Stored rounds that are folded into one, so that the plan of a deep table stays short.
FOLD = 8


def reachable(steps: DataFrame, start: str, end: str, within: Sequence[str] = (), levels: str = "levels") -> DataFrame:
    """All pairs of nodes joined by one or more steps, with the fewest steps between them.

    ``steps`` has a row for each step from ``start`` to ``end``; steps with a NULL in
    any of the columns are ignored and repeats count once. Steps join only where the
    ``within`` columns are equal. Returns those columns, ``start``, ``end`` and ``levels``.

    Every round extends only the pairs that the last one found by one step and keeps
    those not met before. So the first find of a pair is its shortest, nodes on a
    cycle reach themselves, and the last round finds nothing. Each round is stored.
    """
    within = list(within)
    pair = [*within, start, end]
    steps = checkpointed(steps.select(*pair).dropna().distinct())
    onward = steps.select(*within, F.col(start).alias("__via"), F.col(end).alias("__next"))
    newest = steps.withColumn(levels, F.lit(1))
    found = [newest]
    while not newest.isEmpty():
        further = newest.withColumnRenamed(end, "__via").join(onward, [*within, "__via"])
        further = further.select(*within, start, F.col("__next").alias(end), (F.col(levels) + 1).alias(levels)).distinct()
        known = reduce(DataFrame.union, found)
        newest = checkpointed(further.join(known.select(*pair), pair, "left_anti"))
        found.append(newest)
        if len(found) > FOLD:
            found = [checkpointed(reduce(DataFrame.union, found))]
    return reduce(DataFrame.union, found)
