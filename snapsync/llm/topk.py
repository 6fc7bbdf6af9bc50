"""Exact top-k search by inner product, with the k-th score located in score histograms.

Queries and candidates are packed into blocks, and every block of queries meets
every block of candidates. A first pass counts each query's scores in a coarse
histogram. The bin that holds its k-th best score is counted again with finer
bins, until a bin is one score wide. A last pass then returns only the scores at
or above the k-th, and equal ones in order of the candidates' ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.session import checkpointed

# Bins of a histogram; each pass narrows the search by this factor.
BINS = 64
# Rows in a block of queries or candidates, and blocks of either kind that a task holds at once.
QUERIES = 1024
CANDIDATES = 4096
TOGETHER = 4
_BLOCK = "size int, ids binary, vectors binary, low binary, need binary"


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, so that inner products are exact whole numbers.

    Null for a vector that is null or has a component that is null, infinite or not a number.
    """
    x = vector.cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.when(sound, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of ``vec_id``, ``vector``, ``low`` and ``need`` in blocks of at most ``rows``, by vector size and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, low, need = (np.asarray(batch.column(i)) for i in (0, 2, 3))
            lists = batch.column(1)
            bounds = np.asarray(lists.offsets).astype(np.int64)
            flat, sizes = np.asarray(lists.values), np.diff(bounds)
            order = np.lexsort((ids, sizes))
            for size in np.unique(sizes).tolist():
                mine = order[sizes[order] == size]
                for at in range(0, len(mine), rows):
                    some = mine[at : at + rows]
                    packed = flat[bounds[some, None] + np.arange(size)].astype(np.float64)
                    columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids[some], packed, low[some], need[some])]
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), *columns], names=["size", "ids", "vectors", "low", "need"])

    return vectors.mapInArrow(run, _BLOCK)


def _cells(asked: DataFrame, found: DataFrame):
    """Blocks of queries and of candidates, dealt so that each pair of blocks meets in one group."""
    rows = max(1, -(-asked.count() // TOGETHER))
    columns = max(1, -(-found.count() // TOGETHER))
    place = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", place(rows).alias("i"), every(columns).alias("j"))
    right = found.select("*", place(columns).alias("j"), every(rows).alias("i"))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))


def _scored(asked: pa.Table, found: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Scores of all pairs of blocks, with the queries' ids, ``low`` and ``need`` and the candidates' ids."""
    for q in asked.to_pylist():
        ids, low, need = (np.frombuffer(q[n], np.int64) for n in ("ids", "low", "need"))
        left = np.frombuffer(q["vectors"], np.float64).reshape(len(ids), q["size"])
        for c in found.to_pylist():
            if c["size"] != q["size"]:
                continue
            others = np.frombuffer(c["ids"], np.int64)
            scores = left @ np.frombuffer(c["vectors"], np.float64).reshape(len(others), c["size"]).T
            first, last = np.searchsorted(others, ids, "left"), np.searchsorted(others, ids, "right")
            for i in np.flatnonzero(last > first):
                scores[i, first[i] : last[i]] = -np.inf
            yield ids, low, need, others, scores


def _counter(width: int):
    def run(asked: pa.Table, found: pa.Table) -> pa.Table:
        ids, bins, counts = [], [], []
        for q, low, _, _, scores in _scored(asked, found):
            at = np.floor((scores - low[:, None]) / width)
            inside = (at >= 0) & (at < BINS)
            places = (np.arange(len(q))[:, None] * BINS + np.where(inside, at, 0).astype(np.int64))[inside]
            table = np.bincount(places, minlength=len(q) * BINS)
            some = np.flatnonzero(table)
            ids.append(q[some // BINS])
            bins.append(some % BINS)
            counts.append(table[some])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return pa.table({"query_id": join(ids), "bin": join(bins), "n": join(counts)})

    return run


def _winners(asked: pa.Table, found: pa.Table) -> pa.Table:
    """Scores above the k-th, and of those equal to it the block's first ones, as many as are still needed."""
    queries, others, values = [], [], []
    for q, low, need, c, scores in _scored(asked, found):
        equal = scores == low[:, None]
        kept = (scores > low[:, None]) | (equal & (equal.cumsum(axis=1) <= need[:, None]))
        i, j = np.nonzero(kept)
        queries.append(q[i])
        others.append(c[j])
        values.append(scores[i, j].astype(np.int64))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.table({"query_id": join(queries), "vec_id": join(others), "score": join(values)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with all other rows of ``vectors``.

    Both frames have ``vec_id`` (long) and ``vector``, whole numbers as doubles (see
    ``fixed_point``) whose inner products stay below 2**53. Rows without an id or a
    vector take no part, and vectors of different sizes do not meet. A query does not
    meet the rows that have its id; of queries that share an id, one counts. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller
    ``vec_id``, repeated candidates each count, and a query with fewer than ``k``
    candidates gets all of them.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = lambda df: df.where(usable).select(F.col("vec_id").cast("long"), "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = [rows(df).agg(F.max(norm)).first()[0] or 0.0 for df in (vectors, queries)]
    bound = int(longest[0] * longest[1]) + 1
    width = 1
    while BINS * width < 2 * bound + 1:
        width *= BINS

    zero = F.lit(0).cast("long")
    found = checkpointed(_blocks(rows(vectors).select("*", zero.alias("low"), zero.alias("need")), CANDIDATES))
    # A query looks for its need-th best score among those from low on.
    state = rows(queries).dropDuplicates(["vec_id"])
    state = checkpointed(state.select("*", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("need")))
    while width:
        asked = checkpointed(_blocks(state, QUERIES))
        counts = _cells(asked, found).applyInArrow(_counter(width), "query_id long, bin long, n long")
        counts = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        counts = counts.selectExpr("*", "sum(n) over (partition by query_id order by bin desc) as reached")
        located = state.join(counts, F.col("vec_id") == F.col("query_id")).where("reached >= need and reached - n < need")
        located = located.select("query_id", "bin", (F.col("reached") - F.col("n")).alias("above"))
        state = state.join(located, F.col("vec_id") == F.col("query_id"), "left").select(
            "vec_id", "vector", (F.col("low") + F.coalesce("bin", zero) * width).alias("low"), (F.col("need") - F.coalesce("above", zero)).alias("need")
        )
        state = checkpointed(state)
        width //= BINS
    best = _cells(checkpointed(_blocks(state, QUERIES)), found).applyInArrow(_winners, "query_id long, vec_id long, score long")
    ranked = best.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
