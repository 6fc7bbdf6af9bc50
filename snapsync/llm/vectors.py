"""Near-duplicate vectors: random hyperplanes find candidates, exact cosines decide.

The signs of a vector's products with a table's random hyperplanes are its bucket
in that table, and similar vectors share a bucket in one of the tables with high
probability. All pairs of a bucket are compared exactly. A pair that meets in
several tables counts in the first one.

Two kinds of crowds need no such comparison. Equal vectors are one vector with a
weight. And vectors within half the linking angle of one of them, the leader of a
crowded bucket, all link with each other. Other large buckets are cut into groups,
and every pair of groups is compared on its own, so no task holds a bucket whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.llm.components import components
from snapsync.session import checkpointed

# Share of the pairs just at the least cosine that some table finds; closer pairs are found more often.
RECALL = 0.97
# Vectors that a bucket holds on average, and that a group of a large bucket holds.
FILL = 16
GROUP = 1024
# A bucket is crowded if it holds more than a group and this share of all vectors,
# so a table has at most a thousand crowded buckets.
CROWDED = 0.001


def tables_needed(cosine: float, bits: int, recall: float) -> int:
    """Tables of ``bits`` hyperplanes that together find the given share of pairs with this cosine."""
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _signatures(v: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Each vector's bucket in every table."""
    planes = np.random.default_rng(1000 * tables + bits).standard_normal((v.shape[1], tables * bits))
    signs = (v @ planes > 0).reshape(len(v), tables, bits)
    return signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def _by_size(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equally long vectors, and these vectors as a matrix."""
    bounds = np.asarray(lists.offsets).astype(np.int64)
    flat, sizes = np.asarray(lists.values), np.diff(bounds)
    for size in np.unique(sizes).tolist():
        mine = np.flatnonzero(sizes == size)
        yield mine, flat[bounds[mine, None] + np.arange(size)]


def _bucketed(tables: int, bits: int, leaders: np.ndarray, half: float):
    """A row for every table: the node's bucket there, and the leader whose crowd it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = np.asarray(batch.column(0))
            for mine, v in _by_size(batch.column(1)):
                crowd = np.full(len(mine), -1)
                if len(leaders) and leaders.shape[1] == v.shape[1]:
                    near = v @ leaders.T >= half
                    crowd = np.where(near.any(axis=1), near.argmax(axis=1), -1)
                sizes = np.full(len(mine) * tables, v.shape[1], np.int32)
                columns = [
                    np.repeat(nodes[mine], tables), np.repeat(crowd, tables).astype(np.int32), sizes,
                    np.tile(np.arange(tables, dtype=np.int32), len(mine)), _signatures(v, tables, bits).reshape(-1),
                ]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["node", "crowd", "size", "tab", "bucket"])

    return run


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of ``n`` indices reaches over the links ``a`` to ``b``, given both ways."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float, tables: int, bits: int):
    """Links among the vectors of each cell (two groups of one bucket), for rows that come sorted by cell."""

    def cell(table: int, node: np.ndarray, crowd: np.ndarray, side: np.ndarray, weight: np.ndarray, v: np.ndarray):
        linked = v @ v.T >= cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        linked &= (crowd[:, None] < 0) | (crowd[:, None] != crowd)
        if side.any():
            linked &= side[:, None] != side
        some = np.flatnonzero(linked.any(axis=1))
        linked, node, weight = linked[np.ix_(some, some)], node[some], weight[some]
        roots = np.arange(len(some))
        a, b = np.nonzero(linked)
        if len(a):
            order = np.argsort(node)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            roots = order[_roots(place[a], place[b], len(node))][place]
        seen = _signatures(v[some], tables, bits)[:, :table]
        for t in range(table):
            linked &= seen[:, t, None] != seen[:, t]
        return node, node[roots], linked @ weight

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []

        def found(rows: pa.Table, last: bool) -> tuple[list, pa.Table]:
            keys = np.stack([np.asarray(rows[c]).astype(np.int64) for c in ("size", "tab", "bucket", "g", "h")])
            cuts = np.concatenate(([0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [rows.num_rows])).tolist()
            columns = [np.asarray(rows[c]) for c in ("node", "crowd", "side", "weight")]
            vectors = rows["vector"].combine_chunks()
            flat = np.asarray(vectors.values if isinstance(vectors, pa.ListArray) else vectors.chunk(0).values)
            begin = np.concatenate(([0], keys[0].cumsum()))
            out = []
            for a, b in zip(cuts[:-1], cuts[1:] if last else cuts[1:-1]):
                if b - a > 1:
                    v = flat[begin[a] : begin[b]].reshape(b - a, -1)
                    links = cell(int(keys[1, a]), *(c[a:b] for c in columns), v)
                    if links:
                        out.append(links)
            return out, rows.slice(cuts[-1] if last else cuts[-2])

        def batch_of(out: list) -> pa.RecordBatch:
            a, b, n = (np.concatenate(x).astype(np.int64) for x in zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], names=["a", "b", "links"])

        for batch in batches:
            if batch.num_rows:
                out, left = found(pa.Table.from_batches([*rest, batch]), False)
                rest = left.combine_chunks().to_batches()
                if out:
                    yield batch_of(out)
        if rest:
            out, _ = found(pa.Table.from_batches(rest), True)
            if out:
                yield batch_of(out)

    return run


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once a row, not again for every component that needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unit_vector(vector: Column) -> Column:
    """``vector`` scaled to length one in double precision.

    Null if it is null, empty, all zero or has a component that is null, infinite or not a number.
    """
    x = vector.cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    most = F.array_max(F.transform(x, lambda v: F.abs(v)))
    x = _with(F.when(sound, most), lambda m: F.when(m > 0, F.transform(x, lambda v: v / m)))
    norm = lambda y: F.sqrt(F.aggregate(y, F.lit(0.0), lambda a, v: a + v * v))
    return _with(x, lambda y: _with(norm(y), lambda n: F.transform(y, lambda v: v / n)))


def near_duplicates(vectors: DataFrame, cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and name their connected components.

    ``vectors`` has ``vec_id`` (long) and ``vector``, as from ``unit_vector``; other columns
    are ignored. Returns a row per row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself included)
    and ``kept``, whether the two ids are the same.

    No pair below ``cosine`` links. Of the pairs just at it the tables find ``recall``,
    of closer ones more, and of equal vectors all. Null vectors, and vectors of
    different sizes, do not link. A row without ``vec_id`` takes no part and has no
    links. Rows that repeat an id link by their own vectors.
    """
    rows = checkpointed(vectors.select(F.col("vec_id").cast("long"), "vector"))
    usable = rows.where("vec_id is not null and vector is not null")
    nodes = checkpointed(usable.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight")))
    nodes = checkpointed(nodes.select(F.monotonically_increasing_id().alias("node"), "first", "weight", "vector"))
    count = nodes.count()
    bits = min(62, max(2, math.ceil(math.log2(max(count, 1) / FILL))))
    tables = tables_needed(cosine, bits, recall)
    half = math.cos(math.acos(cosine) / 2) + 1e-9
    schema = "node long, crowd int, size int, tab int, bucket long"

    # Leaders of the crowded buckets; one within another's crowd is not needed.
    key = ["size", "tab", "bucket"]
    plain = nodes.select("node", "vector").mapInArrow(_bucketed(tables, bits, np.zeros((0, 0)), half), schema)
    crowded = plain.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
    crowded = crowded.where((F.col("n") > GROUP // 2) & (F.col("n") > CROWDED * count)).groupBy("node").agg(F.max("n").alias("n"))
    leaders: list[tuple[int, np.ndarray]] = []
    for r in sorted(nodes.join(crowded, "node").select("node", "vector", "n").collect(), key=lambda r: (-r["n"], r["node"])):
        v = np.array(r["vector"])
        if all(len(v) == len(w) and v @ w < half for _, w in leaders):
            leaders.append((r["node"], v))
    matrix = np.stack([v for _, v in leaders]) if leaders else np.zeros((0, 0))

    placed = checkpointed(nodes.select("node", "vector").mapInArrow(_bucketed(tables, bits, matrix, half), schema))
    # Groups of each bucket: as many of each crowd, and of the rest, as its vectors fill.
    groups = placed.groupBy(*key, "crowd").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.select(*key, "crowd", F.ceil(F.col("n") / GROUP).cast("int").alias("parts"), "n")
    listed = groups.groupBy(*key).agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("crowd", "parts"))).alias("parts")).where("n > 1")
    cells = placed.join(listed, key)
    own = F.struct(F.col("crowd"), F.pmod(F.xxhash64("node"), F.element_at(F.map_from_entries("parts"), F.col("crowd"))).cast("int").alias("part"))
    every = F.flatten(F.transform("parts", lambda p: F.transform(F.sequence(F.lit(0), p["parts"] - 1), lambda i: F.struct(p["crowd"].alias("crowd"), i.alias("part")))))
    cells = cells.select("node", "crowd", *key, own.alias("own"), F.explode(every).alias("other"))
    cells = cells.where((F.col("crowd") < 0) | (F.col("crowd") != F.col("other.crowd")))
    name = lambda s: F.xxhash64(s["crowd"], s["part"])
    cells = cells.select(
        "node", "crowd", *key, F.least(name(F.col("own")), name(F.col("other"))).alias("g"), F.greatest(name(F.col("own")), name(F.col("other"))).alias("h"),
        (F.when(F.col("own") == F.col("other"), 0).when(name(F.col("own")) < name(F.col("other")), 1).otherwise(2)).alias("side"),
    )
    cells = cells.join(nodes.select("node", "weight", "vector"), "node")
    sorted_cells = cells.repartition(*key, "g", "h").sortWithinPartitions(*key, "g", "h")
    found = checkpointed(sorted_cells.mapInArrow(_compare(cosine, tables, bits), "a long, b long, links long"))

    # Crowds: all members link with each other, and hang on the leader.
    names = F.from_json(F.lit("[" + ",".join(str(n) for n, _ in leaders) + "]"), "array<long>")
    members = placed.where("tab = 0 and crowd >= 0").select("node", "crowd", F.get(names, F.col("crowd")).alias("leader"))
    members = checkpointed(members.join(nodes.select("node", "weight"), "node"))
    sizes = members.groupBy("crowd").agg(F.sum("weight").alias("size"))
    inside = members.join(sizes, "crowd").select("node", (F.col("size") - F.col("weight")).alias("links"))
    links = found.select(F.col("a").alias("node"), "links").union(inside).groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("a", "b").union(members.select("node", "leader")))

    named = nodes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(least, "root").select("vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    linked = usable.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where("vec_id is null or vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
