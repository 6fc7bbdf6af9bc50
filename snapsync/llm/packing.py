"""Packing tokenized documents into sequences of fixed capacity by best fit.

Best fit only asks how long items are. Spark counts the items of every length,
of which there are at most as many as a sequence has places. From these counts
follows which ranges of sequences take how many items of each length, and every
item finds its place by its number among the items of its length. So the same few
steps pack any number of documents, however long or short they are.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.llm.tokens import shared_tokenizer, word_token_ids
from snapsync.session import checkpointed

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token counts and checksums of all texts, longer ones cut into pieces of ``capacity`` ids.

    Every text ends with ``end_id``; a null text has no other id. Columns:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the text before the piece),
    ``length`` and ``ids_crc32`` over the ids as little-endian 32-bit numbers.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, bounds in word_token_ids(batch.column(1), shared.value):
                rows, piece, start, length, crc = [], [], [], [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                    whole = ids[a:b].tobytes() + end
                    for n, at in enumerate(range(0, b - a + 1, capacity)):
                        part = whole[4 * at : 4 * (at + capacity)]
                        rows.append(row)
                        piece.append(n)
                        start.append(at)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def _matched(counts: list[tuple[int, int]], capacity: int) -> np.ndarray:
    """Where the items of every length go: best fit, from the longest length to the shortest.

    ``counts`` has a length and its number of items per row, the longest first.
    Sequences with equal gaps are kept as ranges, so the work grows with the number
    of lengths, not of items. Returns a row per range that takes items of one
    length: the number of items placed before, the first sequence, how many items
    each sequence takes and the offset of its first.
    """
    gaps: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in ranges:
                insort(gaps, gap)
            ranges.setdefault(gap, []).append((first, n))

    steps, placed, opened = [], 0, 0
    for length, left in counts:
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                fresh = -(-left // (capacity // length))
                leave(capacity, opened, fresh)
                opened += fresh
            gap = gaps[at]
            first, n = ranges[gap].pop()
            if not ranges[gap]:
                del ranges[gap], gaps[at]
            # The gap that an item leaves is the smallest for the next one, as long as that fits.
            each = min(gap // length, left)
            used = min(n, left // each)
            steps.append((placed, first, each, capacity - gap))
            leave(gap, first + used, n - used)
            leave(gap - each * length, first, used)
            placed, left = placed + each * used, left - each * used
    return np.array(steps, np.int64).reshape(-1, 4)


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Place items in as few sequences of ``capacity`` as best fit can, the longest items first.

    ``items`` has a unique ``doc`` (long) and a ``length`` from 1 to ``capacity``; it
    is read twice and must hold the same rows each time. Returns ``doc``,
    ``sequence_id`` and ``offset``; the items of a sequence follow each other from
    offset 0 without gaps.
    """
    # Items of one length are numbered block by block, so that no task has all of a common length.
    blocks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    items = items.select("doc", "length", F.pmod(F.xxhash64("doc"), F.lit(blocks)).alias("block"))
    sizes = checkpointed(items.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")))
    counts = [tuple(r) for r in sizes.groupBy("length").agg(F.sum("n")).orderBy(F.desc("length")).collect()]
    longer = np.zeros(capacity + 1, np.int64)
    before = 0
    for length, n in counts:
        longer[length], before = before, before + n
    plan = items.sparkSession.sparkContext.broadcast((longer, _matched(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longer, steps = plan.value
        for batch in batches:
            length, rank = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            rank = rank + longer[length]
            placed, first, each, offset = steps[np.searchsorted(steps[:, 0], rank, side="right") - 1].T
            sequence, inside = np.divmod(rank - placed, each)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(first + sequence), pa.array(offset + inside * length)], names=["doc", "sequence_id", "offset"]
            )

    earlier = F.expr("sum(n) over (partition by length order by block) - n")
    numbered = items.withColumn("number", F.expr("row_number() over (partition by length, block order by doc)"))
    ranked = numbered.join(sizes.select("length", "block", earlier.alias("earlier")), ["length", "block"])
    ranked = ranked.select("doc", F.col("length").cast("long"), (F.col("earlier") + F.col("number") - 1).alias("rank"))
    return ranked.mapInArrow(place, "doc long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is the path of a tokenizer file for words. Only texts longer than
    ``capacity`` are cut. Returns a row per piece: the columns of
    ``token_pieces``, ``sequence_id`` and ``offset``, its place there.

    A null or empty text is a piece of one id, the end mark. Rows without
    ``doc_id`` and rows that repeat one are packed like all others. An empty table
    gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity, end_id).withColumn("doc", F.monotonically_increasing_id()))
    places = best_fit(pieces.select("doc", "length"), capacity)
    return pieces.join(places, "doc").drop("doc")
