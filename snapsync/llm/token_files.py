"""Token ids in compact files: 64-bit words that each hold as many ids as fit.

The first four bits of a word are its selector, which says how many ids share the
other sixty bits. An id that needs more than thirty bits has a word of its own.
Words belong to blocks of ``BLOCK`` ids, and every block's first word is recorded,
so that a reader decodes all blocks at once and can begin at any of them.

A file is a Parquet file whose rows hold the texts of a stretch of ids in ascending
order: ``docs`` and ``sizes`` (ids per text), ``words``, ``blocks`` (index of each
block's first word), and ``part`` and ``before``, the file's place among all and
the ids that come before the row in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm.tokens import packed_lists, shared_tokenizer, word_token_ids

BLOCK = 256
# Ids per word by selector; each gets an equal share of sixty bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = 60 // COUNTS
_ARROW_FILE = pa.schema(
    [
        ("part", pa.int32()), ("before", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
        ("words", pa.binary()), ("blocks", pa.binary()),
    ]
)
_FILE = "part int, before long, docs array<long>, sizes array<long>, words binary, blocks binary"


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that hold all ids (unsigned 32-bit), and the index of each block's first word.

    Every word takes as many of the block's next ids as fit. All blocks are encoded
    side by side, one word of each at a time.
    """
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[-1], np.uint64)
    padded[: len(ids)] = ids
    # Bits of every id; what lies beyond a block or the last id fits nowhere.
    width = np.full((blocks, BLOCK + COUNTS[-1]), 64, np.uint8)
    bits = (padded[: blocks * BLOCK].astype(np.float64).view(np.uint64) >> np.uint64(52)).astype(np.int64) - 1022
    bits[len(ids) :] = 64
    width[:, :BLOCK] = np.maximum(bits, 0).reshape(blocks, BLOCK)
    best = np.zeros((blocks, BLOCK), np.uint8)
    span = 1
    for selector in range(1, len(COUNTS)):
        count = COUNTS[selector]
        while 2 * span <= count:
            width[:, :-span] = np.maximum(width[:, :-span], width[:, span:])
            span *= 2
        fits = np.maximum(width[:, :BLOCK], width[:, count - span : count - span + BLOCK]) <= BITS[selector]
        if not fits.any():
            break
        np.copyto(best, np.uint8(selector), where=fits)

    # The chain of words of every block: from each id to the next word's first.
    best = best.reshape(-1)
    at = np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, len(ids))
    steps = []
    while len(at):
        steps.append(at)
        at = at + COUNTS[best[at]]
        more = at < end
        at, end = at[more], end[more]
    first = np.zeros(len(best), bool)
    for at in steps:
        first[at] = True
    first = np.flatnonzero(first)
    selector = best[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.flatnonzero(np.bincount(selector)).tolist():
        mine = np.flatnonzero(selector == s)
        at, packed = first[mine], words[mine]
        for i in range(COUNTS[s]):
            packed |= padded[at + i] << np.uint64(i * BITS[s])
        words[mine] = packed
    return words, np.searchsorted(first, np.arange(blocks) * BLOCK).astype(np.int64)


def decode(words: np.ndarray, blocks: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The ids from ``begin`` to before ``end``, as 32-bit numbers, reading only the blocks that hold them."""
    first, last = begin // BLOCK, -(-end // BLOCK)
    words = words[blocks[first] if first < len(blocks) else len(words) : blocks[last] if last < len(blocks) else len(words)]
    selector = (words >> np.uint64(60)).astype(np.uint8)
    count = COUNTS[selector]
    at = count.cumsum() - count
    out = np.empty(int(count.sum()), np.uint32)
    for s in np.flatnonzero(np.bincount(selector)).tolist():
        mine = np.flatnonzero(selector == s)
        packed, to = words[mine], at[mine]
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for i in range(COUNTS[s]):
            out[to + i] = (packed >> np.uint64(i * BITS[s])) & mask
    return out[begin - first * BLOCK : end - first * BLOCK]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Tokenize whole texts and write their ids to new files under ``path``, in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is
    the path of a tokenizer file for words. ``end_id`` follows every text, also a null
    or empty one, which has no other id. Rows without ``doc_id`` come first; rows that
    repeat one are in order of their texts. Fails if ``path`` exists.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, bounds in word_token_ids(batch.column(1), shared.value):
                ids = np.insert(ids, bounds[1:], end_id)
                words, blocks = encode(ids)
                docs = batch.column(0).slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part, "before": before, "docs": docs.to_pylist(), "sizes": np.diff(bounds) + 1,
                            "words": words.tobytes(), "blocks": blocks.tobytes(),
                        }
                    ],
                    schema=_ARROW_FILE,
                )
                before += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, _FILE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every text in the files under ``path``: ``doc_id``, ``start`` (ids of all texts before it) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit numbers.
    """
    files = spark.read.schema(_FILE).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                bounds = np.concatenate(([0], sizes.cumsum()))
                ids = decode(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.int64), 0, int(bounds[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["docs"], pa.int64()), pa.array(np.full(len(sizes), row["part"], np.int32)),
                        pa.array(row["before"] + bounds[:-1]),
                        packed_lists(ids, bounds),
                    ],
                    names=["doc_id", "part", "start", "ids"],
                )

    texts = files.mapInArrow(run, "doc_id long, part int, start long, ids binary")
    ends = files.groupBy("part").agg(F.max(F.col("before") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = ends.selectExpr("part", "sum(n) over (order by part) - n as files_before")
    return texts.join(before, "part").select("doc_id", (F.col("start") + F.col("files_before")).alias("start"), "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of what ``read_tokens`` returns."""
    size = F.expr("octet_length(ids) div 4").cast("long")
    return tokens.select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
