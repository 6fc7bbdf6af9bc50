"""Exact n-gram Jaccard join of whole texts, grouped into classes of linked documents.

All word n-grams of the corpus have one global order: rarest first, by the power of
two of the number of documents that have them. Two sets that overlap enough must
share an n-gram among their first few in that order, so only documents that share
such an early n-gram are compared. The order is cut into fragments by rarity. The overlap of a pair is counted in every fragment
on its own and the counts are summed per pair, so that neither a very long text
nor a text compared with many others is handled as one piece.

The steps:

1. Each task hashes the n-grams of a chunk of documents and sends every distinct
   one once, packed by hash range, to the task that counts this range. An n-gram
   in a third of all documents so costs one entry per chunk.
2. The counting tasks return the n-grams that occur in two documents or more to
   the chunks. Unique n-grams end here; they only add to the size of their sets.
3. Equal sets become one. Those that share an early n-gram are each compared with
   one of them, the one that has it earliest.
4. Sets that share an early n-gram and are not yet connected are compared
   pair by pair, so no link that joins two groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.llm import text as tx
from snapsync.llm.components import components
from snapsync.session import checkpointed

# Marks an entry that several documents of a chunk share; the other bits count them.
SHARED = 1 << 15
_SENT = "part int, chunk long, grams binary, docs binary, meta binary"
_BACK = "chunk long, begin long, grams binary, docs binary, rarity binary, meta binary"
_SETS = (
    "doc_id long, n_shingles long, class binary, alone int, early int, "
    "fragments array<struct<rarity: int, grams: array<long>>>"
)
_FACTORS = np.array([0x8CB92BA72F3D8DD7, 0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64)


def gram_sets(part: tx.Slice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, end to end, and how many each text has.

    A text with fewer than ``words`` words has one: its whole sequence.
    """
    tx.lower_ascii(part.data)
    starts, lengths, first = tx.words(part)
    h = tx.span_hashes(part.data, starts, lengths)

    def combined(n: int) -> np.ndarray:
        out = np.full(max(len(h) - n + 1, 0), n, np.uint64)
        for i in range(n):
            out = tx.mix((out ^ h[i : i + len(out)]) * _FACTORS[i % 4]) if i % 2 else (out ^ h[i : i + len(out)]) * _FACTORS[i % 4]
        return tx.mix(out)

    grams = combined(words)
    short = {n: combined(n) for n in set((first[1:] - first[:-1]).tolist()) if 0 < n < words}
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a : b - words + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(short[b - a][a : a + 1] if b > a else grams[:0])
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the length of the array at the end."""
    if len(ordered) == 0:
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]))


def _pack(*arrays: np.ndarray) -> bytes:
    sizes = np.array([a.nbytes for a in arrays], np.int64)
    return b"".join([sizes.tobytes(), *(a.tobytes() for a in arrays)])


def _unpack(packed: bytes, *kinds: type) -> list[np.ndarray]:
    ends = np.frombuffer(packed, np.int64, len(kinds)).cumsum() + 8 * len(kinds)
    starts = [8 * len(kinds), *ends[:-1].tolist()]
    return [np.frombuffer(packed[a:b], k) for a, b, k in zip(starts, ends.tolist(), kinds)]


def _ranges(parts: int) -> tuple[int, int]:
    """Bits of a hash that are kept, and the width of each of ``parts`` ranges of hashes.

    Within its range, every hash fits into six bytes.
    """
    bits = min(64, 48 + parts.bit_length() - 1)
    return bits, -(-(1 << bits) // parts)


def _squeeze(ordered: np.ndarray, begin: int) -> bytes:
    """Ascending hashes of one range as six-byte differences, the lowest bytes of all first."""
    steps = np.diff(ordered, prepend=np.uint64(begin))
    return steps.view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _spread(squeezed: bytes, begin: int) -> np.ndarray:
    """The hashes that ``_squeeze`` got."""
    steps = np.zeros((len(squeezed) // 6, 8), np.uint8)
    steps[:, :6] = np.frombuffer(squeezed, np.uint8).reshape(6, -1).T
    return steps.view(np.uint64).reshape(-1).cumsum(dtype=np.uint64) + np.uint64(begin)


def _send(words: int, parts: int):
    """Chunks of documents to packed n-grams by hash range."""
    bits, span = _ranges(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0)
            for part in tx.slices(batch.column(1)):
                grams, sizes = gram_sets(part, words)
                digests = b"".join(
                    hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest()
                    for a, b in zip((sizes.cumsum() - sizes).tolist(), sizes.cumsum().tolist())
                )
                docs = np.repeat(np.arange(part.rows, dtype=np.uint16), sizes)
                grams = grams >> np.uint64(64 - bits)
                order = np.argsort(grams)
                grams, docs = grams[order], docs[order]
                runs = _runs(grams)
                count = np.diff(runs)
                several = count > 1
                entry = np.where(several, SHARED | np.minimum(count, SHARED - 1), docs[runs[:-1]] if len(docs) else 0)
                inside = np.repeat(several, count)
                own = ids.slice(part.first, part.rows)
                meta = _pack(
                    np.asarray(own.fill_null(0), np.int64), np.asarray(own.is_null()), sizes,
                    np.frombuffer(digests, np.uint8), grams[inside], docs[inside],
                )
                distinct, entry = grams[runs[:-1]], entry.astype(np.uint16)
                at = np.searchsorted(distinct // np.uint64(span), np.arange(parts + 1, dtype=np.uint64))
                rows = [
                    (p, _squeeze(distinct[a:b], p * span), entry[a:b].tobytes(), None)
                    for p, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist()))
                    if b > a
                ]
                rows.append((chunk % parts, b"", b"", meta))
                part_no, packed, entries, metas = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part_no, pa.int32()), pa.array([chunk] * len(rows), pa.int64()),
                        pa.array(packed, pa.binary()), pa.array(entries, pa.binary()), pa.array(metas, pa.binary()),
                    ],
                    names=["part", "chunk", "grams", "docs", "meta"],
                )
                chunk += 1

    return run


def _count(parts: int):
    """N-grams of one hash range that two documents or more have, returned to their chunks with their rarity."""
    _, span = _ranges(parts)

    def run(table: pa.Table) -> pa.Table:
        begin = table["part"][0].as_py() * span
        chunks = table["chunk"].to_pylist()
        packed = [_spread(x, begin) for x in table["grams"].to_pylist()]
        grams = np.concatenate(packed)
        docs = np.frombuffer(b"".join(table["docs"].to_pylist()), np.uint16)
        source = np.repeat(np.arange(len(chunks)), [len(x) for x in packed])
        order = np.argsort(grams)
        grams, docs, source = grams[order], docs[order], source[order]
        runs = _runs(grams)
        weight = np.where(docs & SHARED, docs & (SHARED - 1), 1).astype(np.int64)
        totals = np.add.reduceat(weight, runs[:-1]) if len(grams) else weight
        # The order of n-grams needs their count only to the power of two.
        rarity = np.repeat(np.frexp(totals.astype(np.float64))[1].astype(np.uint8), np.diff(runs))
        kept = np.flatnonzero(rarity > 1)
        kept = kept[np.argsort(source[kept], kind="stable")]
        grams, docs, rarity = grams[kept], docs[kept], rarity[kept]
        at = np.searchsorted(source[kept], np.arange(len(chunks) + 1)).tolist()
        rows = [
            (chunk, begin, _squeeze(grams[a:b], begin), docs[a:b].tobytes(), rarity[a:b].tobytes(), meta)
            for chunk, meta, a, b in zip(chunks, table["meta"].to_pylist(), at[:-1], at[1:])
            if b > a or meta is not None
        ]
        columns = list(zip(*rows)) or [[]] * 6
        columns[1] = np.array(columns[1], np.uint64).view(np.int64)
        kinds = [pa.int64()] * 2 + [pa.binary()] * 4
        names = ["chunk", "begin", "grams", "docs", "rarity", "meta"]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def _sets(percent: int):
    """A chunk's documents with the n-grams they share with others, in the global order.

    ``alone`` n-grams of a document come before these, and the first ``early`` of these
    can lead to a link. Of documents with equal sets, the first has the n-grams.
    """

    def run(table: pa.Table) -> pa.Table:
        (meta,) = [m for m in table["meta"].to_pylist() if m is not None]
        ids, no_id, sizes, digests, shared_grams, shared_docs = _unpack(
            meta, np.int64, np.bool_, np.int64, np.uint8, np.uint64, np.uint16
        )
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        begins = np.asarray(table["begin"]).view(np.uint64).tolist()
        grams = np.concatenate([_spread(x, begin) for x, begin in zip(table["grams"].to_pylist(), begins)])
        docs, rarity = joined("docs", np.uint16), joined("rarity", np.uint8)
        # An entry of several documents stands for all of them here.
        several = (docs & SHARED) > 0
        order = np.argsort(grams[several])
        known, known_rarity = grams[several][order], rarity[several][order]
        grams = np.concatenate((grams[~several], shared_grams))
        docs = np.concatenate((docs[~several], shared_docs))
        places = np.searchsorted(known, shared_grams)
        rarity = np.concatenate((rarity[~several], known_rarity[places] if len(known) else rarity[:0]))
        order = np.lexsort((grams, rarity, docs))
        grams, docs, rarity = grams[order].view(np.int64), docs[order], rarity[order]
        at = np.searchsorted(docs, np.arange(len(sizes) + 1))
        unique = sizes - np.diff(at)
        early = sizes - (percent * sizes + 99) // 100 + 1
        names = [digests[16 * i : 16 * i + 16].tobytes() for i in range(len(sizes))]
        rows, seen = [], set()
        for i, (a, b, alone, first) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), unique.tolist(), early.tolist())):
            count = fragments = None
            if first > alone and b > a and names[i] not in seen:
                seen.add(names[i])
                count = min(b - a, first - alone)
                cuts = (_runs(rarity[a:b]) + a).tolist()
                fragments = [{"rarity": int(rarity[x]), "grams": grams[x:y]} for x, y in zip(cuts[:-1], cuts[1:])]
            rows.append((count, fragments))
        fragment_kind = pa.list_(pa.struct([("rarity", pa.int32()), ("grams", pa.list_(pa.int64()))]))
        return pa.Table.from_arrays(
            [
                pa.array(ids, mask=no_id), pa.array(sizes),
                pa.array(names, pa.binary()), pa.array(unique.astype(np.int32)),
                pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], fragment_kind),
            ],
            names=["doc_id", "n_shingles", "class", "alone", "early", "fragments"],
        )

    return run


def _possible(n: Column, place: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` n-grams can link if their first common one is at these places."""
    most = F.least(n - place, m - other)
    return (100 + percent) * most >= percent * (n + m)


def _verified(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs that overlap enough: overlaps counted by fragment, then summed per pair."""
    left = fragments.select(F.col("node").alias("a"), "rarity", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("node").alias("b"), "rarity", F.col("grams").alias("grams_b"))
    counts = pairs.join(left, "a").join(right, ["b", "rarity"])
    counts = counts.select("a", "b", "sizes", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    total = counts.groupBy("a", "b", "sizes").agg(F.sum("overlap").alias("overlap"))
    return total.where((100 + percent) * F.col("overlap") >= percent * F.col("sizes")).select("a", "b")


def jaccard_classes(docs: DataFrame, words: int = 5, percent: int = 75, parts: int | None = None) -> DataFrame:
    """Group documents whose sets of word n-grams overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words
    are runs without ASCII white space, with A to Z in lower case. Two documents
    link when ``100 * intersection >= percent * union`` of their sets of distinct
    n-grams of ``words`` words; a shorter text has one n-gram, its whole sequence.
    Returns a row for every row of ``docs``: ``doc_id``, ``n_shingles`` (size of the
    set) and ``component_id``, the smallest ``doc_id`` reachable by links.

    A null or blank text has an empty set and links with nothing. A row without
    ``doc_id`` takes part and gets a row; its component is named by the smallest
    id in it, or null if it has none. Rows that repeat an id are documents of their
    own. ``parts`` is the number of hash ranges, by default eight per shuffle
    partition. The rows of ``docs`` must come in the same order each time they are
    read, as those of a stored table do.

    Set sizes and overlaps are exact but for the chance that two n-grams share a hash;
    hashes have 48 bits and those that tell the ranges apart.
    """
    spark = docs.sparkSession
    parts = parts or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sent = rows.mapInArrow(_send(words, parts), _SENT)
    back = sent.groupBy("part").applyInArrow(_count(parts), _BACK)
    sets = checkpointed(back.groupBy("chunk").applyInArrow(_sets(percent), _SETS))

    # Equal sets count once, under a number.
    shared = sets.where(F.col("early").isNotNull()).select("class", F.col("n_shingles").alias("n"), "alone", "early", "fragments")
    shared = checkpointed(shared.dropDuplicates(["class"]).withColumn("node", F.monotonically_increasing_id()))
    early = F.slice(F.flatten("fragments.grams"), F.lit(1), F.col("early"))
    postings = shared.select("node", F.col("n").cast("int"), "alone", F.posexplode(early).alias("at", "gram"))
    postings = postings.select("node", "n", "gram", (F.col("alone") + F.col("at")).alias("place"))
    fragments = shared.select("node", F.inline("fragments"))

    # Each early n-gram's sets against the one that has it earliest.
    place = F.struct((F.col("place") / F.col("n")).cast("float").alias("share"), "node", "n", "place")
    lists = postings.groupBy("gram").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("sets"), F.min("n").alias("least_n"))
    lists = checkpointed(lists.where("sets > 1"))
    pairs = postings.join(lists, "gram").where(F.col("node") != F.col("first.node"))
    near = _possible(F.col("n"), F.col("place"), F.col("first.n"), F.col("first.place"), percent)
    pairs = checkpointed(_ordered(pairs.where(near), F.col("node"), F.col("first.node"), F.col("n") + F.col("first.n")))
    links = _verified(pairs, fragments, percent)
    roots = components(links)

    # What is still apart although it shares an early n-gram.
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    centres = lists.select("gram", F.col("first.node").alias("centre"), "least_n").join(root_of("centre"), "centre", "left")
    centres = centres.select("gram", "least_n", F.coalesce("centre_root", "centre").alias("centre_root"))
    able = (100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + F.col("least_n"))
    named = postings.join(centres, "gram").where(able).join(root_of("node"), "node", "left")
    named = checkpointed(named.select("gram", "node", "n", "place", F.coalesce("node_root", "node").alias("root"), "centre_root"))
    apart = named.where(F.col("root") != F.col("centre_root")).select(
        "gram", F.col("node").alias("other"), F.col("n").alias("m"), F.col("place").alias("at"), F.col("root").alias("other_root")
    )
    rest = named.join(apart, "gram").where(F.col("root") != F.col("other_root"))
    rest = rest.where(_possible(F.col("n"), F.col("place"), F.col("m"), F.col("at"), percent))
    rest = _ordered(rest, F.col("node"), F.col("other"), F.col("n") + F.col("m")).join(pairs, ["a", "b"], "left_anti")
    rest = checkpointed(rest)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_verified(rest, fragments, percent)))

    # Sets back to documents; a component is named by its smallest document.
    filled = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "class")
    ids = filled.groupBy("class").agg(F.min("doc_id").alias("first_id"))
    linked = shared.select("node", "class").join(roots, "node", "left").join(ids, "class")
    linked = linked.select("class", F.coalesce("root", "node").alias("root"), "first_id")
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    names = ids.join(linked.join(least, "root").select("class", "least_id"), "class", "left")
    names = names.select("class", F.coalesce("least_id", "first_id").alias("component_id"))
    found = filled.join(names, "class").select("doc_id", "n_shingles", "component_id")
    return found.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _ordered(pairs: DataFrame, a: Column, b: Column, sizes: Column) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), sizes.alias("sizes")).distinct()


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of every class of near copies.

    Classes are those of ``jaccard_classes``; the row with the smallest ``doc_id``
    stays. Rows that repeat an id or have none are documents of their own. Columns are
    those of ``docs``.

    Rows are known by a hash of their id and text, so it does not matter in which order
    or split they are read. Should two ids share a hash, their rows all stay.
    """
    known = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = docs.withColumn("__key", known)
    classes = jaccard_classes(rows.select(F.col("__key").alias("doc_id"), "text"), words, percent)
    classes = classes.where("n_shingles > 0").groupBy(F.col("doc_id").alias("__key")).agg(F.min("component_id").alias("class"))
    ids = F.col("doc_id").cast("long")
    held = rows.groupBy("__key").agg(F.min(ids).alias("id"), F.max(ids).alias("last"), F.count(ids).alias("named"), F.count(F.lit(1)).alias("rows"))
    one_id = F.col("id").eqNullSafe(F.col("last")) & F.col("named").isin(0, F.col("rows"))
    classes = checkpointed(classes.join(held.where(one_id), "__key").select("__key", "class", "id", "rows"))
    first = classes.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("without_id"), "id", "__key")).alias("first"))
    first = first.select("first.__key")
    kept = rows.join(classes.join(first, "__key", "left_anti").select("__key"), "__key", "left_anti")
    # What is left of a class may still be one row several times over.
    repeated = classes.where("rows > 1").select("__key")
    once = kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.join(repeated, "__key", "left_anti").union(once).select(*docs.columns)
