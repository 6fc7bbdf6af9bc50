"""Aligning the tokens of two tokenizers by the bytes they cover.

Which bytes a token covers is a row of a sparse matrix, one for each tokenizer. The
product of the first with the transposed second has an entry wherever two tokens
overlap: these are the links. Where tokens of both end together, a group of tokens
ends; the products of the matrices of tokens and groups give the pairs that share one.

Neither tokenizer looks past a space that follows a solid character, so texts are cut
there and every distinct piece of a slice is aligned once. A worker remembers the tokens of
pieces it has met, so those reach the tokenizers once. How many texts hold a pair of
token ids linked is counted over the whole corpus: slices send their distinct
pairs, and get back the counts for these alone.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.llm import text as tx
from snapsync.llm.bpe import token_labels
from snapsync.llm.tokens import PieceCoder, gather, shared_tokenizer, spaced_pieces
from snapsync.session import checkpointed

# Bytes of text that are aligned at once; only a single longer text exceeds it.
SLICE = 4 << 20
_DOCS = (
    "doc_id long, chunk long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, "
    "pairs array<int>, times array<int>, chunk_a array<int>, chunk_b array<int>, chunk_docs array<int>"
)
_COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Csr:
    """A sparse matrix by rows: where each row's entries begin (one more than rows), their columns and values."""

    begin: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Each entry's row."""
        return np.repeat(np.arange(len(self.begin) - 1), np.diff(self.begin))


def spans(lengths: np.ndarray) -> Csr:
    """The matrix of rows that cover one stretch of columns after the other."""
    ends = np.concatenate(([0], lengths.cumsum()))
    return Csr(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64))


def transposed(m: Csr, columns: int) -> Csr:
    order = np.argsort(m.column, kind="stable")
    begin = np.concatenate(([0], np.bincount(m.column, minlength=columns).cumsum()))
    return Csr(begin, m.rows[order], m.value[order])


def product(a: Csr, b: Csr) -> Csr:
    """``a`` times ``b`` by rows: every entry of a row of ``a`` adds a multiple of one row of ``b``.

    Entries that fall on the same place are summed.
    """
    size = np.diff(b.begin)[a.column]
    ends = size.cumsum()
    at = np.repeat(b.begin[a.column] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    row, column, value = np.repeat(a.rows, size), b.column[at], np.repeat(a.value, size) * b.value[at]
    place = row * (int(b.column.max()) + 1 if len(b.column) else 1) + column
    if (np.diff(place) < 0).any():
        order = np.argsort(place, kind="stable")
        place, row, column, value = place[order], row[order], column[order], value[order]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    summed = np.add.reduceat(value, first) if len(first) else value
    return Csr(np.searchsorted(row[first], np.arange(len(a.begin))), column[first], summed)


@dataclass
class Vocabulary:
    """What every token id of a tokenizer covers: bytes end to end, and where each id's begin and end."""

    data: np.ndarray
    begin: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, labels: dict[int, bytes]) -> Vocabulary:
        known = [labels.get(i, b"") for i in range(max(labels) + 1)]
        length = np.array([len(label) for label in known], np.int64)
        return cls(np.frombuffer(b"".join(known), np.uint8), length.cumsum() - length, length)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens in a row."""
        return gather(self.data, self.begin[ids], self.length[ids])


class ByteTokenizer:
    """A byte-level tokenizer file. Special tokens' names in a text are plain text."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.model.no_truncation()
        self.model.no_padding()
        self.model.encode_special_tokens = True
        self.vocabulary = Vocabulary.of(token_labels(json.loads(tokenizer)))
        self.coder = PieceCoder(self.encode)

    def encode(self, pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.model.encode_batch_fast(pieces, add_special_tokens=False)]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before every text and writes spaces as U+2581."""

    SPACE = "▁"

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        names = self.model.id_to_piece(list(ids))
        if any(self.SPACE in name.lstrip(self.SPACE) for name in names):
            raise ValueError("the model has pieces that reach over a space")
        labels = {i: bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(self.SPACE, " ").encode() for i, n in zip(ids, names)}
        self.vocabulary = Vocabulary.of(labels)
        self.space = self.model.piece_to_id(self.SPACE)
        self.coder = PieceCoder(self.encode)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that begin with a space."""
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return [np.array(ids or [self.space], "<u4").tobytes() for ids in found]


@dataclass
class Aligned:
    """Aligned pieces: counts per piece, the links' token ids by piece, and each piece's groups as text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_shared: np.ndarray
    sound: np.ndarray
    links: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    groups: list[str]


def _sound(data: np.ndarray, ends: np.ndarray, spelled: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each piece's tokens spell its bytes."""
    length = np.diff(ends)
    same = sizes == length
    # Compare the bytes of pieces whose length is right.
    kept = np.repeat(same, sizes)
    wrong = spelled[kept] != data[np.repeat(same, length)]
    piece = np.repeat(np.flatnonzero(same), length[same])
    same[piece[wrong]] = False
    return same


def align(part: tx.Slice, starts: np.ndarray, lengths: np.ndarray, a: ByteTokenizer, b: PieceTokenizer) -> Aligned:
    """Align both tokenizers' tokens of every piece. A piece that either of them does not spell has no tokens."""
    pieces = len(starts)
    data, ends = gather(part.data, starts, lengths), np.concatenate(([0], lengths.cumsum()))
    (ids_a, n_a), (ids_b, n_b) = (tokenizer.coder(part, starts, lengths) for tokenizer in (a, b))
    ids_a, ids_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
    sound = np.ones(pieces, bool)
    for ids, n, vocabulary in ((ids_a, n_a, a.vocabulary), (ids_b, n_b, b.vocabulary)):
        piece = np.repeat(np.arange(pieces), n)
        sizes = np.bincount(piece, vocabulary.length[ids], pieces).astype(np.int64)
        sound &= _sound(data, ends, vocabulary.spelled(ids), sizes)
    ids_a, ids_b = ids_a[np.repeat(sound, n_a)], ids_b[np.repeat(sound, n_b)]
    n_a, n_b = n_a * sound, n_b * sound
    of_a, of_b = np.repeat(np.arange(pieces), n_a), np.repeat(np.arange(pieces), n_b)

    # Links: tokens by bytes times bytes by tokens.
    bytes_a, bytes_b = spans(a.vocabulary.length[ids_a]), spans(b.vocabulary.length[ids_b])
    overlap = product(bytes_a, transposed(bytes_b, len(bytes_b.column)))
    link_a, link_b = overlap.rows, overlap.column

    # Groups end where tokens of both end.
    ended = np.zeros((2, bytes_a.begin[-1] + 1), bool)
    ended[0, bytes_a.begin[1:]] = ended[1, bytes_b.begin[1:]] = True
    both = np.flatnonzero(ended[0] & ended[1])
    group_a, group_b = np.searchsorted(both, bytes_a.begin[1:]), np.searchsorted(both, bytes_b.begin[1:])
    last = np.searchsorted(bytes_a.begin[1:], both)
    n_groups = np.bincount(of_a[last], minlength=pieces)
    # Ones times tokens by groups: how many pairs share each group, without listing them.
    size_a, size_b = np.bincount(group_a, minlength=len(both)), np.bincount(group_b, minlength=len(both))
    n_shared = np.bincount(of_a[last], size_a * size_b, pieces).astype(np.int64)
    return Aligned(
        n_a, n_b, n_groups, n_shared, sound, np.searchsorted(of_a[link_a], np.arange(pieces + 1)),
        ids_a[link_a], ids_b[link_b], _written(ids_a, group_a, of_a, ids_b, group_b, pieces),
    )


def _written(ids_a: np.ndarray, group_a: np.ndarray, of_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, pieces: int) -> list[str]:
    """Each piece's groups as ``a1,a2|b1;a3|b2,b3``."""
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    ids, side = np.concatenate((ids_a, ids_b))[order], np.concatenate((2 * group_a, 2 * group_b + 1))[order]
    piece = np.zeros(int(group_a[-1]) + 1 if len(group_a) else 0, np.int64)
    piece[group_a] = of_a
    own = piece[side // 2]
    # What follows a token: another of its side, the other side, another group, or the next piece.
    change = np.diff(side, append=-1) != 0
    after = np.where(~change, ",", np.where(side % 2 == 0, "|", ";")).astype(object)
    last = np.diff(own, append=-1) != 0
    after[last] = "\n"
    lines = "".join([f"{i}{c}" for i, c in zip(ids.tolist(), after.tolist())]).split("\n")
    written = [""] * pieces
    for p, line in zip(own[last].tolist(), lines):
        written[p] = line
    return written


def _cuts(part: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that begin with a space after a solid character, or with their text."""
    starts, _ = spaced_pieces(part)
    starts = starts[(part.data[starts] == 32) | np.isin(starts, part.bounds)]
    return starts, np.diff(np.append(starts, part.size))


def _rows(batch: pa.RecordBatch, part: tx.Slice, chunk: int, a: ByteTokenizer, b: PieceTokenizer) -> pa.RecordBatch:
    """Aligned texts of one slice; the first row also carries the slice's distinct pairs of linked ids."""
    starts, lengths = _cuts(part)
    _, first, own = np.unique(tx.span_hashes(part.data, starts, lengths), return_index=True, return_inverse=True)
    found = align(part, starts[first], lengths[first], a, b)
    row = np.searchsorted(part.bounds, starts, "right") - 1
    # A text of one space is an empty one, and one unsound piece leaves a text without tokens.
    good = np.diff(part.bounds) > 1
    good[row[~found.sound[own]]] = False
    own, row = own[good[row]], row[good[row]]
    begin = np.searchsorted(row, np.arange(part.rows + 1))
    total = lambda counts: pa.array(np.bincount(row, counts[own], part.rows).astype(np.int64))

    # Texts by pieces times pieces by distinct pairs: how often each text has each pair.
    pairs, pair = np.unique(found.link_a << 32 | found.link_b, return_inverse=True)
    texts = Csr(begin, own, np.ones(len(own), np.int64))
    held = product(texts, Csr(found.links, pair, np.ones(len(pair), np.int64)))
    docs = np.bincount(held.column, minlength=len(pairs))
    lists = lambda values: pa.ListArray.from_arrays(pa.array(held.begin.astype(np.int32)), pa.array(values.astype(np.int32)))
    once = lambda values: pa.ListArray.from_arrays(
        pa.array(np.minimum(np.arange(part.rows + 1), 1).astype(np.int32) * np.int32(len(values))), pa.array(values.astype(np.int32))
    )
    own = own.tolist()
    groups = [";".join([found.groups[i] for i in own[s:e]]) for s, e in zip(begin[:-1].tolist(), begin[1:].tolist())]
    digest = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0).slice(part.first, part.rows), pa.array(np.full(part.rows, chunk)),
            total(found.n_a), total(found.n_b), total(found.n_groups), total(np.diff(found.links)), total(found.n_shared),
            pa.array(digest, pa.string()), lists(held.column), lists(held.value), once(pairs >> 32), once(pairs & 0xFFFFFFFF), once(docs),
        ],
        names=[field.split()[0] for field in _DOCS.split(", ")],
    )


@functools.lru_cache(maxsize=1)
def _tokenizers(a: str, b: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(a), PieceTokenizer(b)


def _shared_model(spark: SparkSession, path: str) -> Broadcast:
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _counted(_: tuple, docs: pa.Table, counts: pa.Table) -> pa.Table:
    """A slice's texts with the sums over their links of the corpus-wide counts."""
    at = counts["at"].to_numpy()
    count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    count[at], best[at] = counts["count"].to_numpy(), counts["best"].to_numpy(zero_copy_only=False)
    docs = docs.combine_chunks()
    pair, times = (docs[name].combine_chunks() for name in ("pairs", "times"))
    row = np.repeat(np.arange(len(pair)), np.diff(np.asarray(pair.offsets)))
    pair, times = np.asarray(pair.flatten()), np.asarray(times.flatten()).astype(np.int64)
    # Whole numbers, summed as such.
    total = lambda values: np.diff(np.concatenate(([0], (values[pair] * times).cumsum()))[np.searchsorted(row, np.arange(docs.num_rows + 1))])
    found = {"n_best": pa.array(total(best)), "count_sum": pa.array(total(count))}
    names = [field.split()[0] for field in _COUNTED.split(", ")]
    return pa.table([found[n] if n in found else docs[n] for n in names], names=names)


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align two tokenizers on whole texts and count how common every pair of linked ids is.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``byte_tokenizer`` is the
    path of a byte-level tokenizer file (A), whose texts get a space in front as the model
    at ``piece_model`` (B) puts one there itself. Returns a row for every row of ``docs``:
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of tokens that overlap), ``n_shared``
    (pairs in one group), ``n_best`` (links whose pair is the most common one of its A id, ties
    included), ``count_sum`` (over links, how many texts hold their pair linked) and
    ``groups_sha256`` (digest of the groups' ids written as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and texts that either tokenizer does not give back, have no
    tokens: zeros and an empty digest. Rows that repeat an id are texts of their own.
    """
    spark = docs.sparkSession
    a, b = shared_tokenizer(spark, byte_tokenizer), _shared_model(spark, piece_model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _tokenizers(a.value, b.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in tx.slices(batch.column(1), SLICE):
                yield _rows(batch, part, chunk, *models)
                chunk += 1

    texts = docs.select(F.col("doc_id").cast("long"), F.concat(F.lit(" "), F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    found = checkpointed(texts.mapInArrow(run, _DOCS))
    sent = found.where(F.size("chunk_a") > 0).select("chunk", F.posexplode(F.arrays_zip("chunk_a", "chunk_b", "chunk_docs")).alias("at", "pair"))
    sent = sent.select("chunk", "at", F.col("pair.chunk_a").alias("a"), F.col("pair.chunk_b").alias("b"), F.col("pair.chunk_docs").alias("docs"))
    # An id's pairs are no more than the other vocabulary has tokens.
    counts = sent.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    back = sent.select("chunk", "at", "a", "b").join(counts, ["a", "b"]).select(F.col("chunk").alias("slice"), "at", "count", "best")
    texts = found.drop("chunk_a", "chunk_b", "chunk_docs").groupBy("chunk")
    return texts.cogroup(back.groupBy("slice")).applyInArrow(_counted, _COUNTED)
