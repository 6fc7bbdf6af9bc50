"""Byte-pair encoding as a finite automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair encoding gives.
It begins with one state and an arc for every byte. Each merge of two tokens, in
order of rank, then changes it by one step: behind the first token the arc of the
second is cut, and wherever the first token's arc left a state, an arc of the
merged token is added that leads to where the second one led. All arcs of a token
lead to one state, so a state is known by the last token read, and states share
everything up to the merge that split them.

A word is encoded by following the arcs whose labels spell it. Of all ways to spell
a prefix the automaton accepts one, so every position keeps one state. Decoding
reads the arcs' labels.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapsync.llm.tokens import PieceCoder, piece_ids, shared_tokenizer, spaced_pieces

# What a worker remembers at most: pieces of text, words, and whether a state has an arc.
PIECES, WORDS, STEPS = 800_000, 100_000, 150_000
# Bytes of text encoded, and texts decoded, at once.
SLICE, ROWS = 1 << 20, 1000
# How byte-level tokenizers split a text before the merges: endings after an apostrophe,
# letters, digits and other signs, each with the space before it, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the characters from 256 on.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def special_tokens(spec: dict) -> dict[str, int]:
    """Ids of a tokenizer file's special tokens."""
    return {t["content"]: t["id"] for t in spec["added_tokens"]}


def token_labels(spec: dict) -> dict[int, bytes]:
    """What every token id of a tokenizer file spells."""
    byte, special = _byte_characters(), special_tokens(spec)
    labels = {i: bytes(byte[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    return labels | {i: t.encode() for t, i in special.items()}


class MergeAutomaton:
    """The automaton of a tokenizer file's vocabulary and merges."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model = spec["model"]
        split = spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("not a byte-level BPE tokenizer without normalizer")
        self.special = special_tokens(spec)
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        vocabulary = model["vocab"]
        self.labels = token_labels(spec)

        # Arcs by what they spell; -1 where something longer begins so.
        self.arcs: dict[bytes, int] = {}
        self.rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.cuts: dict[tuple[int, int], int] = {}
        # By both tokens in one number.
        self._steps: dict[int, bool] = {}
        for i, label in self.labels.items():
            if len(label) == 1:
                self.arcs[label], self.rank[i] = i, -1
        for rank, merge in enumerate(model["merges"]):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            self._merge(rank, vocabulary[first], vocabulary[second], vocabulary[first + second])

    def _merge(self, rank: int, first: int, second: int, merged: int) -> None:
        """Cut ``second`` behind ``first`` and add the arc of ``merged`` where ``first`` has one."""
        if merged in self.rank:
            raise ValueError("a token comes from two merges")
        self.cuts[first, second] = rank
        self.rank[merged], self.halves[merged] = rank, (first, second)
        label = self.labels[merged]
        for n in range(1, len(label)):
            self.arcs.setdefault(label[:n], -1)
        self.arcs[label] = merged

    def step(self, last: int, arc: int) -> bool:
        """Whether the state behind token ``last`` has an arc of token ``arc``."""
        known = self._steps.get(last << 32 | arc)
        if known is None:
            if len(self._steps) >= STEPS:
                self._steps.clear()
            known = self._steps[last << 32 | arc] = self._has_arc(last, arc)
        return known

    def _has_arc(self, last: int, arc: int) -> bool:
        until = len(self.cuts)
        while True:
            if self.cuts.get((last, arc), until) < until:
                return False
            a, b = self.rank[last], self.rank[arc]
            if a == b == -1:
                return True
            if a > b:
                # The state split off from the one behind the second half, as it was before this merge.
                last, until = self.halves[last][1], min(until, a)
            else:
                # The arc was added where the first half had one after this merge's cut.
                arc, until = self.halves[arc][0], min(until, b + 1)

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of a word that no split divides."""
        size = len(word)
        reached: list[int | None] = [None] * (size + 1)
        arc_of, known, step = self.arcs.get, self._steps.get, self.step
        for i in range(size):
            last = reached[i]
            if i and last is None:
                continue
            state = last << 32 if i else 0
            for j in range(i + 1, size + 1):
                arc = arc_of(word[i:j])
                if arc is None:
                    break
                if arc >= 0 and reached[j] is None:
                    open_ = True if i == 0 else known(state | arc)
                    if open_ or (open_ is None and step(last, arc)):
                        reached[j] = arc
        ids, at = [], size
        while at:
            ids.append(reached[at])
            at -= len(self.labels[reached[at]])
        return ids[::-1]


class TextCoder:
    """Encodes pieces of text: special tokens, the split into words, and the automaton."""

    def __init__(self, tokenizer: str):
        self.automaton = MergeAutomaton(tokenizer)
        self.word = functools.lru_cache(maxsize=WORDS)(lambda w: np.array(self.automaton.encode_word(w.encode()), "<u4").tobytes())
        self.split = regex.compile(SPLIT)
        names = sorted(self.automaton.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(self._parts(t)) for t in texts]

    def _parts(self, text: str) -> Iterator[bytes]:
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.automaton.special:
                yield np.array([self.automaton.special[part]], "<u4").tobytes()
            else:
                yield from map(self.word, self.split.findall(part))


@functools.lru_cache(maxsize=2)
def _coder(tokenizer: str) -> PieceCoder:
    return PieceCoder(TextCoder(tokenizer).encode, PIECES)


@functools.lru_cache(maxsize=2)
def _labels(tokenizer: str) -> dict[int, bytes]:
    return token_labels(json.loads(tokenizer))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of whole texts: ``doc_id`` and ``ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the
    path of a byte-level BPE tokenizer file. Special tokens inside a text are encoded
    as such. A null or empty text has no ids; every row gives one row.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for first, ids, bounds in piece_ids(batch.column(1), coder, spaced_pieces, SLICE):
                rows = batch.column(0).slice(first, len(bounds) - 1)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows, lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a further column ``text``, decoded from its column ``ids``.

    Special tokens are kept. Bytes that are no UTF-8 become replacement characters,
    null ids give a null text, and an id outside of the vocabulary is an error.
    """
    shared = shared_tokenizer(encoded.sparkSession, tokenizer)
    encoded = encoded.drop("text")
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = _labels(shared.value).__getitem__
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            lists = batch.column(at)
            bounds, ids = np.asarray(lists.offsets).tolist(), np.asarray(lists.values)
            texts = [b"".join(map(label, ids[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
            texts = pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))
