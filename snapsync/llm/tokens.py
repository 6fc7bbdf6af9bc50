"""Token ids of whole texts, encoding every distinct piece of text once.

A tokenizer of words never looks past white space, so texts are cut there (and
before a full stop or comma that follows a letter) without changing any id.
Every distinct piece of a slice goes to the tokenizer once; a worker also
remembers the pieces it has met. The ids of all texts then come from one numpy
lookup.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from snapsync.llm import text as tx

# Pieces that a worker remembers before it starts anew.
REMEMBERED = 800_000

# Characters beyond ASCII, and control characters, that a tokenizer may take for white space.
_OTHER_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe1\xa0\x8e|\xe2\x80[\x80-\x8b\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|\xef\xbb\xbf"
)


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer's file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's content, read on the driver, for all executors. Its size is that of a vocabulary."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _sentence_marks(part: tx.Slice) -> np.ndarray:
    """Positions of full stops and commas right after an ASCII letter."""
    data = part.data[: part.size]
    mark = np.flatnonzero((data == 46) | (data == 44))
    mark = mark[mark > 0]
    return mark[((data[mark - 1] | 32) - np.uint8(97)) < 26]


def solid_pieces(part: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of pieces without ASCII white space, for tokenizers that drop it."""
    starts, lengths, _ = tx.words(part)
    marks = np.setdiff1d(_sentence_marks(part), starts, assume_unique=True)
    cuts = np.sort(np.concatenate((starts, marks)))
    word_ends = (starts + lengths)[np.searchsorted(starts, cuts, "right") - 1] if len(cuts) else cuts
    return cuts, np.minimum(word_ends, np.append(cuts[1:], part.size)) - cuts


def spaced_pieces(part: tx.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of pieces that cover all of the texts, each with the white space before it."""
    n = part.size
    space = tx.is_space(part.data[:n])
    cut = np.zeros(n + 1, bool)
    cut[1:n] = space[1:] & ~space[:-1]
    for m in _OTHER_SPACE.finditer(part.data[:n]):
        cut[m.end()] = False
    cut[_sentence_marks(part)] = True
    cut[part.bounds] = True
    cuts = np.flatnonzero(cut)
    return cuts[:-1], np.diff(cuts)


def gather(ids: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` at the given places, end to end."""
    ends = count.cumsum()
    return ids[np.repeat(begin - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]


class PieceCoder:
    """Turns pieces of text into ids, remembering them by their hash.

    ``encode`` gives each text's ids as little-endian 32-bit numbers. What is remembered
    lies in arrays sorted by hash: a few dozen bytes a piece, where Python objects take
    some two hundred. Of more than ``most`` pieces only those in use are kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __call__(self, part: tx.Slice, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids end to end, and how many each piece has."""
        distinct, first, own = np.unique(tx.span_hashes(part.data, starts, lengths), return_index=True, return_inverse=True)
        known = np.isin(distinct, self.hashes, assume_unique=True)
        if not known.all():
            if len(self.hashes) + np.count_nonzero(~known) > self.most:
                self._keep(np.searchsorted(self.hashes, distinct[known]))
            at = first[~known]
            spans = zip(starts[at].tolist(), (starts[at] + lengths[at]).tolist())
            self._learn(distinct[~known], self.encode([part.data[a:b].tobytes().decode() for a, b in spans]))
        place = np.searchsorted(self.hashes, distinct)[own]
        return gather(self.ids, self.begin[place], self.count[place]), self.count[place]

    def _keep(self, places: np.ndarray) -> None:
        self.ids = gather(self.ids, self.begin[places], self.count[places])
        self.hashes, self.count = self.hashes[places], self.count[places]
        self.begin = self.count.cumsum() - self.count

    def _learn(self, hashes: np.ndarray, values: list[bytes]) -> None:
        count = np.fromiter(map(len, values), np.int64, len(values)) // 4
        places = np.searchsorted(self.hashes, hashes)
        self.begin = np.insert(self.begin, places, len(self.ids) + count.cumsum() - count)
        self.count = np.insert(self.count, places, count)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(values), "<u4")))


@functools.lru_cache(maxsize=2)
def _word_coder(tokenizer: str) -> PieceCoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceCoder(encode)


def piece_ids(
    texts: pa.Array, coder: PieceCoder, pieces: Callable[[tx.Slice], tuple[np.ndarray, np.ndarray]], max_bytes: int = 4 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts as (first row, ids end to end, where each text's ids begin).

    ``pieces`` cuts the texts. A null text has no ids.
    """
    for part in tx.slices(texts, max_bytes):
        starts, lengths = pieces(part)
        ids, count = coder(part, starts, lengths)
        ends = np.concatenate(([0], count.cumsum()))
        yield part.first, ids, ends[np.searchsorted(starts, part.bounds)]


def word_token_ids(texts: pa.Array, tokenizer: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``piece_ids`` of a tokenizer file's content whose model drops white space and works on words."""
    return piece_ids(texts, _word_coder(tokenizer), solid_pieces)


def packed_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of ids as binary values of little-endian unsigned 32-bit numbers."""
    places = pa.py_buffer((4 * bounds).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, places, pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])
