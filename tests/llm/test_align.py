"""Token alignment against whole-text encoding and a search over all pairs. All texts are made up."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapsync.llm import align
from snapsync.llm import text as tx
from snapsync.llm.bpe import token_labels

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "  ", "a ", "a  b\n", "\r\n x\r y", "x;\r", "ﬁ Ａ é　 b  c   d", "x▁y is not given back", "<s> hi <|endoftext|> </s>",
    "a\x00b", "\t a\tb", "日本 語", "a.b, c. d", "naïve  rewriting, again and again", "x" * 9000, "🙂 🙂🙂", "the cat", "the cat", "unbelievable <0x41>",
]


def _expected(texts):
    a_model, b_model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    with open(BYTES, encoding="utf-8") as f:
        labels = token_labels(json.load(f))

    def piece(i):
        name = b_model.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_model.is_byte(i) else name.replace("▁", " ").encode()

    found, held = [], Counter()
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        covered = [[labels[i] for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(c) != (" " + text).encode() for c in covered):
            found.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(c) for c in side]).tolist() for side in covered)
        begin_a, begin_b = [0, *ends_a], [0, *ends_b]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if begin_a[i] < ends_b[j] and begin_b[j] < ends_a[i]]
        both, groups, shared = sorted(set(ends_a) & set(ends_b)), [], 0
        for start, end in zip([0, *both], both):
            sides = [[str(t) for t, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(map(",".join, sides)))
            shared += len(sides[0]) * len(sides[1])
        held.update(set(links))
        found.append((len(a), len(b), len(groups), links, shared, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    return [
        (0,) * 7 + ("",) if f is None else (*f[:3], len(f[3]), f[4], sum(held[p] == most[p[0]] for p in f[3]), sum(held[p] for p in f[3]), f[5])
        for f in found
    ]


def test_alignment_matches_whole_texts(spark, rng, monkeypatch):
    texts = TEXTS + ["".join(rng.choices(["th", "e", " ", "ing", "é", ".", "\n", "Q", "7"], k=rng.randint(1, 80))) for _ in range(60)]
    # Several slices even for these few texts.
    monkeypatch.setattr(align, "SLICE", 500)
    docs = spark.createDataFrame([(i, t, "kept", 3) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, chunk int")
    got = align.align_tokenizers(docs, BYTES, PIECES).orderBy("doc_id").collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum", "groups_sha256")
    assert [tuple(r[c] for c in columns) for r in got] == _expected(texts)


def test_pieces_met_in_an_earlier_slice_are_not_tokenized_again():
    with open(BYTES, encoding="utf-8") as f, open(PIECES, "rb") as g:
        models = align.ByteTokenizer(f.read()), align.PieceTokenizer(g.read())
    met = []
    for model in models:
        model.coder.encode = lambda pieces, encode=model.encode: met.extend(pieces) or encode(pieces)

    def pieces_of(text):
        met.clear()
        batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], names=["doc_id", "text"])
        for part in tx.slices(batch.column(1), align.SLICE):
            align._rows(batch, part, 0, *models)
        return sorted(met)

    assert pieces_of(" the cat sat") == [" cat", " cat", " sat", " sat", " the", " the"]
    assert pieces_of(" the dog sat") == [" dog", " dog"]


def test_tables_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [r["n_links"] for r in align.align_tokenizers(docs, BYTES, PIECES).collect()] == [0, 0]
    assert align.align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


@pytest.mark.parametrize("shape", [(4, 5, 3), (1, 1, 1), (6, 2, 7)])
def test_row_products_equal_dense_ones(shape):
    random = np.random.default_rng(1)
    dense = [random.integers(0, 3, size) * random.integers(0, 2, size) for size in (shape[:2], shape[1:])]
    sparse = [align.Csr(np.concatenate(([0], (m > 0).sum(axis=1).cumsum())), np.nonzero(m)[1], m[np.nonzero(m)]) for m in dense]
    got = align.product(*sparse)
    out = np.zeros((shape[0], shape[2]), int)
    out[got.rows, got.column] = got.value
    assert (out == dense[0] @ dense[1]).all() and len(got.column) == (out > 0).sum()
    turned = align.transposed(sparse[0], shape[1])
    back = np.zeros(shape[1::-1], int)
    back[turned.rows, turned.column] = turned.value
    assert (back == dense[0].T).all()
