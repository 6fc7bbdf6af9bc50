"""The stages from documents to sequences: whole tables, the caller's columns, changed splits. All texts and passwords are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from snapsync.llm import jaccard, packing
from snapsync.session import shared_root

OWN = "doc_id long, text string, lang string, source string, n_chars long, score string, rejected string, spans string, base_spans string, row int, lang_pred int"


def _rows(rng, n=60):
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)] for lang, letters in (("xx", "abcdefg"), ("yy", "mnopqrst"))}
    rows = []
    for i in range(n):
        lang = "xx" if i % 2 else "yy"
        text = " ".join(rng.choices(words[lang], k=40))
        rows.append((lang, text))
    rows += [rows[0]] * 3 + [("xx", rows[1][1] + " password=hunter2hunter2")]
    return [(i, t, lang, "s", len(t), "high", "no", "mine", "too", i, -i) for i, (lang, t) in enumerate(rows)]


def test_every_stage_keeps_the_callers_columns(spark, rng):
    docs = spark.createDataFrame(_rows(rng) + [(900, None, *[None] * 9), (901, "", *[None] * 9)], OWN)
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.schema.simpleString() == spark.createDataFrame([], OWN).schema.simpleString(), name
        changing = ("text", "n_chars")
        for r in docs.collect():
            assert all(r[c] == before[r["doc_id"]][c] for c in docs.columns if c not in changing), name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept) == set(range(60))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == set(kept)


def test_an_empty_table_passes_through(spark):
    docs = spark.createDataFrame([], OWN)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_one_copy_stays_when_the_splits_change_between_reads(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(12))
    same = text()
    rows = [(i, text()) for i in range(48)] + [(100 + i, same) for i in range(12)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/docs")
    split = "spark.sql.files.minPartitionNum"
    spark.conf.set(split, "1")
    try:
        kept = jaccard.keep_one_of_each(spark.read.parquet(f"{tmp_path}/docs"))
        spark.conf.set(split, "12")
        assert sorted(r["doc_id"] for r in kept.collect()) == [*range(48), 100]
    finally:
        spark.conf.unset(split)


@pytest.mark.parametrize("lengths", [[1] * 20_000, [1] * 3000 + [7] * 900 + [200] * 40 + [4000] * 9])
def test_many_short_items_fill_sequences_in_few_rounds(spark, monkeypatch, lengths):
    rounds = []
    matched = packing._matched
    monkeypatch.setattr(packing, "_matched", lambda *a: rounds.append(1) or matched(*a))
    items = spark.createDataFrame(list(enumerate(lengths)), "doc long, length long")
    placed = packing.best_fit(items, 4096).join(items, "doc").collect()
    assert len(rounds) <= 25 and len(placed) == len(lengths)
    sequences = {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= -(-sum(lengths) // 4096) + 1


def test_packing_is_best_fit_in_the_same_few_steps_for_any_lengths(spark, rng, monkeypatch):
    stored = []
    checkpointed = packing.checkpointed
    monkeypatch.setattr(packing, "checkpointed", lambda df: stored.append(1) or checkpointed(df))
    lengths = [rng.randint(1, 100) for _ in range(300)] + [7] * 200
    items = spark.createDataFrame(list(enumerate(lengths)), "doc long, length long")
    placed = {r["doc"]: (r["sequence_id"], r["offset"]) for r in packing.best_fit(items, 100).collect()}
    assert len(stored) == 1 and sorted(placed) == list(range(500))
    # One item after another, each into the smallest gap that holds it.
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append(min(fitting, default=100) - length)
    ends = {}
    for doc, (sequence, offset) in sorted(placed.items(), key=lambda p: p[1]):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + lengths[doc]
    assert sorted(100 - end for end in ends.values()) == sorted(gaps)


def test_packing_keeps_few_tables_in_the_checkpoint_folder(spark, rng):
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 3000))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    folder = shared_root(spark) and spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    packed = corpus_pipeline.sequences(spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == set(range(60))
    assert len(set(os.listdir(folder)) - before) <= 2
