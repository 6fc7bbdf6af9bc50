"""Repairing the structure of conversations at the least cost.

Every turn is reduced to a sign for its role and fault, so a conversation is a string
of signs. What its rest costs to repair depends on the signs from there to the end and on
the role before. Strings with the same ending share the automaton's nodes for
it: all distinct strings are sorted by their reversed signs, and each node's costs and
best edits are found once, when the first string with that ending is read. Only the
nodes of the current string are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The role read last, as far as the grammar of an optional system turn and then pairs of user and assistant goes.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What may be read in each state without breaking the grammar.
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
# The role that a changed or added turn gets in each state.
ADDED = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NAMES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Signs: a turn that must go, and others by their role; capitals are turns that break off.
GONE, OTHER = "-", "o"
LEGAL = {"su", "ua", "au"}

# A node: per state, the least cost from here to the end and the edit that begins it.
Node = list[tuple[int, str]]


def _with_insertions(found: Node) -> Node:
    """Costs if turns may also be added before going on; of equal costs the first letter in order wins."""
    best = list(found)
    # Two turns at most are ever added in a row.
    for _ in range(2):
        for state in range(4):
            cost = best[STATE[ADDED[state]]][0] + COST[INSERT]
            best[state] = min(best[state], (cost, INSERT))
    return best


def last_node() -> Node:
    """The end of a conversation, where only nothing or a whole pair may have been read."""
    never = 1 << 40
    return _with_insertions([(0, ""), (never, ""), (never, ""), (0, "")])


def node_before(sign: str, rest: Node) -> Node:
    """The node of ``sign`` followed by what ``rest`` stands for."""
    found = []
    for state in range(4):
        edits = [(rest[state][0] + COST[DELETE], DELETE)]
        if sign != GONE:
            late = int(sign.isupper())
            if sign.lower() in FOLLOWS[state]:
                edits.append((rest[STATE[sign.lower()]][0] + COST[KEEP] + late, KEEP))
            edits.append((rest[STATE[ADDED[state]]][0] + COST[REROLE] + late, REROLE))
        found.append(min(edits))
    return _with_insertions(found)


def best_edits(signs: str, nodes: list[Node]) -> str:
    """The edits of a string, read off its nodes, which are ordered from the end."""
    state, at, edits = START, len(signs), []
    while edit := nodes[at][state][1]:
        edits.append(edit)
        if edit != INSERT:
            at -= 1
        if edit == KEEP:
            state = STATE[signs[-at - 1].lower()]
        elif edit != DELETE:
            state = STATE[ADDED[state]]
    return "".join(edits)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and edits of strings that come sorted from their ends."""
    nodes, before = [last_node()], ""
    for batch in batches:
        costs, audits = [], []
        for backwards in batch.column(0).to_pylist():
            shared = next((i for i, (a, b) in enumerate(zip(backwards, before)) if a != b), min(len(backwards), len(before)))
            del nodes[shared + 1 :]
            for sign in backwards[shared:]:
                nodes.append(node_before(sign, nodes[-1]))
            costs.append(nodes[-1][START][0])
            audits.append(best_edits(backwards[::-1], nodes))
            before = backwards
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["signs", "cost", "audit"])


_SOLID = re.compile(r"[^\x20\x09-\x0D]")
_READ = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signs string, roles array<string>, texts array<string>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and signs of whole conversations; signs are written from the end."""
    names = [field.split()[0] for field in _READ.split(", ")]
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen, signs, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
            for turn in turns:
                role, text = turn["role"], turn["text"]
                end = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1:]
                fault = "blank" if not _SOLID.search(text) else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
                seen.add((role, text))
                if fault:
                    count[fault] += 1
                sign = role[:1] if role[:1] in STATE else OTHER
                signs.append(GONE if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
            known = {turn["turn"] for turn in turns} - {None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            initials = [turn["role"][:1] for turn in turns]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            rows.append((conv_id, gaps, *count.values(), illegal, "".join(reversed(signs)), [t["role"] for t in turns], [t["text"] for t in turns]))
        kinds = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.string())] * 2
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names=names)


def repaired_turns(roles: list[str], texts: list[str], audit: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits of ``audit``."""
    state, at, out = START, 0, []
    for edit in audit:
        role, text = (None, "") if edit == INSERT else (roles[at], texts[at])
        at += edit != INSERT
        if edit == DELETE:
            continue
        initial = role[:1] if edit == KEEP else ADDED[state]
        state = STATE[initial]
        out.append((role if edit == KEEP else NAMES[initial], text))
    return out


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts, audits = (batch.column(name).to_pylist() for name in ("roles", "texts", "audit"))
        turns = [repaired_turns(*row) for row in zip(roles, texts, audits)]
        digests = [hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for t in turns]
        left = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("roles", "texts")]
        new = [pa.array([[r for r, _ in t] for t in turns], pa.list_(pa.string())), pa.array([[x for _, x in t] for t in turns], pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays([*left, pa.array(digests, pa.string()), *new], names=_REPAIRED_NAMES)


_REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string, roles array<string>, texts array<string>"
)
_REPAIRED_NAMES = [field.split()[0] for field in _REPAIRED.split(", ")]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation to an optional system turn and then pairs of a user's and an assistant's.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, NULLs first, then by role and text. A NULL role or text is read as
    one space. A turn's fault is the first that holds: it is blank, its role and
    text were there before, or it does not end in a full stop, exclamation or question mark.

    Keeping a turn (K) is free, giving it the role that fits (R) costs 2, deleting it (D) 3 and
    adding an empty turn (I) 2. Blank and repeated turns must go, and a kept turn that breaks off
    costs 1 more. Of the cheapest edits the first in the alphabet are taken. Returns a row for each
    conversation: ``gaps`` in its turn numbers, how many turns have each fault, ``illegal``
    neighbours by role, ``cost``, ``audit`` (the edits' letters), ``repaired_sha256`` (digest of the
    repaired lines ``role:text``), and the repaired ``roles`` and ``texts``. A conversation must fit in one task.
    """
    word = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), word("role"), word("text")).alias("row"))
    read = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).mapInArrow(_read, _READ)
    signs = read.select("signs").distinct().repartitionByRange("signs").sortWithinPartitions("signs")
    repairs = signs.mapInArrow(_repairs, "signs string, cost long, audit string")
    kept = [F.col(name) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts")]
    return read.join(repairs, "signs").select(*kept).mapInArrow(_apply, _REPAIRED)
