"""Conversation repair against a search over all edits. All chat turns, many of them deliberately broken, are made up."""

from __future__ import annotations

import hashlib
import heapq
import re

from snapsync.llm import repair

TURNS = "conv_id long, turn long, role string, text string, signs string, cost int"


def _cheapest(rows):
    """Cost, letters and turns of the cheapest edits, by trying all in order of cost and letters."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, out
        if (at, last) in done:
            continue
        done.add((at, last))
        for new in (r for r in after[last] if r in names):
            heapq.heappush(heap, (cost + 2, edits + "I", at, new, (*out, (names[new], ""))))
            if at < len(rows) and rows[at][2] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 2 + (rows[at][2] == "truncated"), edits + "R", at + 1, new, (*out, (names[new], rows[at][1]))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate") and role[:1] and role[:1] in after[last]:
                heapq.heappush(heap, (cost + (fault == "truncated"), edits + "K", at + 1, role[:1], (*out, (role, text))))


def _expected(turns):
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    seen, rows = set(), []
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    known = {t for t, _, _ in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    faults = [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, out = _cheapest(rows)
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def test_repairs_are_the_cheapest_ones(spark, rng):
    conversations = {
        i: [
            (
                rng.choice([None, *range(6)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                rng.choice(["Yes.", "No!", "well", "  ", None, "", "Why? \n", "\x1f", f"Number {rng.randrange(9)}."]),
            )
            for _ in range(rng.randrange(1, 9))
        ]
        for i in range(300)
    }
    conversations[300] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    rows = [(c, *turn, "kept", 1) for c, turns in conversations.items() for turn in turns]
    got = repair.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"], r["repaired_sha256"]) for r in got}
    assert found == {c: _expected(turns) for c, turns in conversations.items()}
    # What comes out needs no repair of its structure.
    for r in got:
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role in r["roles"]))


def test_an_ending_is_worked_out_once(monkeypatch):
    import pyarrow as pa

    signs = sorted(s[::-1] for s in ("ua", "sua", "uaua", "-ua", "uA", "suA"))
    made = []
    before = repair.node_before
    monkeypatch.setattr(repair, "node_before", lambda sign, rest: made.append(sign) or before(sign, rest))
    (out,) = repair._repairs(iter([pa.RecordBatch.from_pydict({"signs": signs})]))
    endings = {s[:n] for s in signs for n in range(1, len(s) + 1)}
    assert len(made) == len(endings)
    assert dict(zip(signs, out.column(1).to_pylist())) == {"au": 0, "aus": 0, "auau": 0, "au-": 3, "Au": 1, "Aus": 1}


def test_no_conversations(spark):
    assert repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
