"""Formatting conversations as one text with a loss mask, proven by reading them back.

The grammar of a formatted conversation::

    conversation = { turn }
    turn         = "<s>" role ":" ( "[INST]" text "[/INST]" | text ) "</s>"

Turns that count for the loss (the assistant's) stand bare, all others between
the instruction marks. A mark inside a role or text would be read as part of the
grammar. Escaping puts one backslash behind the mark's first character and one
more where there are some already, so that every text has exactly one escaped
form and back. A conversation is first rendered as it is and parsed again. What
differs from the source is escaped, until the parsed turns are the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLES = ("assistant",)
# The four marks, each with any number of backslashes behind its first character.
_MARK = re.compile(r"([<\[])(\\*)(s>|/s>|INST\]|/INST\])")
_FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: int, end: int>>"
Turn = tuple[str, str]


def escape(text: str) -> str:
    """``text`` without any bare mark."""
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` got."""
    return _MARK.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _render(turns: Sequence[Turn], learned: Sequence[str]) -> str:
    parts = []
    for role, text in turns:
        body = text if unescape(role) in learned else f"[INST]{text}[/INST]"
        parts.append(f"<s>{role}:{body}</s>")
    return "".join(parts)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns as (role, text, start, end): unescaped, with the text's place in ``formatted``.

    Raises ``ValueError`` where the text does not follow the grammar.
    """
    marks = [m for m in _MARK.finditer(formatted) if not m[2]]
    turns, at, i = [], 0, 0
    while i < len(marks):
        inside = i + 1 < len(marks) and marks[i + 1][0] == "[INST]"
        group = marks[i : i + (4 if inside else 2)]
        wanted = ["<s>", "[INST]", "[/INST]", "</s>"] if inside else ["<s>", "</s>"]
        if [m[0] for m in group] != wanted or group[0].start() != at:
            raise ValueError(f"no turn at character {at}")
        head_end = group[1].start() if inside else formatted.find(":", group[0].end(), group[-1].start()) + 1
        head = formatted[group[0].end() : head_end]
        if not head.endswith(":") or (inside and group[2].end() != group[3].start()):
            raise ValueError(f"broken turn at character {at}")
        start, end = (group[1].end(), group[2].start()) if inside else (head_end, group[-1].start())
        turns.append((unescape(head[:-1]), unescape(formatted[start:end]), start, end))
        at, i = group[-1].end(), i + len(group)
    if at != len(formatted):
        raise ValueError(f"text outside of turns at character {at}")
    return turns


def format_turns(turns: Sequence[Turn], learned: Sequence[str] = LEARNED_ROLES) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text and the spans of it that count for the loss.

    A colon in a role that counts for the loss would end the role early, so roles in
    ``learned`` must not hold one.
    """
    written = list(turns)
    escaped = [False] * len(written)
    while True:
        formatted = _render(written, learned)
        try:
            found = parse(formatted)
        except ValueError:
            found = []
        if [t[:2] for t in found] == list(turns):
            return formatted, [(a, b) for role, _, a, b in found if role in learned]
        # Marks can merge turns, so without as many turns as in the source every text with a mark is escaped.
        aligned = len(found) == len(written)
        differs = [not done and (not aligned or found[i][:2] != turns[i]) for i, done in enumerate(escaped)]
        if not any(differs):
            differs = [not done for done in escaped]
        if not any(differs):
            raise ValueError("a role cannot be told from its text")
        for i, yes in enumerate(differs):
            if yes:
                written[i], escaped[i] = (escape(turns[i][0]), escape(turns[i][1])), True


def format_conversations(turns: DataFrame, learned: Sequence[str] = LEARNED_ROLES) -> DataFrame:
    """Format every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; others are ignored).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the character ranges of
    ``formatted`` that hold what the roles in ``learned`` say. Turns are in order of
    ``turn``, a null one first; turns that share a number are in order of role and
    text, and repeated rows are turns of their own. A null role or text is empty.
    Rows without ``conv_id`` form one conversation without an id. No conversation
    is larger than its own text, which has to fit into a row.
    """
    learned = tuple(learned)
    said = F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out = [format_turns([(t["role"], t["text"]) for t in c], learned) for c in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f for f, _ in out], pa.string()), pa.array(spans, kind)],
                names=["conv_id", "formatted", "loss_spans"],
            )

    return whole.mapInArrow(run, _FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from nothing but their text and loss spans.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t, _, _ in turns)), len(loss), digest(loss), len(text)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(run, schema)
