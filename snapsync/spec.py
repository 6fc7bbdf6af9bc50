"""Declarative description of how two snapshots of one keyed table are compared."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column

# Action labels of a change set: insert, update, delete.
INS = "INS"
UPD = "UPD"
DEL = "DEL"

# A getter returns the column of one side (old or new) by name.
Getter = Callable[[str], Column]


@dataclass(frozen=True)
class DiffSpec:
    """How to match and compare rows of an old and a new snapshot.

    keys
        Columns that identify a row; matched exactly with ``=``. Each side must
        hold each key at most once.
    null_keys
        Whether a NULL in a key column equals a NULL there on the other side. By
        default it matches nothing, which lets a join reuse a bucketed table.
    compare
        Columns whose difference makes a matched key an update. ``None`` means
        every non-key column that is not in ``ignore``.
    ignore
        Columns carried to the output that never cause an update on their own.
    compare_when
        ``(condition, columns)`` pairs: the columns count only where
        ``condition(new)`` is true. The condition reads the new row only.
    force_update
        ``condition(old, new)``: a matched key whose rows are equal is still an
        update where this is true (a NULL result is false).
    normalize
        Column name to a function applied to that column on both sides before
        the compare; the normalised value is also the one emitted.
    comparators
        Column name to ``equal(old, new) -> Column``; replaces the null-safe
        equality for that column. A NULL result counts as "differs".
    """

    keys: Sequence[str]
    compare: Sequence[str] | None = None
    ignore: Sequence[str] = ()
    compare_when: Sequence[tuple[Callable[[Getter], Column], Sequence[str]]] = ()
    force_update: Callable[[Getter, Getter], Column] | None = None
    normalize: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    comparators: Mapping[str, Callable[[Column, Column], Column]] = field(default_factory=dict)
    null_keys: bool = False

    def compared_columns(self, columns: Sequence[str]) -> list[str]:
        """Columns compared unconditionally, in table order."""
        keys = set(self.keys)
        conditional = {c for _, cols in self.compare_when for c in cols}
        if self.compare is not None:
            wanted = set(self.compare)
            return [c for c in columns if c in wanted and c not in conditional]
        skip = keys | set(self.ignore) | conditional
        return [c for c in columns if c not in skip]

    def all_compared(self, columns: Sequence[str]) -> list[str]:
        """Every column that can cause an update, conditional ones included."""
        conditional = {c for _, cols in self.compare_when for c in cols}
        base = set(self.compared_columns(columns))
        return [c for c in columns if c in base or c in conditional]


def key_only(keys: Sequence[str]) -> DiffSpec:
    """A membership sync: inserts and deletes only, never updates."""
    return DiffSpec(keys=tuple(keys), compare=())
