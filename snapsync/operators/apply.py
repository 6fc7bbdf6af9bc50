"""Applying a change set to a master table by key.

Master and changes meet in one full outer join on the key, whatever their sizes,
so each key is decided in one place. Both sides carry a presence marker: a row
whose columns are all NULL is still a row. The result is a complete new master,
written by the caller as a new version instead of over the table being read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.operators.diff import keys_match
from snapsync.spec import DEL, INS, UPD


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    action: str = "action",
    soft_delete: str | None = None,
    codes: Mapping[str, str] | None = None,
    on_change: Mapping[str, Column] | None = None,
    null_keys: bool = False,
) -> DataFrame:
    """New master after applying ``changes``; columns and types as in ``target``.

    Hard form (``soft_delete`` is None): INS adds its row, UPD replaces the row
    with its key, DEL removes it, untouched rows stay.

    Soft form: ``soft_delete`` names the code column of ``target``. INS gives
    its row coded ``codes[INS]`` (replacing a tombstone of the same key), UPD
    gives the new row coded ``codes[UPD]``, DEL keeps the stored row coded
    ``codes[DEL]``; untouched rows, live or tombstoned, keep values and code.

    A DEL without a stored row gives nothing. A NULL key matches no other key, so
    stored rows with one always stay, unless ``null_keys`` says that NULLs equal each
    other. ``on_change`` gives values for target columns
    the change set lacks on rows that an INS or UPD wrote (for example a load
    timestamp); other such columns keep the stored value.
    """
    codes = dict(codes or {INS: "A", UPD: "C", DEL: "D"})
    on_change = dict(on_change or {})
    types = {f.name: f.dataType for f in target.schema.fields}
    stored = target.select(*[F.col(c).alias(f"__t_{c}") for c in target.columns], F.lit(True).alias("__t_in"))
    sent = changes.select(
        F.col(action).alias("__act"), *[F.col(c).cast(types[c]).alias(f"__c_{c}") for c in changes.columns if c in types]
    )
    on = keys_match(keys, lambda k: F.col(f"__t_{k}"), lambda k: F.col(f"__c_{k}"), null_keys)
    act = F.col("__act")
    written = F.coalesce(act.isin(INS, UPD), F.lit(False))

    def value(col: str) -> Column:
        kept = F.col(f"__t_{col}")
        if col == soft_delete:
            return reduce(lambda rest, a: F.when(act == a, F.lit(codes[a])).otherwise(rest), (INS, UPD, DEL), kept)
        if col in changes.columns:
            return F.when(written, F.col(f"__c_{col}")).otherwise(kept)
        if col in on_change:
            return F.when(written, on_change[col]).otherwise(kept)
        return kept

    stays = F.col("__t_in").isNotNull()
    if soft_delete is None:
        stays = stays & ~F.coalesce(act == DEL, F.lit(False))
    joined = stored.join(sent, on, "full_outer").where(written | stays)
    return joined.select(*[value(c).cast(types[c]).alias(c) for c in target.columns])
