"""snapsync: reconcile keyed table snapshots with Spark.

Given an old and a new snapshot of a keyed table, snapsync finds the rows to
insert, update and delete under declarative comparison rules, applies them to a
versioned master table (hard or soft deletes) or exports them as batch-stamped
change files, and prepares snapshots with filters, lookups, joins and summaries.
Everything is expressed with the DataFrame and Structured Streaming APIs so that
Catalyst plans the work and it scales with the cluster.
"""

from snapsync.spec import DiffSpec, INS, UPD, DEL

__all__ = ["DiffSpec", "INS", "UPD", "DEL"]
