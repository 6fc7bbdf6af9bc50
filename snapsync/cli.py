"""Command line for the nightly jobs.

    python -m snapsync onhand-sync --data /data/inventory --work /shared/runs/onhand-2026-07-01
    spark-submit --master yarn snapsync/cli.py override-feed --data ... --work ...
    python -m snapsync preset --preset rsp --old /snap/rsp/v1 --new /snap/rsp/v2 --work ... --dry-run

Each job reads the stored tables under ``--data`` and writes under ``--work`` (a
new folder per run), then prints its report as one JSON line. ``--state`` names a
folder that stays from run to run: syncs continue from the master version the last
run left there, and feeds take the next batch number from its manifest.
The Spark session comes from the environment (spark-submit or a local
default), so cluster settings stay with the cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapsync.operators import diff as d


def _counts(changes: DataFrame) -> dict:
    return d.change_counts(changes).first().asDict()


def _state(args, name: str) -> str | None:
    """Folder of a table that stays from run to run, if there is one."""
    return f"{args.state.rstrip('/')}/{name}" if args.state else None


def _batches(spark: SparkSession, args) -> DataFrame:
    """All batches so far: the stored log and what earlier runs added in the state folder."""
    from snapsync.sources.batches import all_batches

    return all_batches(spark, args.data, _state(args, "batch_log"))


def _onhand(spark: SparkSession, args) -> dict:
    from snapsync.plans import onhand

    work = None if args.dry_run else args.work
    changes, report = onhand.run_onhand_sync(spark, args.data, work, args.dry_run, _state(args, "onhand_master"))
    if report is None:
        return changes.first().asDict()
    return {k: v for k, v in vars(report).items()}


def _parts(spark: SparkSession, args) -> dict:
    from snapsync.plans import parts
    from snapsync.sources.tables import read_current, read_table

    root = _state(args, "part_master") or f"{args.work}/part_master"
    master = read_current(spark, root)
    if master is None:
        master = read_table(spark, args.data, "part_master")
    staged = read_table(spark, args.data, "spare_part")
    _, counts, path = parts.sync_part_master(spark, master, staged, root)
    return {**counts.asDict(), "master_path": path}


def _part_feed(spark: SparkSession, args) -> dict:
    from snapsync.plans import parts

    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
    export = parts.spo_part_feed(spark, args.data, args.work, as_of=as_of)
    counts = export.rows.groupBy("counted_as").count().collect()
    return {"batch": export.batch, "file": export.file_path, **{r["counted_as"]: r["count"] for r in counts}}


def _override_feed(spark: SparkSession, args) -> dict:
    from snapsync.plans import overrides

    manifest = _state(args, "batch_log")
    run = overrides.run_override_feed(spark, args.data, args.work, batch_log=_batches(spark, args), manifest_path=manifest)
    return {**run.report.first().asDict(), "file": run.export.file_path}


def _user_sync(spark: SparkSession, args) -> dict:
    from snapsync.plans import people

    return _counts(people.run_user_sync(spark, args.data, args.work))


def _user_feed(spark: SparkSession, args) -> dict:
    from snapsync.plans import people

    export = people.spo_user_feed(spark, args.data, args.work)
    return {**_counts(export.rows), "batch": export.batch, "file": export.file_path}


def _intransit(spark: SparkSession, args) -> dict:
    from snapsync.plans import transit

    return _counts(transit.run_intransit_sync(spark, args.data, args.work))


def _load(spark: SparkSession, args) -> dict:
    from snapsync.plans import loads

    parsed, report = loads.run_csv_load(spark, args.data, f"{args.work}/staging", typed=True)
    rejected = loads.rejected_files(report.rejected).count()
    return {"loaded_rows": parsed.count(), "rejected_files": rejected, "staging": report.staging_path}


def _preset(spark: SparkSession, args) -> dict:
    from snapsync.jobs import runner
    from snapsync.jobs.presets import PRESETS
    from snapsync.sources.snapshots import read_snapshot

    if not (args.preset and args.old and args.new):
        raise SystemExit("preset needs --preset, --old and --new")
    if args.preset not in PRESETS:
        raise SystemExit(f"unknown preset {args.preset}; choose from {', '.join(sorted(PRESETS))}")
    params = read_snapshot(spark, args.params) if args.params else None
    batch_log = read_snapshot(spark, args.batch_log) if args.batch_log else None
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else None
    run = runner.run_job(
        spark, PRESETS[args.preset], read_snapshot(spark, args.old), read_snapshot(spark, args.new), args.work,
        as_of=as_of, params=params, batch_log=batch_log, dry_run=args.dry_run,
    )
    return dict(vars(run))


# Jobs that can count their changes without writing anything.
DRY_RUNS = ("onhand-sync", "preset")

JOBS: dict[str, Callable[[SparkSession, argparse.Namespace], dict]] = {
    "preset": _preset,
    "onhand-sync": _onhand,
    "part-sync": _parts,
    "part-feed": _part_feed,
    "override-feed": _override_feed,
    "user-sync": _user_sync,
    "user-feed": _user_feed,
    "intransit-sync": _intransit,
    "onhand-load": _load,
}


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="snapsync", description="Run a snapshot sync or feed job.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--data", default="", help="folder holding the stored tables as <name>.parquet")
    ap.add_argument("--work", required=True, help="new folder for this run's outputs")
    ap.add_argument("--dry-run", action="store_true", help=f"count changes without writing ({', '.join(DRY_RUNS)})")
    ap.add_argument("--state", help="folder kept from run to run (onhand-sync, part-sync, override-feed)")
    ap.add_argument("--as-of", help="run date for end-dated deletes, YYYY-MM-DD (part-feed, preset)")
    ap.add_argument("--preset", help="preset name (preset)")
    ap.add_argument("--old", help="old snapshot, a Parquet path (preset)")
    ap.add_argument("--new", help="new snapshot, a Parquet path (preset)")
    ap.add_argument("--params", help="parameter table, a Parquet path (preset)")
    ap.add_argument("--batch-log", help="batch manifest, a Parquet path (preset)")
    return ap


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parser().parse_args(argv)
    if args.job != "preset" and not args.data:
        raise SystemExit(f"{args.job} needs --data")
    if args.dry_run and args.job not in DRY_RUNS:
        raise SystemExit(f"{args.job} has no dry run")
    spark = spark or SparkSession.builder.appName(f"snapsync-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    report = JOBS[args.job](spark, args)
    print(json.dumps({"job": args.job, **report}, default=str))
    return report


if __name__ == "__main__":
    main()
