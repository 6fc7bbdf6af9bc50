"""The command line runs the nightly jobs and reports them."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import sf_dir
from snapsync import cli


def _work() -> str:
    return f"{tempfile.mkdtemp(prefix='snapsync-cli-')}/run"


def test_onhand_sync_and_dry_run_agree(spark):
    data = sf_dir("sf0.001")
    dry_work = _work()
    dry = cli.main(["onhand-sync", "--data", data, "--work", dry_work, "--dry-run"], spark=spark)
    assert not os.path.exists(dry_work)
    real = cli.main(["onhand-sync", "--data", data, "--work", _work()], spark=spark)
    assert (real["inserted"], real["updated"], real["deleted"]) == (dry["inserted"], dry["updated"], dry["deleted"])
    assert real["old_rows"] == dry["old_rows"] and real["new_rows"] == dry["new_rows"]


@pytest.mark.parametrize("job", ["override-feed", "user-feed", "part-feed", "onhand-load"])
def test_jobs_write_under_their_run_folder(spark, job):
    work = _work()
    report = cli.main([job, "--data", sf_dir("sf0.001"), "--work", work, "--as-of", "2026-07-01"], spark=spark)
    assert report and os.path.isdir(work)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.parser().parse_args(["nightly", "--data", "x", "--work", "y"])


def test_preset_from_snapshot_paths(spark):
    root = tempfile.mkdtemp(prefix="snapsync-cli-preset-")
    schema = "part_no string, loc_sid double, rsp_inv double, rsp_level double, action_code string"
    # Invented RSP snapshots.
    spark.createDataFrame([("P1", 1.0, 2.0, None, "A"), ("P2", 1.0, 1.0, 1.0, "A")], schema).write.parquet(f"{root}/old")
    spark.createDataFrame([("P1", 1.0, 2.0, 0.0, "A"), ("P3", 1.0, 1.0, 1.0, "A")], schema).write.parquet(f"{root}/new")
    args = ["preset", "--preset", "rsp", "--old", f"{root}/old", "--new", f"{root}/new", "--work", f"{root}/run"]
    dry = cli.main([*args, "--dry-run"], spark=spark)
    assert not os.path.exists(f"{root}/run")
    # NULL reads as 0 for this preset, so P1 is unchanged.
    assert (dry["inserted"], dry["updated"], dry["deleted"]) == (1, 0, 1)
    real = cli.main(args, spark=spark)
    assert os.path.isdir(real["sink_path"])


def test_runs_continue_from_the_state_folder(spark):
    state = tempfile.mkdtemp(prefix="snapsync-state-")
    run = lambda job: cli.main([job, "--data", sf_dir("sf0.001"), "--work", _work(), "--state", state], spark=spark)
    for job in ("onhand-sync", "part-sync"):
        first, second = run(job), run(job)
        assert first["inserted"] > 0
        assert (second["inserted"], second["updated"], second["deleted"]) == (0, 0, 0)
    assert run("override-feed")["batch"] + 1 == run("override-feed")["batch"]


def test_jobs_without_a_dry_run_refuse_it(spark):
    with pytest.raises(SystemExit):
        cli.main(["user-sync", "--data", sf_dir("sf0.001"), "--work", _work(), "--dry-run"], spark=spark)
