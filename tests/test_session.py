"""The shared folder for stored results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from snapsync.session import shared_root


def _session(master: str, setting: str | None):
    """A stand-in with only what the function asks of a session."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: setting or default))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError):
        shared_root(_session("spark://host:7077", None))
    assert shared_root(_session("spark://host:7077", "hdfs://store/work/")) == "hdfs://store/work"


def test_a_local_session_makes_its_own():
    session = _session("local[2]", None)
    assert shared_root(session) == shared_root(session) == session.sparkContext.folder
