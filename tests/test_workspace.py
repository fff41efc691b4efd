"""The shared work folder: taken from the session, never reused between writes."""

from __future__ import annotations

import pytest

from propensa.sources import workspace


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    applicationId = "app-1"

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, value):
        self.conf = _Conf(value)
        self.sparkContext = _Context()


def test_root_comes_from_the_session():
    assert workspace.shared_root(_Session("hdfs://nn/checkpoints/")) == "hdfs://nn/checkpoints"
    assert workspace.work_path(_Session("/shared"), "tables", "x") == "/shared/propensa/app-1/tables/x"


def test_missing_root_is_an_error():
    with pytest.raises(RuntimeError):
        workspace.shared_root(_Session(None))


def test_fresh_paths_differ():
    s = _Session("/shared")
    paths = {workspace.fresh_path(s, "exports", "x") for _ in range(20)}
    assert len(paths) == 20
    assert all(p.startswith("/shared/propensa/app-1/exports/x/") for p in paths)


def test_real_session_has_a_root(spark):
    assert workspace.shared_root(spark)
