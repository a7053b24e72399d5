"""Where jobs keep their state when the session does or does not name a folder."""

from __future__ import annotations

import pytest

from marketlens.session import checkpoint_root


class StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("a running session's checkpoint setting must not be changed")


class StubContext:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return None if self.folder is None else f"{self.folder}/context-id"

    def setCheckpointDir(self, folder):
        self.folder = folder


class StubSession:
    def __init__(self, master, conf=None, folder=None):
        self.conf = StubConf(conf or {})
        self.sparkContext = StubContext(master, folder)


def test_named_folder_is_used():
    spark = StubSession("local[2]", {"spark.checkpoint.dir": "/shared/ck/"})
    assert checkpoint_root(spark) == "/shared/ck"
    assert spark.sparkContext.folder == "/shared/ck/"


def test_local_session_without_folder_gets_a_private_one():
    spark = StubSession("local[2]")
    first = checkpoint_root(spark)
    assert first.endswith("/context-id") and checkpoint_root(spark) == first


def test_cluster_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(StubSession("yarn"))
