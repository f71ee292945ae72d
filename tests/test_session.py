"""Shared-folder resolution for checkpoints and written tables."""

import pytest

from aerolith import session


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = _Conf(conf)
        self.checkpoint = None

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, core=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, core or {})


def test_uses_the_configured_folder():
    s = _Session("yarn", core={"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert session.shared_dir(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.checkpoint == "hdfs://nn/shared/ckpt/"


def test_local_session_gets_one_folder_of_its_own():
    s = _Session("local[2]")
    first = session.shared_dir(s)
    assert session.shared_dir(s) == first
    assert s.sparkContext.checkpoint == first


def test_cluster_without_folder_fails():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session("yarn"))


def test_shuffle_partitions_follow_input_size():
    assert session.shuffle_partitions_for(100 * 2**40) == 819200
    assert session.shuffle_partitions_for(1) == 1
