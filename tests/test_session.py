"""Where writing jobs put their output: the cluster's shared folder, never a local guess."""

import pytest

from sirenlake.session import RECOMMENDED_CONF, apply_recommended_conf, shared_dir


class _Conf(dict):
    def get(self, key, default=None):
        return dict.get(self, key, default)


class _Context:
    """A stand-in SparkContext with a master URL and no checkpoint folder set."""

    def __init__(self, master):
        self.master = master
        self._dir = None

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = "file:" + path + "/ctx"


class _Session:
    def __init__(self, conf, master):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_named_folder_wins():
    assert shared_dir(_Session({"spark.checkpoint.dir": "hdfs:///shared/x/"}, "yarn")) == "hdfs:///shared/x"


def test_cluster_without_folder_refuses():
    with pytest.raises(RuntimeError):
        shared_dir(_Session({}, "spark://cluster:7077"))


def test_local_mode_takes_one_fresh_folder():
    session = _Session({}, "local[4]")
    first = shared_dir(session)
    assert first.startswith("/tmp/run-") and shared_dir(session) == first


def test_recommended_conf_is_applied_to_a_builder():
    seen = {}

    class Builder:
        def config(self, key, value):
            seen[key] = value
            return self

    apply_recommended_conf(Builder())
    assert seen == RECOMMENDED_CONF
