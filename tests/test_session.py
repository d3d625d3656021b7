"""Test that intermediate results use the shared directory and session settings are preserved."""

from types import SimpleNamespace

import pytest

from pulsemend.plans.monitoring import stream_hourly_vitals
from pulsemend.session import SHARED_DIR_CONF, new_folder


def make_fake_session(master, conf):
    sc = SimpleNamespace(master=master, registered=None)
    sc.getCheckpointDir = lambda: sc.registered
    sc.setCheckpointDir = lambda path: setattr(sc, "registered", path)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_uses_configured_shared_dir():
    session = make_fake_session("yarn", {SHARED_DIR_CONF: "hdfs:///shared/"})
    assert new_folder(session, "x").startswith("hdfs:///shared/pulsemend/x-")
    assert new_folder(session, "x") != new_folder(session, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.invalid:7077", "local-cluster[2,1,512]"]
)
def test_cluster_never_falls_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONF):
        new_folder(make_fake_session(master, {}), "x")


def test_local_mode_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_fake_session("local[2]", {})
    assert all(new_folder(session, "x").startswith(str(tmp_path)) for _ in range(2))
    assert len(list(tmp_path.iterdir())) == 1


def test_stateful_stream_preserves_session_settings(spark, empty_dir):
    original_conf = spark.conf.getAll
    stream_hourly_vitals(spark, empty_dir)
    assert spark.conf.getAll == original_conf
