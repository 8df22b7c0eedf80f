import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from roster_analytics.sources import scratch


def session_without_shared_folder(master):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session_without_shared_folder(master))


def test_local_mode_creates_and_reuses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = session_without_shared_folder("local[8]")
    assert Path(scratch.get_shared_folder(session)).parent == tmp_path
    assert scratch.get_shared_folder(session) == scratch.get_shared_folder(session)
