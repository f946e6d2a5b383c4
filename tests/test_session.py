"""Where jobs may write."""

from types import SimpleNamespace

import pytest

from tabulon.session import checkpoint_dir


def test_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "/warehouse"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(SimpleNamespace(sparkContext=context, conf=settings))
