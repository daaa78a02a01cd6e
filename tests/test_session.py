from pathlib import Path
from unittest import mock

import pytest

from cartloom.session import ScratchSpace, get_shared_folder


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchSpace(spark) as scratch:
        materialized_df = scratch.materialize(spark.range(10))
        assert materialized_df.count() == 10
        assert all(
            file.startswith(checkpoint_dir.as_uri())
            for file in materialized_df.inputFiles()
        )
    assert checkpoint_dir.is_dir()
    assert not Path(scratch.folder).exists()


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
