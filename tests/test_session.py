from pathlib import Path
from unittest import mock

import pytest

from barwright.session import (
    CHECKPOINT_SETTING,
    materialize,
    resolve_output_folder,
    get_shared_folder,
    materialize_as_parquet,
)


def make_session_without_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 10
    assert Path(resolve_output_folder(spark, None)).parent == checkpoint_dir
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_materialize_as_parquet_writes_to_configured_checkpoint_dir(spark):
    df = materialize_as_parquet(spark.range(10))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path and path.endswith(".parquet")
        for path in df.inputFiles()
    )
    assert df.count() == 10


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    get_shared_folder(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()
