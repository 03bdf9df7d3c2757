"""Tests for checkpoint and scratch locations and for running actions concurrently."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from courtledger.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shared_folder,
)


def session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3
    assert Path(new_scratch_path(spark, "test")).parent == checkpoint_dir


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(session_without_shared_folder("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
