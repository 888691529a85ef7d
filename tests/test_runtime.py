"""Tests for intermediate data storage, task serialization and failures in concurrent actions."""

import subprocess
import sys
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import cloudpickle

from flowtide.models.additive import AdditiveModel
from flowtide.runtime import (
    checkpoint,
    materialize,
    materialize_result,
    run_concurrently,
    scratch_scope,
    get_checkpoint_dir,
)
from flowtide.settings import Settings
from tests.support import SimulatedCrash, stop


def mock_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={})


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    local_session = mock_session_without_checkpoint_dir("local[2]")
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_pickled_model_runs_without_package_installed():
    hours = np.arange(200)
    pickled_task = cloudpickle.dumps(
        partial(AdditiveModel(0.2).components, hours, 1.0 * hours, hours)
    )
    worker_script = "import pickle, sys; sys.modules['flowtide'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        check=True,
        timeout=120,
    )


def test_all_actions_run_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [stop, lambda: finished.append(True)], at_once=1)
    assert finished


@pytest.mark.parametrize(
    "setting", [{"horizon": 0}, {"length_gate": -1}, {"retention_days": 0}]
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    def build_result():
        inner_dfs.extend(
            run_concurrently(spark, [partial(materialize, outer_df, "inner")])
        )
        return checkpoint(inner_dfs[0])

    outer_df = materialize(spark.range(3), "older")
    inner_dfs = []
    with pytest.raises(SimulatedCrash), scratch_scope(spark):
        result_df = materialize_result(spark, build_result, "result")
        assert result_df.count() == 3 and not exists_on_disk(inner_dfs[0])
        stop()
    assert exists_on_disk(outer_df) and not exists_on_disk(result_df)
