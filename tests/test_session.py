"""Test intermediate data storage, session settings and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillmart.session import (
    SHARED_FOLDER_SETTING,
    Scratch,
    materialize,
    preferred_settings,
    run_concurrently,
    get_shared_dir,
)


def test_materialize_writes_to_configured_shared_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_scratch_space_deletes_only_its_own_files_on_failure(spark):
    dfs = [materialize(spark.range(3), "test")]
    with pytest.raises(ZeroDivisionError), Scratch(spark, "test") as scratch:
        dfs.append(scratch.keep(spark.range(3)))
        with scratch.taking_all_work():
            dfs.append(materialize(spark.range(3), "test"))
        dfs.append(materialize(spark.range(3), "test"))
        raise ZeroDivisionError
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists() for df in dfs
    ]
    assert files_exist == [True, False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_preferred_settings_respect_session_config_and_reset_on_exit(spark, settings):
    keys = ("spark.tillmart.chosen", "spark.tillmart.open")
    settings({keys[0]: "own"})
    with preferred_settings(spark, dict.fromkeys(keys, "preferred")):
        assert [spark.conf.get(key) for key in keys] == ["own", "preferred"]
    assert [spark.conf.get(key, None) for key in keys] == ["own", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
