from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmlake.storage import scratch


def get_input_paths(df):
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_snapshot_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    snapshot = scratch.Snapshot(spark.range(10), counting=F.col("id") > 6)
    with snapshot as df:
        paths = get_input_paths(df)
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in paths
        )
        assert (snapshot.count, df.count()) == (3, 10)
    assert not any(path.exists() for path in paths)


def test_failed_job_cleans_up_only_its_own_scratch_tables(spark):
    existing_df = scratch.materialize(spark.range(2))
    with pytest.raises(InterruptedError), scratch.cleaned_up():
        job_paths = get_input_paths(scratch.materialize(spark.range(3)))
        raise InterruptedError
    assert job_paths and not any(path.exists() for path in job_paths)
    assert existing_df.count() == 2


def test_checkpoint_dir_is_optional_only_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(scratch.get_scratch_root(session).removeprefix("file:")).is_dir()
    context.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
