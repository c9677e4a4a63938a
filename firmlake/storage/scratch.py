"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table survives the loss of any executor and cuts lineage. It also gives the optimizer the
true size of the rows, so they are broadcast only if they really are small.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlake.storage import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    """Return a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="firmlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/firmlake/{prefix}-{uuid.uuid4().hex}"


class _ScratchDir:
    """A scratch directory with a unique random name, which makes it safe to delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_scratch_path(spark, "scratch")
        if stack := _cleanup_stack.get():
            stack.callback(self.remove)

    def remove(self) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def cleaned_up() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated function when it exits.

    Lazy DataFrames may depend on those tables, so write or collect them before exiting.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    scratch_dir = _ScratchDir(spark)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


class Snapshot:
    """A DataFrame materialized as Parquet. As a context manager, it deletes the files on exit.

    ``count`` is the number of rows matching the ``counting`` predicate, observed during the write.
    """

    def __init__(self, rows: DataFrame, counting: Column | None = None):
        spark = rows.sparkSession
        self._folder = _ScratchDir(spark)
        self.path = self._folder.path
        self.count: int | None = None
        if counting is None:
            rows.write.parquet(self.path)
        else:
            observation = Observation()
            rows.observe(observation, F.count_if(counting).alias("n")).write.parquet(
                self.path
            )
            self.count = observation.get["n"]
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    @classmethod
    def counted(cls, rows: DataFrame) -> "Snapshot":
        """Create a snapshot whose ``count`` is the total row count."""
        return cls(rows, counting=F.lit(True))

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read several snapshots with the same schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snapshot.path for snapshot in snapshots)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage for reuse. Only :func:`cleaned_up` deletes the files."""
    return Snapshot(rows).rows


def iterate_until_converged(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row is flagged as ``changed``, keeping only the latest snapshot."""
    snapshot = Snapshot(step(initial_df), counting=F.col("changed"))
    while snapshot.count:
        with snapshot as state_df:
            snapshot = Snapshot(step(state_df), counting=F.col("changed"))
    return snapshot.rows.drop("changed")
