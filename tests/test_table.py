import contextlib
import itertools
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.storage import files
from tests.support.tables import assert_same_rows

SCHEMA = "k string, v int, month string"
EXISTING_ROWS = [
    ("a", 1, "it's/1"),
    ("a", 2, "2"),
    ("b", 3, "2"),
    (None, 4, "2"),
    ("c", 5, "03"),
]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture(params=[("month",), ()], ids=["partitioned", "flat"])
def table(request, lake, frame):
    seeded_table = lake.table("t", StructType.fromDDL(SCHEMA), request.param)
    seeded_table.append(frame(*EXISTING_ROWS))
    return seeded_table


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_upsert_creates_missing_table(lake, frame):
    table = lake.table("t", StructType.fromDDL(SCHEMA), ("month",))
    assert not table.exists()
    table.upsert(frame(("a", 1, "01"), ("b", 2, "")), ["k"])
    assert_same_rows(table.read(), [("a", 1, "01"), ("b", 2, "")])


def test_upsert_updates_all_matches_and_never_matches_null_keys(table, frame):
    table.upsert(frame(("a", None, "9"), (None, 7, "9"), ("d", 8, "2")), ["k"])
    upserted_rows = [("a", None, "9"), ("a", None, "9"), (None, 7, "9"), ("d", 8, "2")]
    assert_same_rows(table.read(), EXISTING_ROWS[2:] + upserted_rows)


def test_replace_keys_is_idempotent(table, frame):
    for _ in range(2):
        table.replace_keys(frame(("a", 6, "9"), (None, 7, "9")), ["k"])
        expected = [("a", 6, "9"), (None, 7, "9"), ("b", 3, "2"), ("c", 5, "03")]
        assert_same_rows(table.read(), expected)


def test_table_is_usable_after_deleting_all_rows(table, frame):
    table.delete_keys(table.read().select("k").distinct())
    assert table.read().isEmpty()
    table.upsert(frame(("z", 1, "2")), ["k"])
    assert_same_rows(table.read(), [("z", 1, "2")])


def test_untouched_partitions_are_not_rewritten(lake, frame):
    table = lake.table("t", StructType.fromDDL(SCHEMA), ("month",))
    table.append(frame(*EXISTING_ROWS))
    files_before = list_data_files(table)
    table.upsert(frame(("b", 0, "9")), ["k"])
    assert {path.parent.name for path in files_before - list_data_files(table)} == {
        "month=2"
    }


def test_failed_upsert_leaves_table_unchanged(table, frame):
    failing_df = frame(("a", 1, "9")).withColumn(
        "v", F.raise_error("no value").cast("int")
    )
    with pytest.raises(Exception, match="no value"):
        table.upsert(failing_df, ["k"])
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_failed_overwrite_preserves_existing_rows(table, frame):
    failing_df = frame(("a", 1, "9")).withColumn(
        "v", F.raise_error("no value").cast("int")
    )
    with pytest.raises(Exception, match="no value"):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), EXISTING_ROWS)
    table.overwrite(table.read().filter("k = 'b'"))
    assert_same_rows(table.read(), [("b", 3, "2")])


def test_upsert_is_atomic_when_interrupted_at_any_commit_step(
    table, frame, monkeypatch
):
    source_df = frame(("a", 6, "9"), ("d", 7, "")).coalesce(1)
    merged_rows = [*EXISTING_ROWS[2:], ("a", 6, "9"), ("a", 6, "9"), ("d", 7, "")]
    original_rename = files.rename
    remaining_renames = []

    def rename_or_fail(*args):
        if not remaining_renames:
            raise InterruptedError
        original_rename(*args)
        remaining_renames.pop()

    for n_steps in itertools.count():
        table_copy = replace(
            table, path=shutil.copytree(table.path, f"{table.path}{n_steps}")
        )
        remaining_renames[:] = range(n_steps)
        with monkeypatch.context() as patch, contextlib.suppress(InterruptedError):
            patch.setattr(files, "rename", rename_or_fail)
            table_copy.upsert(source_df, ["k"])
            break
        assert_same_rows(table_copy.read(), merged_rows if n_steps else EXISTING_ROWS)
        table_copy.upsert(source_df, ["k"])
        assert_same_rows(table_copy.read(), merged_rows)
    assert n_steps > 3


def test_overwrite_replaces_all_rows_even_in_dynamic_partition_mode(
    table, frame, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.overwrite(frame(("z", 1, "9")))
    assert_same_rows(table.read(), [("z", 1, "9")])


def test_append_new_skips_existing_keys(table, frame):
    table.append_new(frame(("a", 0, "9"), (None, 0, "9"), ("z", 0, "9")), ["k"])
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("z", 0, "9")])


def test_compaction_merges_small_files_and_skips_compact_partitions(lake, frame):
    table = lake.table("t", StructType.fromDDL(SCHEMA), ("month",))
    replace(table, rows_per_file=1).append(frame(*EXISTING_ROWS).coalesce(1))
    files_before = list_data_files(table)
    table.compact()
    assert {path.parent.name for path in files_before - list_data_files(table)} == {
        "month=2"
    }
    assert (len(files_before), len(list_data_files(table))) == (5, 3)
    assert_same_rows(table.read(), EXISTING_ROWS)
