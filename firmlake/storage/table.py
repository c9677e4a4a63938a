"""Parquet tables with append, overwrite, upsert and delete operations.

Key-based writes rewrite only the affected partitions. Replacement data is written once to a staging
directory and swapped in only when complete. A job that fails before then leaves the table
unchanged. If it fails during the swap, readers already see the new data, and the next write
completes the swap first. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence, Set
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.operators import merge
from firmlake.operators.joins import anti_join_large_keys, semi_join, anti_join
from firmlake.storage import files
from firmlake.storage.scratch import Snapshot
from firmlake.storage.staging import CLEARED, PUBLISHED, WRITTEN, Partition, StagingArea

SMALL_FILE_BYTES = 8 << 20
# Spark's directory name placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table with a declared schema. Partition columns are non-null strings."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    rows_per_file: int | None = None

    def exists(self) -> bool:
        """Return whether anything has been committed to the table."""
        names = files.list_dir(self.spark, self.path)
        return self.is_whole() or any(not files.is_hidden(name) for name in names)

    def is_whole(self) -> bool:
        """Return whether the table's initial write completed."""
        has_success_marker = files.exists(self.spark, f"{self.path}/_SUCCESS")
        return has_success_marker or self._staging.pending_step() is not None

    def has_stream_log(self) -> bool:
        """Return whether a streaming file sink log exists. Readers then see only logged files."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def read(self) -> DataFrame:
        """Read the committed rows, even after an interrupted swap, without modifying any files."""
        state = self._staging.pending_step()
        if state is None:
            return self._scan()
        staged_df = self._staged._scan()
        replaced_partitions = self._staging.replaced() if state == WRITTEN else set()
        if replaced_partitions is None:
            return staged_df
        return (
            self._scan()
            .filter(~self._is_in(replaced_partitions))
            .unionByName(staged_df)
        )

    def read_stream(self, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        # By default Spark skips files that are a week older than the newest it has seen.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        path = self.path
        if files.is_file(self.spark, path):
            # The streaming file source rejects a single file path but accepts a glob matching it.
            parent_dir, _, name = path.rpartition("/")
            path = f"{parent_dir}/{{{name}}}"
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return self._as_declared(reader.parquet(path))

    def no_rows(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(null_columns)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.append(self.no_rows())

    def append(self, df: DataFrame) -> None:
        self.finish_swap()
        self._writer(df).mode("append").save(self.path)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append rows whose key is not in the table. ``df`` should be materialized."""
        self.finish_swap()
        self.append(
            anti_join_large_keys(self.read().select(*key), df) if self.exists() else df
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._replace(df, None)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._replace(df, set())

    def upsert(self, source_df: DataFrame, key: Sequence[str]) -> None:
        """Create the table, or upsert with SQL MERGE semantics. See :func:`merge.upsert`."""
        self._merge(
            source_df,
            lambda updates_df: self._combine(updates_df, key, merge.upsert, False),
        )

    def replace_keys(self, source_df: DataFrame, key: Sequence[str]) -> None:
        """Create the table, or delete and insert by key, using null-safe key matching."""
        self._merge(
            source_df,
            lambda updates_df: self._combine(updates_df, key, merge.replace_keys, True),
        )

    def keep_newest(
        self, source_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Like :meth:`replace_keys`, but only for new keys and rows newer by ``order_by``."""

        def merge_if_newer(updates_df: DataFrame) -> None:
            with (
                Snapshot(
                    semi_join(self.read(), updates_df.select(*key), True)
                ) as existing_df,
                Snapshot(
                    merge.filter_new_or_newer_rows(
                        existing_df, updates_df, key, order_by
                    )
                ) as newer_df,
            ):
                self._combine(newer_df, key, merge.replace_keys, True, existing_df)

        self._merge(source_df, merge_if_newer)

    def restate(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete rows matching the distinct keys in ``keys_df`` and insert ``df`` in one commit.

        Rows are matched on all columns of ``keys_df`` using null-safe equality.
        """
        with (
            Snapshot(keys_df) as delete_keys_df,
            Snapshot(df.select(self.schema.names)) as inserts_df,
        ):
            self.finish_swap()
            self._rewrite(
                lambda target_df: anti_join(
                    target_df, delete_keys_df, True
                ).unionByName(inserts_df),
                semi_join(self.read(), delete_keys_df, nulls_match=True).unionByName(
                    inserts_df
                ),
            )

    def delete_keys(self, keys_df: DataFrame) -> None:
        self.restate(keys_df, self.no_rows())

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact each partition that has multiple small files into fewer, larger files."""
        self.finish_swap()
        file_counts_df = (
            self.read()
            .filter(F.col("_metadata.file_size") < small_file_bytes)
            .groupBy(*self.partition_by)
            .agg(F.count_distinct("_metadata.file_path").alias("n_files"))
        )
        if fragmented_partitions := set(
            map(tuple, file_counts_df.filter("n_files > 1").drop("n_files").collect())
        ):
            df = self.read().filter(self._is_in(fragmented_partitions))
            self._replace(
                df.hint("rebalance", *self.partition_by), fragmented_partitions
            )

    def finish_swap(self) -> None:
        """Complete any pending swap by moving committed data from staging into the table."""
        staging = self._staging
        state = staging.pending_step()
        if state == WRITTEN:
            self._empty(staging.replaced())
            staging.move_on(WRITTEN, CLEARED)
        if state is not None:
            files.move_contents(self.spark, staging.path, self.path)
            staging.move_on(CLEARED, PUBLISHED)
            self.spark.catalog.refreshByPath(self.path)

    @property
    def _staging(self) -> StagingArea:
        return StagingArea(self.spark, f"{self.path.rstrip('/')}.staged")

    @property
    def _staged(self) -> "Table":
        return replace(self, path=self._staging.path)

    def _scan(self) -> DataFrame:
        return self._as_declared(self.spark.read.schema(self.schema).parquet(self.path))

    def _as_declared(self, df: DataFrame) -> DataFrame:
        """Restore partition columns, which Spark moves to the end and reads as null when empty."""
        if not self.partition_by:
            return df
        partition_columns = {
            name: F.coalesce(name, F.lit("")).alias(name) for name in self.partition_by
        }
        return df.select(
            [partition_columns.get(name, name) for name in self.schema.names]
        )

    def _is_in(self, partitions: Set[Partition]) -> Column:
        return F.array(*self.partition_by).isin(
            [F.lit(list(values)) for values in partitions]
        )

    def _partitions(self) -> Set[Partition]:
        """Discover partitions from the table's directory structure."""
        partition_dirs = {(): self.path}
        for name in self.partition_by:
            partition_dirs = {
                (*values, _parse_partition_value(child)): f"{parent_dir}/{child}"
                for values, parent_dir in partition_dirs.items()
                for child in files.list_dir(self.spark, parent_dir)
                if child.startswith(f"{name}=")
            }
        return partition_dirs.keys()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.has_stream_log():
            raise RuntimeError(
                f"A stream appends to {self.path}; other writes would go unseen."
            )
        writer = df.select(self.schema.names).write.format("parquet")
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        return writer.partitionBy(list(self.partition_by))

    def _write_over(self, path: str, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(path)

    def _merge(
        self, source_df: DataFrame, apply_updates: Callable[[DataFrame], None]
    ) -> None:
        """Create the table from ``source_df``, or materialize it and merge it if non-empty."""
        if not self.exists():
            self.append(source_df)
            return
        snapshot = Snapshot.counted(source_df.select(self.schema.names))
        with snapshot as updates_df:
            self.finish_swap()
            if snapshot.count:
                apply_updates(updates_df)

    def _combine(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
        nulls_match: bool,
        candidates_df: DataFrame | None = None,
    ) -> None:
        """Merge ``updates_df``, looking for matches in ``candidates_df`` (default: whole table)."""
        existing_df = self.read() if candidates_df is None else candidates_df
        matched_df = semi_join(existing_df, updates_df.select(*key), nulls_match)
        self._rewrite(
            lambda target_df: merge_fn(target_df, updates_df, key),
            matched_df.unionByName(updates_df),
        )

    def _rewrite(
        self, transform: Callable[[DataFrame], DataFrame], affected_df: DataFrame
    ) -> None:
        """Rewrite the partitions in ``affected_df``, or an unpartitioned table, with ``transform``."""
        if not self.partition_by:
            self.overwrite(transform(self.read()))
        elif affected_partitions := set(
            map(tuple, affected_df.select(*self.partition_by).distinct().collect())
        ):
            self._replace(
                transform(self.read().filter(self._is_in(affected_partitions))),
                affected_partitions,
            )

    def _replace(self, df: DataFrame, partitions: Set[Partition] | None) -> None:
        """Overwrite ``partitions`` and those present in ``df``, or the whole table if None."""
        if not self.exists():
            self._write_over(self.path, df)
            return
        self.finish_swap()
        self._write_over(self._staging.path, df)
        replaced_partitions = None
        if partitions is not None:
            existing_partitions = self._partitions()
            if (
                unchanged_partitions := existing_partitions
                - partitions
                - self._staged._partitions()
            ):
                replaced_partitions = existing_partitions - unchanged_partitions
        self._staging.commit(replaced_partitions)
        self.finish_swap()

    def _empty(self, partitions: Set[Partition] | None) -> None:
        """Truncate ``partitions``, or the whole table if None, as the first phase of a swap."""
        if partitions is None:
            self._write_over(self.path, self.no_rows())
            return
        view = f"table_{uuid.uuid4().hex}"
        reader = self.spark.read.schema(self.schema).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(self.path).createTempView(view)
        partition_spec = ", ".join(f"{name} = ?" for name in self.partition_by)
        null_columns = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partition_by
        )
        statement = f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {null_columns} WHERE false"
        try:
            for values in partitions:
                self.spark.sql(
                    statement, [value or _HIVE_DEFAULT_PARTITION for value in values]
                )
        finally:
            self.spark.catalog.dropTempView(view)


def _parse_partition_value(dir_name: str) -> str:
    value = dir_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
