"""Exactly-once streaming writes, using the file sink or an idempotent ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmlake.session import ROCKSDB_STATE_STORE_CONF, overriding
from firmlake.storage.lake import Lake
from firmlake.storage.table import Table


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: Table

    def result(self) -> DataFrame:
        """Wait for the query to terminate, raising its error if it failed, and read the table."""
        self.query.awaitTermination()
        return self.table.read() if self.table.exists() else self.table.no_rows()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's target table, trigger interval and name, which sets its checkpoint path."""

    lake: Lake
    name: str
    table: Table
    interval: str | None = None

    def append(self, df: DataFrame) -> RunningStream:
        """Append using Spark's file sink, whose metadata log provides exactly-once output.

        Readers see only the files in that log, so the table must have no other writers.
        """
        if self.table.exists() and not self.table.has_stream_log():
            raise RuntimeError(
                f"A stream would hide the rows that {self.table.path} holds."
            )
        writer = df.select(self.table.schema.names).writeStream.format("parquet")
        writer = writer.partitionBy(list(self.table.partition_by)).option(
            "path", self.table.path
        )
        return self._start(writer)

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> RunningStream:
        """Call ``process_batch`` on each batch. It must be idempotent, as restarts can replay one."""
        writer = df.writeStream.outputMode(output_mode)
        return self._start(
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        )

    def _start(self, writer: DataStreamWriter) -> RunningStream:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.lake.path(f"control/streams/{self.name}")
        spark = self.lake.spark
        state_store_conf = {
            name: spark.conf.get(name, default)
            for name, default in ROCKSDB_STATE_STORE_CONF.items()
        }
        # A query copies the session config at startup, so the caller's config can be restored after.
        with overriding(spark, state_store_conf):
            query = (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        return RunningStream(query, self.table)
