"""Data lake layout: table locations and partitioning."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake import schemas
from firmlake.entities import ENTITIES, Entity
from firmlake.storage import scratch
from firmlake.storage.table import Table

log = logging.getLogger(__name__)

# Consumer-facing name of the gold table, both in the lake and in the downstream database.
GOLD_NAME = "gold_flat_emp_socios"

MONTH_PARTITION_COLUMNS = ("ano_mes",)
SHARD_PARTITION_COLUMNS = ("ano_mes", "lote")


@dataclass(frozen=True, eq=False)
class Lake:
    """The tables under one root directory.

    Partition bronze by ``SHARD_PARTITION_COLUMNS`` to support reloading individual shards.
    """

    spark: SparkSession
    root: str
    bronze_partitions: tuple[str, ...] = MONTH_PARTITION_COLUMNS

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        bronze_partitions: tuple[str, ...] = MONTH_PARTITION_COLUMNS,
    ) -> "Lake":
        """Return a new, empty lake in the cluster's shared scratch directory."""
        root = scratch.new_scratch_path(spark, "lake")
        log.info("Writing to a new lake at %s", root)
        return cls(spark, root, bronze_partitions)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by)

    @property
    def pages(self) -> Table:
        return self.table("raw/index_pages", schemas.PAGES)

    @property
    def downloads(self) -> Table:
        # Parquet I/O batches thousands of rows, too many when each row holds an entire archive.
        return Table(
            self.spark,
            self.path("raw/zip_downloads"),
            schemas.DOWNLOADS,
            rows_per_file=1,
        )

    def bronze(self, entity: Entity) -> Table:
        return self.table(
            f"bronze/{entity.kind}", entity.bronze_schema, self.bronze_partitions
        )

    def silver(self, entity: Entity) -> Table:
        return self.table(
            f"silver/{entity.kind}", entity.silver_schema, MONTH_PARTITION_COLUMNS
        )

    @property
    def gold(self) -> Table:
        return self.table(f"gold/{GOLD_NAME}", schemas.GOLD)

    def layers(self) -> dict[str, Table]:
        """Return the five bronze, silver and gold tables, keyed by name."""
        return {
            **{entity.bronze_name: self.bronze(entity) for entity in ENTITIES},
            **{entity.silver_name: self.silver(entity) for entity in ENTITIES},
            "gold": self.gold,
        }

    def publish(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Create or overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema, partition_by)
        table.overwrite(df)
        return table.read()
