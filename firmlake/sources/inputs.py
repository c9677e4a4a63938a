"""Reader for input tables stored in a lake or as ``NAME.parquet`` in a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.entities import COMPANIES, ENTITIES, PARTNERS, Entity
from firmlake.storage.lake import Lake
from firmlake.storage.table import Table

SCHEMAS = {
    **{entity.bronze_name: entity.bronze_schema for entity in ENTITIES},
    **{entity.silver_name: entity.silver_schema for entity in ENTITIES},
    "csv_lines": schemas.FILE_LINES,
    "zip_downloads": schemas.DOWNLOADS,
    "zip_reissues": schemas.DOWNLOADS,
    "partner_filings": schemas.FILINGS,
    "index_pages": schemas.PAGES,
    "load_requests": schemas.REQUESTS,
}

FILES_PER_BATCH = 10_000


@dataclass(frozen=True, eq=False)
class Inputs:
    """Reads tables by name with explicit schemas, avoiding a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name).read()

    def deliveries(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the load requests, index pages and downloads tables."""
        return self["load_requests"], self["index_pages"], self["zip_downloads"]

    def bronze(self) -> dict[Entity, DataFrame]:
        return {entity: self[entity.bronze_name] for entity in ENTITIES}

    def silver(self) -> tuple[DataFrame, DataFrame]:
        """Return the silver companies and partners tables."""
        return self[COMPANIES.silver_name], self[PARTNERS.silver_name]

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        return self._table(name).read_stream(files_per_batch)

    def _table(self, name: str) -> Table:
        lake = Lake(self.spark, self.folder)
        lake_tables = {
            **lake.layers(),
            "index_pages": lake.pages,
            "zip_downloads": lake.downloads,
        }
        if name in lake_tables and lake_tables[name].exists():
            return lake_tables[name]
        return lake.table(f"{name}.parquet", SCHEMAS[name])
