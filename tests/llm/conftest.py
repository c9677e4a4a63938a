import itertools

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, write_table


@pytest.fixture
def table(spark, tmp_path, settings):
    """Return a factory for DataFrames backed by several Parquet files, with small Arrow batches."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
    table_ids = itertools.count()

    def create_df(rows, columns=DOCUMENTS_SCHEMA, n_files=3):
        return spark.read.parquet(
            write_table(tmp_path, str(next(table_ids)), rows, columns, n_files)
        )

    return create_df
