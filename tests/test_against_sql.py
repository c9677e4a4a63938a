"""Check each query against its reference SQL, where its module defines one."""

import inspect
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from firmlake.cli import get_named_queries
from tests.support.tables import assert_matches_sql

STATED_IN_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in get_named_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), STATED_IN_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    started_at = datetime.now(UTC)
    result_df = query(spark, data_dir)
    if "data_carga" in result_df.columns:
        # The reference SQL returns null where the query uses the current run's timestamp.
        is_run_timestamp = F.col("data_carga").between(started_at, datetime.now(UTC))
        assert result_df.filter("data_carga IS NULL").isEmpty()
        result_df = result_df.withColumn(
            "data_carga", F.when(~is_run_timestamp, F.col("data_carga"))
        )
    assert_matches_sql(result_df, sql, data_dir)
