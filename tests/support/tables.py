"""Helpers for reading, writing and comparing tables outside Spark."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from firmlake.sources.inputs import SCHEMAS


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_file(data_dir, name, rows):
    """Append rows (dicts or tuples) to the table as a new Parquet part file."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    n_files = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{n_files}.parquet"
    )


def write_tables(data_dir, tables, n_files=1):
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        for index in range(n_files):
            add_file(data_dir, name, tables.get(name, [])[index::n_files])
    return str(data_dir)


def to_multiset(rows):
    """Return a row multiset, with timestamps as epoch seconds and floats to 10 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return f"{value + 0.0:.10g}"
        if isinstance(value, datetime):
            return value.timestamp()
        return tuple(value) if isinstance(value, list) else value

    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def shuffles_full_scan(plan, scan_marker):
    """Return whether a FileScan containing ``scan_marker`` is shuffled before any join filters it."""
    path = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [*(node for node in path if node[0] < depth), (depth, line)]
        if "FileScan" in line and scan_marker in line:
            ancestors = (
                text
                for _, text in reversed(path)
                if "Exchange" in text or "Join" in text
            )
            if " Exchange " in next(ancestors, ""):
                return True
    return False
