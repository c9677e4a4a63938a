import csv
import logging

import pytest
from pyspark.sql import DataFrameWriter

from firmlake.entities import PARTNERS
from firmlake.queries import silver
from firmlake.sources.inputs import Inputs
from firmlake.storage.csv_file import export_sample
from firmlake.storage.database import DatabaseTable
from tests.support.tables import assert_same_rows, to_multiset, get_executed_plan


def execute(spark, target, statement):
    connection = spark._jvm.java.sql.DriverManager.getConnection(target.url)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()


def test_export_overwrites_duplicates_from_task_retry(spark, monkeypatch):
    original_save = DataFrameWriter.save
    modes = iter([["overwrite", "append"], ["overwrite"]])

    def save_twice_on_first_call(writer):
        for mode in next(modes):
            original_save(writer, mode=mode)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    target = DatabaseTable.in_memory("retry")
    df = spark.range(30).selectExpr("hex(id) AS cnpj")
    target.replace_rows(df)
    assert_same_rows(target.read(spark, split_on="cnpj"), df)


@pytest.mark.parametrize("n_ranges", [1, 2, 7])
def test_jdbc_read_uses_single_range_partitioned_scan(spark, n_ranges):
    keys = list(
        zip([None, "", " 1", "5", "500000", "z", *map("{:02d}".format, range(99))])
    )
    target = DatabaseTable.in_memory("ranges")
    target.replace_rows(spark.createDataFrame(keys, "cnpj string"))
    result_df = target.read(spark, "cnpj", n_ranges)
    assert_same_rows(result_df, keys)
    assert get_executed_plan(result_df).count("JDBCRelation") == 1
    assert result_df.selectExpr("spark_partition_id()").distinct().count() == n_ranges


def test_export_failure_is_logged_and_raised(spark, caplog):
    # Dummy password for this test only.
    target = DatabaseTable("jdbc:derby:memory:absent", "gold", {"password": "made-up"})
    with caplog.at_level(logging.ERROR), pytest.raises(Exception, match="absent"):
        target.replace_rows(spark.range(1))
    assert "Export to gold failed" in caplog.text
    assert "made-up" not in caplog.text + repr(target)


def test_reads_jdbc_settings_from_spark_conf(spark):
    session = spark.newSession()
    assert DatabaseTable.from_settings(session, "gold") is None
    session.conf.set("spark.firmlake.jdbc.url", "jdbc:x")
    session.conf.set("spark.firmlake.jdbc.user", "loader")
    target = DatabaseTable.from_settings(session, "gold")
    assert target == DatabaseTable("jdbc:x", "gold", {"user": "loader"})


def test_sample_export_writes_unmodified_rows_to_single_file(spark, data_dir, tmp_path):
    path = tmp_path / "samples" / "partners.csv"
    export_sample(spark.range(900), str(path))
    sample_df = silver.silver_sample_export(spark, data_dir, str(path))

    source_df = Inputs(spark, data_dir)["silver_socios"]
    assert sample_df.count() == min(500, source_df.count())
    assert not to_multiset(sample_df) - to_multiset(source_df)
    assert [file.name for file in path.parent.glob("[!.]*")] == ["partners.csv"]
    with path.open(newline="", encoding="utf-8") as file:
        assert next(csv.reader(file)) == source_df.columns
    reader = spark.read.options(header=True, escape='"', nullValue="\0")
    assert_same_rows(reader.csv(str(path), PARTNERS.silver_schema), sample_df)


def test_sample_export_rejects_directory_path(spark, tmp_path):
    with pytest.raises(IsADirectoryError):
        export_sample(spark.range(1), str(tmp_path))
