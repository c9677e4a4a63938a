import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from firmlake.session import build_session
from firmlake.storage.lake import Lake
from tests.support import odd_tables
from tests.support.tables import get_executed_plan, write_tables

JVM_FLAGS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_FLAGS} -Dderby.system.home={temp_dir}",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written(monkeypatch):
    """Return a list that captures the columns, rows and plan of each subsequent DataFrame write."""
    captured_writes = []
    original_write = ClassicDataFrame.write.fget

    def capture_write(df):
        plan = get_executed_plan(df)
        captured_writes.append(
            SimpleNamespace(columns=df.columns, rows=df.collect(), plan=plan)
        )
        return original_write(df)

    monkeypatch.setattr(ClassicDataFrame, "write", property(capture_write))
    return captured_writes


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build(seed=1), n_files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)
