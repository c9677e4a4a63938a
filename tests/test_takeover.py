from pathlib import Path

import pytest
from firmlake.plans import monthly_load, takeover
from firmlake.sources.inputs import Inputs
from firmlake.storage.table import Table


def write_legacy_lake(
    spark, odd_dir, root, table_names=monthly_load.STEPS, drop_columns=()
):
    for name in table_names:
        df = Inputs(spark, odd_dir)[name].withColumnRenamed("data_carga", "dataCarga")
        writer = df.drop("lote", *drop_columns).write.partitionBy("ano_mes")
        writer.orc(f"{root}/{name.replace('_', '/')}")
    return str(root)


@pytest.fixture(scope="module")
def old_root(spark, odd_dir, tmp_path_factory):
    return write_legacy_lake(spark, odd_dir, tmp_path_factory.mktemp("old"))


def get_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


@pytest.mark.parametrize(
    ("without", "complaint"),
    [((), "no table at .*silver/"), (("cod_porte",), "cod_porte")],
)
def test_import_rejects_missing_tables_or_columns(
    spark, lake, odd_dir, tmp_path, without, complaint
):
    root = write_legacy_lake(
        spark, odd_dir, tmp_path / "old", ["bronze_empresas"], without
    )
    with pytest.raises(takeover.ImportRefused, match=complaint):
        takeover.import_lake(lake, root, "orc")
    assert not Path(lake.root).exists()


def test_import_rejects_non_empty_target_lake(lake, old_root):
    lake.gold.create_if_absent()
    with pytest.raises(takeover.ImportRefused, match="not empty"):
        takeover.import_lake(lake, old_root, "orc")


def test_import_fails_on_row_count_mismatch(lake, old_root, monkeypatch):
    monkeypatch.setattr(Table, "overwrite", lambda table, df: table.append(df.dropna()))
    with pytest.raises(RuntimeError, match="rows by month"):
        takeover.import_lake(lake, old_root, "orc")
    assert not lake.gold.exists()
