"""Tests that silver and gold jobs are idempotent and independent of batching and input order."""

import pytest

from firmlake.entities import COMPANIES, ENTITIES, PARTNERS
from firmlake.plans import gold, monthly_load, silver
from firmlake.queries import loads
from firmlake.queries import silver as queries
from firmlake.sources.inputs import Inputs
from tests.support.tables import assert_matches_sql, assert_same_rows, get_executed_plan


@pytest.fixture
def tables(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.kind)
def test_latest_records_are_independent_of_order_and_duplicates(tables, entity):
    bronze_df = tables[entity.bronze_name]
    duplicated_df = bronze_df.union(bronze_df).repartition(7)
    latest_dfs = [
        silver.get_latest_records(entity, df).drop("n_rows")
        for df in (bronze_df, duplicated_df)
    ]
    assert_same_rows(*latest_dfs)


def test_monthly_backfill_matches_single_pass_and_is_idempotent(lake, tables, odd_dir):
    table = queries.working_copy(lake, tables, PARTNERS)
    for month in ["2025-07", "2025-08", "2025-09", "2025-10"]:
        silver.backfill(table, PARTNERS, tables["bronze_socios"], [month])
    assert_matches_sql(table.read(), queries.SILVER_PARTNERS_BACKFILL_SQL, odd_dir)

    files_before = sorted(table.read().inputFiles())
    for months in [["2025-07"], None]:
        silver.backfill(table, PARTNERS, tables["bronze_socios"], months)
    assert sorted(table.read().inputFiles()) == files_before


def test_delete_departed_partners_is_idempotent(lake, tables):
    table = queries.working_copy(lake, tables, PARTNERS)
    silver.delete_departed_partners(table, tables["bronze_socios"])
    files_before = sorted(table.read().inputFiles())
    silver.delete_departed_partners(table, tables["bronze_socios"])
    assert sorted(table.read().inputFiles()) == files_before


def test_incremental_gold_refresh_matches_full_rebuild(lake, tables):
    lake.gold.overwrite(gold.build_company_flat(*tables.silver()))
    bronze = tables.bronze()
    gold.refresh(lake.gold, *tables.silver(), bronze[COMPANIES], bronze[PARTNERS])
    refreshed_rows = lake.gold.read().filter("cnpj IS NOT NULL").collect()
    assert gold.refresh(
        lake.gold, *tables.silver(), bronze[COMPANIES], bronze[PARTNERS]
    ).isEmpty()

    for entity, df in bronze.items():
        silver.merge_month(
            queries.working_copy(lake, tables, entity), entity, df, "2025-09"
        )
    gold.rebuild(lake)
    assert_same_rows(lake.gold.read().filter("cnpj IS NOT NULL"), refreshed_rows)


def test_build_from_bronze_is_idempotent(lake, tables, odd_dir):
    for _ in range(2):
        monthly_load.build_from_bronze(lake, tables.bronze())
    assert_matches_sql(lake.gold.read(), loads.LAKE_FIRST_LOAD_SQL, odd_dir)


def test_gold_prunes_unused_columns(tables):
    plan = get_executed_plan(gold.build_company_flat(*tables.silver()))
    assert not any(token in plan for token in ("razao_social", "nome_socio", "Python"))
