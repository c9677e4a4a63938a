from datetime import UTC, datetime

import pytest

from firmlake.entities import COMPANIES, PARTNERS
from firmlake.plans import journal, monthly_load
from firmlake.queries import loads
from firmlake.queries.shared_sql import (
    NEWEST_COMPANIES_SQL,
    NEWEST_PARTNERS_SQL,
    build_gold_sql,
)
from firmlake.queries.silver import (
    SILVER_COMPANIES_MERGE_SQL,
    SILVER_PARTNERS_MERGE_SQL,
)
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import Lake
from tests.support import brute_force
from tests.support.tables import (
    assert_matches_sql,
    to_multiset,
    read_table,
    shuffles_full_scan,
    write_tables,
)

TABLE_SIZES_SQL = f"""
    SELECT 'bronze_empresas' AS table_name, count(*) AS row_count FROM bronze_empresas
    UNION ALL SELECT 'bronze_socios', count(*) FROM bronze_socios
    UNION ALL SELECT unnest(['silver_empresas', 'gold']), count(cnpj) FROM ({NEWEST_COMPANIES_SQL})
    UNION ALL SELECT 'silver_socios', count(cnpj || documento_socio || tipo_socio)
    FROM ({NEWEST_PARTNERS_SQL})
"""


@pytest.fixture
def unpacked_dir(data_dir, tmp_path):
    """Write input tables with bronze rows extracted from the servable archives without Spark."""
    tables = {
        name: read_table(data_dir, name)
        for name in ("silver_empresas", "silver_socios")
    }
    downloads = brute_force.get_servable_downloads(data_dir)
    by_url = {
        download["url"]: (request, kind, download)
        for request, kind, download in downloads
    }
    for request, kind, download in by_url.values():
        load_metadata = datetime(2026, 1, 1, tzinfo=UTC), request["ano_mes"], ""
        for data in brute_force.members(download["content"]).values():
            records = brute_force.parse_records(
                brute_force.decode_lines(data), 5 + (kind == "empresas")
            )
            tables.setdefault(f"bronze_{kind}", []).extend(
                (*row, *load_metadata) for row in records
            )
    return write_tables(tmp_path / "unpacked", tables)


def read_lake_contents(lake):
    return {
        name: to_multiset(table.read().drop("data_carga"))
        for name, table in lake.layers().items()
    }


@pytest.fixture(scope="module")
def deliveries(spark, odd_dir):
    return Inputs(spark, odd_dir).deliveries()


@pytest.fixture(scope="module")
def uninterrupted(spark, deliveries):
    lake = Lake.fresh(spark)
    monthly_load.load_requests(lake, *deliveries)
    return read_lake_contents(lake)


def test_end_to_end(spark, data_dir, unpacked_dir):
    gold_sql = build_gold_sql(SILVER_COMPANIES_MERGE_SQL, SILVER_PARTNERS_MERGE_SQL)
    result_df = loads.monthly_load_end_to_end(spark, data_dir)
    assert_matches_sql(
        result_df, f"FROM ({gold_sql}) WHERE cnpj IS NOT NULL", unpacked_dir
    )


def test_restart(spark, data_dir, unpacked_dir):
    assert_matches_sql(
        loads.monthly_load_restart(spark, data_dir), TABLE_SIZES_SQL, unpacked_dir
    )


def test_stop_after_skips_downstream_tables_until_resumed(
    lake, deliveries, uninterrupted
):
    monthly_load.load_requests(lake, *deliveries, stop_after="silver_empresas")
    assert [table.exists() for table in lake.layers().values()] == [True] * 3 + [
        False
    ] * 2
    monthly_load.load_requests(lake, *deliveries)
    assert read_lake_contents(lake) == uninterrupted
    assert len(journal.list_loads(lake)) == 1


def test_crash_before_any_step_marker_causes_no_data_loss_or_duplicates(
    lake, deliveries, uninterrupted, monkeypatch
):
    original_mark = journal.Load.mark
    steps_to_fail = ["listed", *monthly_load.STEPS]

    def fail_once_per_step(load, step):
        if step in steps_to_fail:
            steps_to_fail.remove(step)
            raise InterruptedError(step)
        original_mark(load, step)

    monkeypatch.setattr(journal.Load, "mark", fail_once_per_step)
    while steps_to_fail:
        with pytest.raises(InterruptedError):
            monthly_load.load_requests(lake, *deliveries)
    monthly_load.load_requests(lake, *deliveries)
    assert read_lake_contents(lake) == uninterrupted


@pytest.mark.parametrize("first_month", ["2025-11", "2025-12"])
def test_load_is_independent_of_request_order(
    lake, deliveries, uninterrupted, first_month
):
    requests_df, *fetched_dfs = deliveries
    monthly_load.load_requests(
        lake, requests_df.filter(requests_df.ano_mes == first_month), *fetched_dfs
    )
    monthly_load.load_requests(lake, requests_df, *fetched_dfs)
    assert len(journal.list_loads(lake)) == 2
    assert read_lake_contents(lake) == uninterrupted


def test_incremental_load_shuffles_only_its_own_archives_and_keys(
    lake, deliveries, settings, written, monkeypatch
):
    requests_df, *fetched_dfs = deliveries
    monthly_load.load_requests(
        lake, requests_df.filter("ano_mes = '2025-12'"), *fetched_dfs
    )
    deduplicated_keys = {}
    original_greatest_per_key = monthly_load.greatest_per_key

    def spy_greatest_per_key(df, key, order):
        deduplicated_keys[key] = set(to_multiset(df.select(*key)))
        return original_greatest_per_key(df, key, order)

    monkeypatch.setattr(monthly_load, "greatest_per_key", spy_greatest_per_key)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monthly_load.load_requests(lake, requests_df, *fetched_dfs)
    assert any("content#" in write.plan for write in written)
    assert not any(shuffles_full_scan(write.plan, "content#") for write in written)
    for entity in (COMPANIES, PARTNERS):
        cleaned_df = entity.clean(lake.bronze(entity).read())
        latest_load_df = cleaned_df.filter(
            cleaned_df.data_carga == journal.list_loads(lake)[-1].time
        )
        assert deduplicated_keys[entity.key] == set(
            to_multiset(latest_load_df.select(*entity.key))
        )


def test_unknown_month_is_rejected_before_loading(lake, deliveries):
    with pytest.raises(
        monthly_load.RequestRefused, match="month_missing.*2025-11, 2025-12"
    ):
        monthly_load.load_month(
            lake, "https://a.example/pub", "1999-01", 1, 1, *deliveries[1:]
        )
    assert not any(table.exists() for table in lake.layers().values())
