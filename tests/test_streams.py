import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from firmlake.entities import COMPANIES, PARTNERS
from firmlake.plans import gold
from firmlake.queries import loads, streams
from firmlake.sources.inputs import SCHEMAS, Inputs
from firmlake.streaming import layers
from tests.support import brute_force
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    read_table,
    shuffles_full_scan,
    write_tables,
)

STATIC_TABLES = ("silver_empresas", "silver_socios")
STREAMS = [query for name, query in vars(streams).items() if name.startswith("stream_")]


def test_stream_bronze_ingest(spark, data_dir):
    table_by_suffix = {"EMPRECSV": "bronze_empresas", "SOCIOCSV": "bronze_socios"}
    shards = defaultdict(list)
    for row in read_table(data_dir, "csv_lines"):
        if table := table_by_suffix.get(row["file_name"][-8:]):
            for (cnpj,) in brute_force.parse_records([row["line"]], 1):
                shards[table, row["ano_mes"], row["lote"]].append(cnpj)
    expected = [
        (*shard, len(cnpjs), len(set(cnpjs) - {None}))
        for shard, cnpjs in shards.items()
    ]
    assert_same_rows(streams.stream_bronze_ingest(spark, data_dir), expected)


def test_stream_archive_discovery(spark, data_dir):
    fetch_times = defaultdict(list)
    for page in brute_force.read_successful_fetches(data_dir):
        for archive in brute_force.listed_archives(page):
            fetch_times[archive].append(page["fetched_at"])
    expected = [
        (*archive, min(times), max(times), len(times))
        for archive, times in fetch_times.items()
    ]
    assert_same_rows(streams.stream_archive_discovery(spark, data_dir), expected)


def uncommit_last_batch(lake):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    for commits_dir in Path(lake.root).glob("control/streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_result_is_independent_of_arrival_order_restarts_and_replays(
    spark, lake, odd_dir, tmp_path, query
):
    input_dir = write_tables(
        tmp_path / "in", {name: read_table(odd_dir, name) for name in STATIC_TABLES}
    )
    for part in range(3):
        for name in SCHEMAS.keys() - set(STATIC_TABLES):
            rows = read_table(odd_dir, name)
            random.Random(name).shuffle(rows)
            add_file(input_dir, name, rows[part::3])
        query(spark, input_dir, lake)
        uncommit_last_batch(lake)
    expected = query(spark, odd_dir).collect()
    assert expected
    assert_same_rows(query(spark, input_dir, lake), expected)


def test_streaming_and_batch_silver_produce_same_gold(spark, odd_dir):
    companies_df = streams.stream_silver_companies(spark, odd_dir)
    gold_df = gold.build_company_flat(
        companies_df, streams.stream_silver_partners(spark, odd_dir)
    )
    assert_same_rows(
        gold_df, loads.lake_first_load(spark, odd_dir).filter("cnpj IS NOT NULL")
    )


@pytest.mark.parametrize(
    ("query", "standing"),
    [
        (streams.stream_gold_upkeep, "silver_socios"),
        (streams.stream_new_partners, "silver_socios"),
        (streams.stream_silver_partners, "silver/socios"),
    ],
)
def test_small_batch_does_not_shuffle_existing_table(
    spark, lake, sample_dir, tmp_path, settings, request, query, standing
):
    names = (*STATIC_TABLES, "bronze_socios")
    input_dir = write_tables(
        tmp_path / "in", {name: read_table(sample_dir, name) for name in names}
    )
    n_rows = query(spark, input_dir, lake).count()
    cnpj = read_table(sample_dir, "silver_empresas")[9]["cnpj"]
    new_row = read_table(sample_dir, "bronze_socios")[0] | {
        "cnpj": cnpj,
        "documento_socio": "7",
    }
    existing_row = next(
        row
        for row in read_table(sample_dir, "silver_socios")
        if None not in row.values()
    )
    duplicate_key_row = new_row | {
        name: str(existing_row[name]) for name in PARTNERS.key
    }
    add_file(
        input_dir, "bronze_socios", [new_row | {"tipo_socio": "2"}, duplicate_key_row]
    )

    # The micro-batch fits under this broadcast threshold, but the existing tables do not.
    limits = {"autoBroadcastJoinThreshold": "4k", "maxMetadataStringLength": "999"}
    settings({f"spark.sql.{name}": value for name, value in limits.items()})
    writes = request.getfixturevalue("written")
    query(spark, input_dir, lake)
    assert any(standing in write.plan for write in writes)
    assert not any(shuffles_full_scan(write.plan, standing) for write in writes)
    assert sum(len(write.rows) for write in writes) < 1.1 * n_rows


def test_stream_join_on_hot_url_emits_each_match_once(spark, tmp_path):
    base_url = "https://a.example/"
    start_time = datetime(2025, 11, 1, 12, tzinfo=UTC)
    times = [start_time + timedelta(minutes=2 * n) for n in range(40)]
    request = {
        "base_url": base_url,
        "ano_mes": "2025-11",
        "empresas_zip": "Empresas1.zip",
    }
    download = {"url": f"{base_url}2025-11/Empresas1.zip", "content": b"made up"}
    tables = {
        "load_requests": [
            request | {"request_id": n, "requested_at": time}
            for n, time in enumerate(times)
        ],
        "zip_downloads": [
            download | {"download_id": n, "downloaded_at": time}
            for n, time in enumerate(times)
        ],
    }
    expected = [
        (request_id, "empresas", download_id, 120 * (download_id - request_id))
        for request_id in range(40)
        for download_id in range(request_id, min(request_id + 31, 40))
    ]
    result_df = streams.stream_request_fulfilment(spark, write_tables(tmp_path, tables))
    assert_same_rows(result_df, expected)


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, lake, odd_dir
):
    streams.stream_download_monitor(spark, odd_dir, lake)
    assert list(Path(lake.root).rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_gold_recovers_from_interrupted_rewrite(spark, lake, odd_dir):
    streams.stream_gold_upkeep(spark, odd_dir, lake)
    for path in Path(lake.gold.path).iterdir():
        path.unlink()
    recovered_df = streams.stream_gold_upkeep(spark, odd_dir, lake)
    assert_matches_sql(recovered_df, streams.STREAM_GOLD_UPKEEP_SQL, odd_dir)


def test_stream_stays_active_with_processing_time_trigger(spark, lake, odd_dir):
    stream_df = Inputs(spark, odd_dir).stream("bronze_empresas", files_per_batch=1)
    job = layers.upsert_silver(lake, COMPANIES, stream_df, interval="100 milliseconds")
    job.query.processAllAvailable()
    assert job.query.isActive
    job.query.stop()
    assert_matches_sql(job.result(), streams.STREAM_SILVER_COMPANIES_SQL, odd_dir)


def test_mixing_batch_and_streaming_appends_is_rejected(spark, lake, odd_dir):
    tables = Inputs(spark, odd_dir)
    lake.bronze(PARTNERS).append(tables["bronze_socios"])
    with pytest.raises(RuntimeError, match="would hide"):
        layers.ingest_bronze(lake, PARTNERS, tables.stream("csv_lines"))

    layers.ingest_bronze(lake, COMPANIES, tables.stream("csv_lines")).result()
    with pytest.raises(RuntimeError, match="would go unseen"):
        lake.bronze(COMPANIES).append(tables["bronze_empresas"])
