"""Tests for reissued archives and load rollbacks. All rows and sites are synthetic."""

import re
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from firmlake.cli import main
from firmlake.entities import COMPANIES, ENTITIES, PARTNERS
from firmlake.plans import corrections, gold, monthly_load
from firmlake.queries import loads
from firmlake.queries.shared_sql import build_gold_sql
from firmlake.queries.silver import (
    SILVER_COMPANIES_MERGE_SQL,
    SILVER_PARTNERS_MERGE_SQL,
)
from tests.support import brute_force
from tests.support.odd_tables import zipped
from tests.support.tables import assert_same_rows, read_table, run_sql, write_tables

EARLY, LATE, LAST = (datetime(2025, 11, day, tzinfo=UTC) for day in (1, 2, 3))


def make_download(download_id, url_path, downloaded_at, *lines):
    return (
        download_id,
        f"https://a.example/{url_path}.zip",
        downloaded_at,
        zipped([("m", "\n".join(lines))]),
    )


def test_reissue_affects_only_corrected_or_new_rows(spark, tmp_path):
    companies = ["1;a;;;;05", "2;b;;;;03", "3;c;;;;05", "4;d;;;;03"]
    partners = [f"{cnpj};2;x;{document}" for cnpj in "134" for document in (11, 22)]
    corrected = ["1;a;;;;03", "2;b;;;;03", "3;c;;;;03", "5;e;;;;01"]
    tables = {
        "zip_downloads": [
            make_download(1, "2025-11/Empresas1", EARLY, *companies),
            make_download(2, "2025-11/Socios1", EARLY, *partners),
            make_download(3, "2025-12/Empresas1", EARLY, "3;c;;;;01"),
            make_download(4, "2025-12/Cnaes", EARLY, "8;not a company"),
        ],
        "zip_reissues": [
            make_download(1, "2025-11/Socios1", EARLY, "2;2;y;***999999**"),
            make_download(2, "2025-11/Empresas1", LATE, "6;withdrawn again;;;;03"),
            make_download(3, "2025-11/Empresas1", LATE, *corrected),
            (
                4,
                "https://a.example/2025-11/Empresas1.zip",
                LAST,
                b"deliberately damaged",
            ),
            make_download(5, "2025-12/Cnaes", LATE, "9;not a company"),
        ],
    }
    expected = [
        ("1", "update", 2, False, True, 2, False, False),
        ("2", "update", 1, True, False, 0, False, False),
        ("5", "insert", 0, False, False, None, None, None),
    ]
    assert_same_rows(
        loads.reissued_archive_reload(spark, write_tables(tmp_path, tables)), expected
    )


def test_reissue_reload_matches_brute_force(spark, data_dir, tmp_path):
    archive_versions = defaultdict(list)
    for source_rank, name in enumerate(["zip_downloads", "zip_reissues"]):
        for row in read_table(data_dir, name):
            match = re.search(
                r"(?i)/(\d{4}-\d\d)/(empresas|socios)[\w-]*\.zip$", row["url"]
            )
            if match and brute_force.members(row["content"]):
                sort_key = row["downloaded_at"], source_rank, row["download_id"]
                archive_versions[row["url"], match[1], match[2].lower()].append(
                    (sort_key, row["content"])
                )

    tables, gold_snapshots = defaultdict(list), []
    for entity in ENTITIES:
        tables[entity.silver_name] = read_table(data_dir, entity.silver_name)
    for load_time, select_version in [(EARLY, min), (LATE, max)]:
        for (_, month, kind), versions in archive_versions.items():
            if select_version is min or min(versions)[1] != max(versions)[1]:
                for data in brute_force.members(select_version(versions)[1]).values():
                    lines = brute_force.decode_lines(data)
                    rows = brute_force.parse_records(lines, 5 + (kind == "empresas"))
                    tables[f"bronze_{kind}"] += [
                        (*row, load_time, month, "") for row in rows
                    ]
        gold_sql = build_gold_sql(SILVER_COMPANIES_MERGE_SQL, SILVER_PARTNERS_MERGE_SQL)
        _, rows = run_sql(
            gold_sql, write_tables(tmp_path / select_version.__name__, tables)
        )
        gold_snapshots.append(
            {cnpj: measures for cnpj, *measures in rows if cnpj is not None}
        )
    old, new = gold_snapshots
    expected = [
        (
            cnpj,
            "update" if cnpj in old else "insert",
            *measures,
            *old.get(cnpj, [None] * 3),
        )
        for cnpj, measures in new.items()
        if measures != old.get(cnpj)
    ]
    assert_same_rows(loads.reissued_archive_reload(spark, data_dir), expected)


def test_withdraw_restores_previous_rows_and_recovers_from_interruption(
    spark, lake, monkeypatch
):
    good = (EARLY, "2025-08", "1")
    bad = (LATE, "2025-09", "1")
    sizes = [("1", "03", good), ("1", "05", bad), ("2", "03", bad), (None, "03", bad)]
    documents = [
        ("11", good),
        ("22", good),
        (None, good),
        (None, bad),
        ("***999999**", bad),
    ]
    bronze_rows = {
        COMPANIES: [
            (cnpj, "a", None, None, None, size, *load) for cnpj, size, load in sizes
        ],
        PARTNERS: [
            ("1", "2", "x", document, None, *load) for document, load in documents
        ],
    }
    for entity, rows in bronze_rows.items():
        lake.bronze(entity).append(spark.createDataFrame(rows, entity.bronze_schema))
    monthly_load.build_from_bronze(
        lake, {kind: lake.bronze(kind).read() for kind in ENTITIES}
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "recompute", raise_interrupted)
        corrections.withdraw(
            lake, [corrections.get_latest_load(lake, kind) for kind in ENTITIES]
        )
    for kind in ("empresas", "socios", "socios"):
        assert (
            main(
                [
                    "withdraw",
                    kind,
                    "2025-09",
                    "1",
                    LATE.isoformat(),
                    "--lake",
                    lake.root,
                ]
            )
            == 0
        )

    assert_same_rows(lake.gold.read(), [("1", 2, False, True)])
    for entity, n_rows in [(COMPANIES, 1), (PARTNERS, 3)]:
        for table in (lake.bronze(entity), lake.silver(entity)):
            assert_same_rows(table.read().select("ano_mes"), [("2025-08",)] * n_rows)
