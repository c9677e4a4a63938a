from firmlake.cli import main
from firmlake.entities import COMPANIES
from firmlake.queries.history import COMPANY_HISTORY_SQL
from firmlake.queries.streams import STREAM_SILVER_COMPANIES_SQL
from firmlake.sources.inputs import Inputs
from tests.support import brute_force
from tests.support.tables import assert_matches_sql, assert_same_rows


def test_ingest_and_backfill_build_gold_from_files(lake, tmp_path, capsys):
    (tmp_path / "empresas").write_text(
        "1;acme;2062;49;1,00;03\n2;solo;2135;50;0,00;03\n"
    )
    (tmp_path / "socios").write_text("1;2;a;11;49\n1;2;b;22;49\n")
    for kind in ("empresas", "socios"):
        ingest_args = ["2025-09", "1", str(tmp_path / kind)]
        assert main(["ingest", kind, *ingest_args, "--lake", lake.root]) == 0
    assert main(["backfill", "--lake", lake.root]) == 0
    assert_same_rows(lake.gold.read(), [("1", 2, False, True), ("2", 0, False, False)])

    main(["show", "silver_empresas", "--month", "2025-09", "--lake", lake.root])
    assert "ACME" in capsys.readouterr().out
    main(
        [
            "show",
            "gold",
            "--csv",
            str(tmp_path / "gold.csv"),
            "--rows",
            "1",
            "--lake",
            lake.root,
        ]
    )
    assert len((tmp_path / "gold.csv").read_text().splitlines()) == 2


def test_load_ingests_month_or_lists_available_months(lake, odd_dir, capsys):
    request, _, _ = next(brute_force.get_servable_downloads(odd_dir))
    shards = [request["empresas_zip"][-5], request["socios_zip"][-5]]
    common_args = [
        "--site",
        request["base_url"],
        "--lake",
        lake.root,
        "--inputs",
        odd_dir,
    ]
    assert main(["load", "1999-01", *shards, *common_args]) == 1
    assert request["ano_mes"] in capsys.readouterr().err
    assert main(["load", request["ano_mes"], *shards, *common_args]) == 0
    assert not lake.gold.read().isEmpty()


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "preview")
    assert (
        main(["query", "merge_preview", "--inputs", odd_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5


def test_queries_and_streams_accept_lake_as_input(spark, lake, odd_dir, tmp_path):
    lake.bronze(COMPANIES).append(Inputs(spark, odd_dir)["bronze_empresas"])
    assert main(["compact", "bronze_empresas", "--lake", lake.root]) == 0

    output_path = str(tmp_path / "history")
    assert (
        main(
            ["query", "company_history", "--inputs", lake.root, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output_path), COMPANY_HISTORY_SQL, odd_dir)

    main(
        [
            "stream",
            "stream_silver_companies",
            "--inputs",
            lake.root,
            "--lake",
            lake.root,
        ]
    )
    assert_matches_sql(
        lake.silver(COMPANIES).read(), STREAM_SILVER_COMPANIES_SQL, odd_dir
    )
