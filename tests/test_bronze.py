import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from firmlake.entities import COMPANIES, PARTNERS
from firmlake.plans import bronze
from firmlake.queries import bronze as queries
from firmlake.sources.delimited import parse_delimited_lines
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import SHARD_PARTITION_COLUMNS
from tests.support import brute_force
from tests.support.odd_tables import zipped
from tests.support.tables import assert_same_rows, get_executed_plan, read_table

FIELD_COUNTS = {"EMPRECSV": 6, "SOCIOCSV": 5}


@pytest.fixture
def partner_file(tmp_path):
    path = tmp_path / "K.SOCIOCSV"
    path.write_text(
        '"1";"2";"JOÃO; \\"J\\"";"";"49";"surplus"\n\n 2 ;1\n', encoding="utf-8"
    )
    return path


PARTNER_RECORDS = [("1", "2", 'JOÃO; "J"', None, "49"), (" 2 ", "1", None, None, None)]


@pytest.mark.parametrize(
    ("query", "suffix"),
    [
        (queries.bronze_companies_ingest, "EMPRECSV"),
        (queries.bronze_partners_ingest, "SOCIOCSV"),
    ],
)
def test_parses_fields_by_position(spark, data_dir, query, suffix):
    expected = [
        (*record, row["ano_mes"], row["lote"])
        for row in read_table(data_dir, "csv_lines")
        if row["file_name"].endswith(suffix)
        for record in brute_force.parse_records([row["line"]], FIELD_COUNTS[suffix])
    ]
    bronze_df = query(spark, data_dir)
    assert_same_rows(bronze_df.drop("data_carga"), expected)
    load_times = {row.data_carga for row in bronze_df.collect()}
    assert len(load_times) <= 1 and None not in load_times


def test_malformed_lines_do_not_fail_parsing_or_affect_other_lines(spark):
    # Synthetic lines, some deliberately corrupted.
    valid_lines = ['"1";" a;\\"b\\" ";;"";é ;surplus', "2;x"]
    bad_lines = [
        "\uffff",
        'a\uffff;"\\"\uffff;";"cut',
        "\ufeff;\0",
        "a;" * 30_000,
        '"',
        '1;"',
        '"1;"',
    ]
    lines = [
        line for bad in bad_lines for valid in valid_lines for line in (bad, valid)
    ]
    lines += [f"{valid};\uffff" for valid in valid_lines]
    lines_df = spark.createDataFrame(list(zip(lines)), "line string").coalesce(1)
    assert_same_rows(
        parse_delimited_lines(lines_df, PARTNERS.file_schema),
        brute_force.parse_records(lines, 5),
    )


def test_long_extra_field_does_not_affect_parsed_values(spark):
    line = r'1;"BAR "ZE" LTDA";"A ""B"" C";"C:\\D";"x" y'
    lines_df = spark.createDataFrame(
        [(line,), (f"{line};{'z' * 50_000}",)], "line string"
    )
    expected = ("1", '"BAR "ZE" LTDA"', '"A ""B"" C"', r"C:\\D", '"x" y')
    assert_same_rows(
        parse_delimited_lines(lines_df, PARTNERS.file_schema), [expected] * 2
    )


def test_ingest_folder_matches_parse_lines(spark, lake, odd_dir, tmp_path):
    # Synthetic lines, some deliberately corrupted.
    bad_lines = ["a;" * 30_000, '5;"', "\x01", '"A ""B"" C";\uffff', "#;é"]
    shards = ["a b", "x:y", "", "01", "50%"]
    edge_case_df = Inputs(spark, odd_dir)["csv_lines"].filter(
        "endswith(file_name, 'SOCIOCSV')"
    )
    extra_rows = [
        ("SOCIOCSV", 1, "2025-09", shard, line)
        for shard in shards
        for line in bad_lines
    ]
    lines_df = edge_case_df.union(
        spark.createDataFrame(extra_rows, edge_case_df.schema)
    )
    lines_df.select("line", *SHARD_PARTITION_COLUMNS).write.partitionBy(
        *SHARD_PARTITION_COLUMNS
    ).text(str(tmp_path / "landing"))

    table = lake.bronze(PARTNERS)
    bronze.ingest_folder(table, PARTNERS, str(tmp_path / "landing"))
    parsed_df = bronze.parse_lines(PARTNERS, lines_df)
    assert_same_rows(table.read().select(parsed_df.columns), parsed_df)
    assert parsed_df.filter("lote = 'x:y'").count() == len(bad_lines)


def test_malformed_line_quarantine(spark, data_dir):
    expected = []
    for row in read_table(data_dir, "csv_lines"):
        line = row["line"]
        n_fields = FIELD_COUNTS.get(row["file_name"][-8:])
        fields, unclosed = brute_force.parse_line(line)
        if (
            n_fields
            and line.strip(brute_force.WHITESPACE)
            and (unclosed or len(fields) < n_fields)
        ):
            reason = "unclosed_quote" if unclosed else "too_few_fields"
            expected.append(
                (row["file_name"], row["line_no"], reason, len(fields), line)
            )
    assert_same_rows(queries.malformed_line_quarantine(spark, data_dir), expected)


def test_ingest_files_appends_to_previous_loads(lake, partner_file, tmp_path):
    latin1_file = tmp_path / "other"
    latin1_file.write_bytes("3|2|AÇO".encode("latin-1"))
    table = lake.bronze(PARTNERS)
    bronze.ingest_files(table, PARTNERS, [partner_file], "2025-09", "01")
    bronze.ingest_files(
        table, PARTNERS, [latin1_file], "2025-09", "2", "|", "ISO-8859-1"
    )
    expected = [(*record, "2025-09", "01") for record in PARTNER_RECORDS]
    expected.append(("3", "2", "AÇO", None, None, "2025-09", "2"))
    assert_same_rows(table.read().drop("data_carga"), expected)


def test_ingest_folder_reads_all_partitions_in_one_load(lake, partner_file, tmp_path):
    table = lake.bronze(PARTNERS)
    landing_dir = tmp_path / "landing"
    partitions = [("2025-09", "01"), ("2025-09", "1"), ("2025-10", "1")]
    for month, shard in partitions:
        folder = landing_dir / f"ano_mes={month}" / f"lote={shard}"
        folder.mkdir(parents=True)
        shutil.copy(partner_file, folder)
    bronze.ingest_folder(table, PARTNERS, str(landing_dir))
    with pytest.raises(Exception, match="lies in no"):
        bronze.ingest_folder(table, PARTNERS, str(partner_file))
    expected = [
        (*record, *partition) for record in PARTNER_RECORDS for partition in partitions
    ]
    assert_same_rows(table.read().drop("data_carga"), expected)


def test_archives_are_loaded_only_if_all_are_valid(lake, partner_file, tmp_path):
    table = lake.bronze(PARTNERS)
    folder = tmp_path / "zips"
    folder.mkdir()
    with pytest.raises(ValueError, match="no archives"):
        bronze.ingest_archives(table, PARTNERS, [folder], "2025-09", "1")

    archive = zipped([("K", partner_file.read_text("utf-8").encode("latin-1"))])
    (folder / "whole.zip").write_bytes(archive)
    # Deliberately truncated to simulate a corrupt archive.
    (folder / "cut.zip").write_bytes(archive[:-9])
    with pytest.raises(ValueError, match="cut.zip is damaged"):
        bronze.ingest_archives(table, PARTNERS, [folder], "2025-09", "1")

    bronze.ingest_archives(table, PARTNERS, [folder / "whole.zip"], "2025-09", "1")
    assert_same_rows(table.read().select(PARTNERS.fields.names), PARTNER_RECORDS)


def test_ingest_files_rejects_empty_file_list(lake):
    with pytest.raises(ValueError, match="no files"):
        bronze.ingest_files(lake.bronze(PARTNERS), PARTNERS, iter([]), "2025-09", "1")
    assert not lake.bronze(PARTNERS).exists()


def test_target_path_can_be_a_month_partition(lake, partner_file):
    table = lake.bronze(PARTNERS)
    month_partition = replace(table, path=f"{table.path}/ano_mes=2025-09")
    bronze.ingest_files(month_partition, PARTNERS, [partner_file], "2025-09", "1")
    assert list(Path(month_partition.path).glob("*.parquet"))

    with pytest.raises(Exception, match="cannot take rows of 2025-10"):
        bronze.ingest_files(month_partition, PARTNERS, [partner_file], "2025-10", "1")
    assert_same_rows(table.read().select("ano_mes"), [("2025-09",)] * 2)


def test_read_month_prunes_other_partitions(spark, lake, odd_dir):
    table = lake.bronze(COMPANIES)
    table.append(Inputs(spark, odd_dir)["bronze_empresas"])
    for path in Path(table.path, "ano_mes=2025-07").glob("*.parquet"):
        path.write_bytes(b"deliberately unreadable")
    assert "PartitionFilters: [(coalesce(ano_mes" in get_executed_plan(
        bronze.read_month(table, "2025-09")
    )


def test_reload_overwrites_only_its_shard_partition(spark, lake, odd_dir):
    table = replace(lake, bronze_partitions=SHARD_PARTITION_COLUMNS).bronze(PARTNERS)
    partners_df = Inputs(spark, odd_dir)["bronze_socios"]
    bronze.reload_shards(table, partners_df)
    rows_before = table.read().collect()
    files_before = set(Path(table.path).rglob("*.parquet"))

    bronze.reload_shards(
        table, partners_df.filter("ano_mes = '2025-08' AND lote = '01'")
    )
    rewritten_files = files_before - set(Path(table.path).rglob("*.parquet"))
    assert {path.parts[-3:-1] for path in rewritten_files} == {
        ("ano_mes=2025-08", "lote=01")
    }
    assert_same_rows(table.read(), rows_before)


def test_reload_rejects_table_not_partitioned_by_shard(lake):
    table = lake.bronze(PARTNERS)
    with pytest.raises(ValueError, match="partitioned by"):
        bronze.reload_shards(table, table.no_rows())
