"""Tests for audit cases that randomly generated tables rarely cover. All rows are synthetic."""

import re
from datetime import UTC, datetime

from firmlake.queries import audits, history
from tests.support.tables import assert_same_rows, get_executed_plan, write_tables

LOADED, RERUN = (datetime(2025, 10, day, tzinfo=UTC) for day in (1, 2))


def row(cnpj, **overrides):
    return {
        "cnpj": cnpj,
        "data_carga": LOADED,
        "ano_mes": "2025-07",
        "lote": "1",
        **overrides,
    }


def test_name_repair_requires_unique_match_within_company(spark, tmp_path):
    bronze_names = [
        ("1", "Aço  Sul"),
        ("1", "AÇO SUL"),
        ("2", "AÇO SUL"),
        ("2", "AÑO SUL"),
    ]
    tables = {
        # Deliberately corrupted names.
        "silver_empresas": [
            row(cnpj, razao_social="A\ufffdO SUL") for cnpj in ("1", "2", "3")
        ],
        "bronze_empresas": [
            row(cnpj, razao_social=name) for cnpj, name in bronze_names
        ],
    }
    result_df = audits.garbled_name_repairs(spark, write_tables(tmp_path, tables))
    expected = [("1", "AÇO SUL"), ("2", None), ("3", None)]
    assert_same_rows(result_df.select("cnpj", "repaired_name"), expected)


def test_malformed_cnpj_is_reported_with_unmatched_partner_count(spark, tmp_path):
    tables = {
        "silver_empresas": [
            row(cnpj) for cnpj in ("00000001", "1", "00.000.002", "n/d", None)
        ],
        "silver_socios": [
            row("00000002", documento_socio=document) for document in ("7", "7", "8")
        ],
    }
    result_df = audits.misnumbered_companies(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        result_df, [("1", "00000001", True, 0), ("00.000.002", "00000002", False, 2)]
    )


def test_short_load_detection_compares_row_counts_within_shard(spark, tmp_path):
    rows = [
        *[row("1")] * 10,
        *[row("1", ano_mes="2025-08")] * 4,
        *[row("1", ano_mes="2025-08", data_carga=RERUN)] * 10,
        row("2", lote="small"),
    ]
    result_df = audits.short_loads(
        spark, write_tables(tmp_path, {"bronze_socios": rows})
    )
    assert_same_rows(
        result_df, [("bronze_socios", "2025-08", "1", LOADED, 4, 10.0, True)]
    )


def test_company_is_not_reported_missing_when_shard_was_not_loaded(spark, tmp_path):
    rows = [
        row("gone"),
        row("stays"),
        row("stays", ano_mes="2025-08"),
        row("waits", lote="2"),
    ]
    result_df = history.vanished_companies(
        spark, write_tables(tmp_path, {"bronze_empresas": rows})
    )
    assert_same_rows(result_df, [("gone", "1", "2025-07", "2025-08")])


def test_company_is_not_reported_missing_when_cnpj_format_changes(spark, tmp_path):
    july = [row(cnpj) for cnpj in ("02836044", "17", "00.000.005", "5")]
    august = [row(cnpj, ano_mes="2025-08") for cnpj in ("2836044", "00.000.017")]
    data_dir = write_tables(tmp_path, {"bronze_empresas": july + august})
    assert_same_rows(
        history.vanished_companies(spark, data_dir), [("5", "1", "2025-07", "2025-08")]
    )


def test_check_digit_validation_infers_document_type_from_format(spark, tmp_path):
    documents = [
        "000.000.001-90",
        "00000000190",
        "1" * 11,
        "9" * 14,
        "***000001**",
        "0" * 13 + "1",
    ]
    filings = [
        (n, str(n), "1", document, LOADED) for n, document in enumerate(documents)
    ]
    data_dir = write_tables(tmp_path, {"partner_filings": filings})
    result_df = audits.document_check_digits(spark, data_dir)
    expected = [
        ("00000000190", "person", "91", 2, 2),
        ("0" * 13 + "1", "company", "00", 1, 1),
    ]
    assert_same_rows(result_df.drop("table_name"), expected)


def make_unissued_cnpj(cnpj_root):
    """Return a full CNPJ with valid check digits, using the never-issued branch number 0000."""
    cnpj = f"{cnpj_root}0000"
    for _ in range(2):
        remainder = (
            sum(int(digit) * (2 + n % 8) for n, digit in enumerate(cnpj[::-1])) % 11
        )
        cnpj += str(0 if remainder < 2 else 11 - remainder)
    return cnpj


def test_cnpj_repair_requires_unique_match_to_known_company(spark, tmp_path):
    valid = make_unissued_cnpj("01234567")
    unknown = make_unissued_cnpj("87654321")
    substituted = f"9{valid[1:]}"
    transposed = f"021{valid[3:]}"
    unmatched = f"1{unknown[1:]}"
    # Two companies with the same check digits, and a CNPJ that differs from each by one digit.
    first = make_unissued_cnpj("55555500")
    candidates = (make_unissued_cnpj(f"555555{n}") for n in range(11, 100) if n % 10)
    second = next(cnpj for cnpj in candidates if cnpj[12:] == first[12:])
    ambiguous = first[:7] + second[7:]
    documents = [
        valid,
        substituted,
        substituted,
        transposed,
        unmatched,
        ambiguous,
        "00000000190",
        None,
    ]
    tables = {
        "partner_filings": [
            (n, "1", "1", document, LOADED) for n, document in enumerate(documents)
        ],
        "silver_empresas": [row(cnpj) for cnpj in ("1.234.567", first[:8], None)],
        "bronze_empresas": [row(cnpj) for cnpj in ("01234567", second[:8])],
    }
    expected = [(substituted, 2, 1, valid), (transposed, 1, 1, valid)]
    expected += [(unmatched, 1, 0, None), (ambiguous, 1, 2, None)]
    assert_same_rows(
        audits.check_digit_repairs(spark, write_tables(tmp_path, tables)), expected
    )


def test_reconciliation_handles_nulls_duplicates_and_keys_in_multiple_shards(
    spark, tmp_path
):
    def make_partner_row(cnpj, document, partner_type, **overrides):
        return row(cnpj, documento_socio=document, tipo_socio=partner_type, **overrides)

    tables = {
        "bronze_empresas": [
            *(row(cnpj) for cnpj in ("1", " 1 ", "2", "2", "2", None, " ")),
            *(row(cnpj, ano_mes=None, lote=None) for cnpj in ("1", "2")),
            row(None, lote="2"),
        ],
        "silver_empresas": [row(cnpj) for cnpj in ("1", "1", "9", None)],
        "bronze_socios": [
            *(
                make_partner_row("1", document, "2")
                for document in ("7", "7.", "8", "", "-", None)
            ),
            *(
                make_partner_row("1", "7", partner_type, ano_mes="2025-08")
                for partner_type in ("02", "1", "x")
            ),
        ],
        "silver_socios": [
            make_partner_row("1", *key)
            for key in [("7", 2), ("7", 2), ("", 2), (None, 2), ("7", None)]
        ],
    }
    result_df = audits.layer_reconciliation(
        spark, write_tables(tmp_path, tables, n_files=3)
    )
    expected = [
        ("bronze_empresas", "2025-07", "1", 7, 2, 1, 1, 3),
        ("bronze_empresas", "2025-07", "2", 1, 1, 0, 0, 0),
        ("bronze_empresas", None, None, 2, 0, 1, 1, 0),
        ("bronze_socios", "2025-07", "1", 6, 1, 2, 1, 2),
        ("bronze_socios", "2025-08", "1", 3, 1, 1, 1, 0),
    ]
    assert_same_rows(result_df, expected)


def test_reconciliation_partially_aggregates_keys_and_shuffles_them_once(
    spark, tmp_path, written
):
    rows = [row(str(n % 5), lote=str(n % 2)) for n in range(30)]
    table_names = [
        "bronze_empresas",
        "bronze_socios",
        "silver_empresas",
        "silver_socios",
    ]
    result_df = audits.layer_reconciliation(
        spark, write_tables(tmp_path, dict.fromkeys(table_names, rows))
    )
    plans = "\n".join(
        [*(write.plan for write in written), get_executed_plan(result_df)]
    )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(.*cnpj.*\n(.*)", plans)
    assert len(shuffle_inputs) == 2 and all(
        "partial_" in node for node in shuffle_inputs
    )
    assert not re.search("Join.*cnpj", plans)
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"
