"""Schema definitions for the registry source files and lake tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, True, {"comment": comment})
            for name, dtype, comment in columns
        ]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column typed as a string, to preserve raw values."""
    return StructType(
        [StructField(field.name, _TEXT, True, field.metadata) for field in schema]
    )


COMPANY = _build_schema(
    ("cnpj", _TEXT, "Eight-digit company number"),
    ("razao_social", _TEXT, "Registered name"),
    ("natureza_juridica", _INT, "Legal form code"),
    ("qualificacao_responsavel", _INT, "Role code of the person in charge"),
    ("capital_social", DoubleType(), "Declared capital"),
    ("cod_porte", _TEXT, "Size class: 00 not stated, 01 micro, 03 small, 05 other"),
)

PARTNER = _build_schema(
    ("cnpj", _TEXT, "Number of the company that the partner belongs to"),
    ("tipo_socio", _INT, "1 company, 2 person, 3 resident abroad"),
    ("nome_socio", _TEXT, "Name of the person or firm"),
    ("documento_socio", _TEXT, "Tax number, often masked; nines for foreigners"),
    ("codigo_qualificacao_socio", _TEXT, "Role code of the partner"),
)

LOAD_METADATA = _build_schema(
    ("data_carga", _TIME, "Time of the load"),
    ("ano_mes", _TEXT, "Month of the delivery, YYYY-MM"),
)

SHARD = _build_schema(("lote", _TEXT, "Shard of the month's delivery"))

GOLD = _build_schema(
    ("cnpj", _TEXT, "Eight-digit company number"),
    ("qtde_socios", _LONG, "Number of distinct partner documents"),
    ("flag_socio_estrangeiro", BooleanType(), "Whether any partner is foreign"),
    (
        "doc_alvo",
        BooleanType(),
        "Whether the company is small and has several partners",
    ),
)

MONTHLY_GOLD = StructType([LOAD_METADATA["ano_mes"], *GOLD])

FILE_LINES = _build_schema(
    ("file_name", _TEXT, "Name of the unpacked file"),
    ("line_no", _LONG, "Position in the file, from 1"),
    ("ano_mes", _TEXT, "Month of the delivery"),
    ("lote", _TEXT, "Shard of the delivery"),
    ("line", _TEXT, "The line without its ending"),
)

DOWNLOADS = _build_schema(
    ("download_id", _LONG, "Unique number of the download"),
    ("url", _TEXT, "Address of the archive"),
    ("downloaded_at", _TIME, "Time of the download"),
    ("content", BinaryType(), "Bytes received, null if the download was lost"),
)

FILINGS = _build_schema(
    ("filing_id", _LONG, "Unique number of the filing"),
    ("cnpj", _TEXT, "Number of the filing company, as typed"),
    ("tipo_socio", _TEXT, "Type of the partner, as typed"),
    (
        "documento_socio",
        _TEXT,
        "Tax number of the partner, as typed and mostly unmasked",
    ),
    ("filed_at", _TIME, "Time of the filing"),
)

PAGES = _build_schema(
    ("fetch_id", _LONG, "Unique number of the fetch"),
    ("url", _TEXT, "Address of the folder listing"),
    ("fetched_at", _TIME, "Time of the fetch"),
    ("http_status", _INT, "Status of the answer, null without one"),
    ("html", _TEXT, "Body of the answer"),
)

REQUESTS = _build_schema(
    ("request_id", _LONG, "Unique number of the request"),
    ("base_url", _TEXT, "Address of the publishing site, ending in a slash"),
    ("ano_mes", _TEXT, "Month asked for"),
    ("empresas_zip", _TEXT, "File name of the company archive"),
    ("socios_zip", _TEXT, "File name of the partner archive"),
    ("requested_at", _TIME, "Time of the request"),
)
