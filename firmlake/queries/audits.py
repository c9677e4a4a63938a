"""Load audits and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES
from firmlake.operators.joins import union_by_name
from firmlake.plans import load_audits, quality
from firmlake.queries.shared_sql import CLEAN_COMPANIES_SQL, CLEAN_PARTNERS_SQL
from firmlake.sources.inputs import Inputs

_LOAD_SIZES_SQL = """
    SELECT 'bronze_empresas' AS table_name, ano_mes, lote, data_carga, count(*) AS n_rows
    FROM bronze_empresas GROUP BY ALL
    UNION ALL
    SELECT 'bronze_socios', ano_mes, lote, data_carga, count(*) FROM bronze_socios GROUP BY ALL
"""


def load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bronze load with its row count and local time, flagging reruns and late loads."""
    return load_audits.describe_loads(Inputs(spark, data_dir).bronze())


LOAD_JOURNAL_SQL = f"""
    WITH loads AS ({_LOAD_SIZES_SQL})
    SELECT *,
           strftime(timezone('America/Sao_Paulo', data_carga), '%Y-%m-%d %H:%M:%S') AS local_time,
           (row_number() OVER (PARTITION BY table_name, ano_mes, lote ORDER BY data_carga))::INT
               AS attempt,
           EXISTS (
               FROM loads AS other WHERE other.table_name = this.table_name
                 AND other.ano_mes > this.ano_mes AND other.data_carga < this.data_carga
           ) AS is_late
    FROM loads AS this
"""


def short_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that are likely truncated, with row counts well below their shard's median."""
    return load_audits.find_short_loads(Inputs(spark, data_dir).bronze())


SHORT_LOADS_SQL = f"""
    SELECT *, median(n_rows) OVER (PARTITION BY table_name, lote) AS usual_rows,
           data_carga < max(data_carga) OVER (PARTITION BY table_name, lote, ano_mes) AS was_rerun
    FROM ({_LOAD_SIZES_SQL}) QUALIFY n_rows < 0.75 * usual_rows
"""


def shard_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bronze shard is complete, partial or missing in each month."""
    return load_audits.check_shard_completeness(Inputs(spark, data_dir).bronze())


SHARD_COMPLETENESS_SQL = f"""
    WITH loads AS ({_LOAD_SIZES_SQL}), sizes AS (
        SELECT ano_mes, lote,
               coalesce(arg_max(n_rows, data_carga) FILTER (table_name = 'bronze_empresas'), 0)
                   AS company_rows,
               coalesce(arg_max(n_rows, data_carga) FILTER (table_name = 'bronze_socios'), 0)
                   AS partner_rows
        FROM (
            SELECT lote, unnest((SELECT list(DISTINCT ano_mes) FROM loads)) AS ano_mes
            FROM (SELECT DISTINCT lote FROM loads)
        ) LEFT JOIN loads USING (ano_mes, lote)
        GROUP BY ALL
    )
    SELECT *, CASE WHEN company_rows > 0 AND partner_rows > 0 THEN 'complete'
                   WHEN company_rows > 0 THEN 'companies_only'
                   WHEN partner_rows > 0 THEN 'partners_only' ELSE 'missing' END AS status
    FROM sizes
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by month to detect data drift and encoding errors."""
    bronze = Inputs(spark, data_dir).bronze()
    return union_by_name(
        load_audits.profile_columns(entity, df) for entity, df in bronze.items()
    )


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{entity.bronze_name}' AS table_name, ano_mes, '{column}' AS column_name,
           count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER (trim({column}, ' ') = '') AS n_blank,
           count(*) FILTER (contains({column}, chr(65533))) AS n_garbled,
           count(DISTINCT {column}) AS n_distinct, max(length({column}))::INT AS max_length
    FROM {entity.bronze_name} GROUP BY ano_mes
    """ for entity in ENTITIES for column in entity.fields.names)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bronze shard with silver, counting null-key, duplicate, known and new rows."""
    tables = Inputs(spark, data_dir)
    return union_by_name(
        load_audits.reconcile(
            entity, tables[entity.bronze_name], tables[entity.silver_name]
        )
        for entity in ENTITIES
    )


LAYER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""
    SELECT 'bronze_{kind}' AS table_name, ano_mes, lote, count(*) AS n_rows,
           count(*) - count(whole_key) AS n_null_key,
           count(DISTINCT known_key) AS n_known,
           count(DISTINCT whole_key) - count(DISTINCT known_key) AS n_new,
           count(whole_key) - count(DISTINCT whole_key) AS n_repeats
    FROM (SELECT ano_mes, lote, {key_expr} AS whole_key FROM ({clean_sql}))
    LEFT JOIN (SELECT DISTINCT {key_expr} AS known_key FROM silver_{kind}) ON whole_key = known_key
    GROUP BY ano_mes, lote
    """
    for kind, clean_sql, key_expr in [
        ("empresas", CLEAN_COMPANIES_SQL, "cnpj"),
        (
            "socios",
            CLEAN_PARTNERS_SQL,
            "tipo_socio || '|' || documento_socio || '|' || cnpj",
        ),
    ]
)


def orphan_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze partners with no matching company, and suggest the likely intended CNPJ."""
    tables = Inputs(spark, data_dir)
    return quality.find_orphan_partners(
        tables["bronze_socios"], tables["bronze_empresas"], tables["silver_empresas"]
    )


ORPHAN_PARTNERS_SQL = f"""
    WITH known AS (
        SELECT cnpj FROM ({CLEAN_COMPANIES_SQL}) UNION SELECT cnpj FROM silver_empresas
    ), orphans AS (
        SELECT cnpj, count(*) AS n_rows, max(ano_mes) AS last_ano_mes,
               regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits
        FROM ({CLEAN_PARTNERS_SQL}) ANTI JOIN known USING (cnpj)
        WHERE cnpj IS NOT NULL GROUP BY cnpj
    )
    SELECT orphans.* EXCLUDE (digits), known.cnpj AS suggested_cnpj
    FROM orphans LEFT JOIN known
      ON known.cnpj = if(length(digits) BETWEEN 1 AND 8, lpad(digits, 8, '0'), NULL)
"""


def misnumbered_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with malformed CNPJs, which can break partner joins or create duplicates."""
    return quality.find_malformed_cnpjs(*Inputs(spark, data_dir).silver())


MISNUMBERED_COMPANIES_SQL = """
    SELECT *, EXISTS (FROM silver_empresas AS c WHERE c.cnpj = meant_cnpj) AS is_duplicate, (
        SELECT count(DISTINCT documento_socio) FROM silver_socios AS p WHERE p.cnpj = meant_cnpj
    ) AS n_missed_partners
    FROM (
        SELECT cnpj, lpad(regexp_replace(cnpj, '[^0-9]', '', 'g'), 8, '0') AS meant_cnpj
        FROM silver_empresas WHERE len(regexp_extract_all(cnpj, '[0-9]')) BETWEEN 1 AND 8
    )
    WHERE meant_cnpj <> cnpj
"""


def garbled_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for silver names with encoding errors, using intact names from bronze."""
    tables = Inputs(spark, data_dir)
    return union_by_name(
        quality.suggest_name_repairs(
            entity, tables[entity.silver_name], tables[entity.bronze_name]
        )
        for entity in ENTITIES
    )


GARBLED_NAME_REPAIRS_SQL = " UNION ALL ".join(
    rf"""
    SELECT 'silver_{kind}' AS table_name, s.cnpj, s.{name_col} AS garbled_name,
           if(count(DISTINCT b.{name_col}) = 1, min(b.{name_col}), NULL) AS repaired_name
    FROM silver_{kind} AS s LEFT JOIN ({clean_sql}) AS b
      ON b.cnpj = s.cnpj AND NOT contains(b.{name_col}, chr(65533))
     AND s.{name_col} = upper(regexp_replace(
         regexp_replace(b.raw.{name_col}, '[^[:ascii:]]', chr(65533), 'g'), '[\t-\r ]+', ' ', 'g'
     ))
    WHERE contains(s.{name_col}, chr(65533)) GROUP BY ALL
    """
    for kind, name_col, clean_sql in [
        ("empresas", "razao_social", CLEAN_COMPANIES_SQL),
        ("socios", "nome_socio", CLEAN_PARTNERS_SQL),
    ]
)


def partner_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge keys that map to multiple partner names within a month."""
    return quality.find_key_conflicts(Inputs(spark, data_dir)["bronze_socios"])


PARTNER_KEY_CONFLICTS_SQL = f"""
    SELECT ano_mes, cnpj, documento_socio, tipo_socio, count(DISTINCT name) AS n_names,
           min(name) AS least_name, max(name) AS greatest_name
    FROM (SELECT *, trim(nome_socio, ' ') AS name FROM ({CLEAN_PARTNERS_SQL}))
    WHERE cnpj IS NOT NULL AND name <> '' GROUP BY ALL HAVING n_names > 1
"""


def partner_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose partners gold may undercount due to shared or missing documents."""
    return quality.find_undercounted_companies(Inputs(spark, data_dir)["bronze_socios"])


PARTNER_UNDERCOUNT_SQL = f"""
    SELECT cnpj, ano_mes, count(DISTINCT documento_socio) AS qtde_socios, count(*) AS n_named
    FROM (
        SELECT DISTINCT cnpj, ano_mes, documento_socio, trim(nome_socio, ' ')
        FROM ({CLEAN_PARTNERS_SQL}) WHERE cnpj IS NOT NULL
        QUALIFY ano_mes = max(ano_mes) OVER (PARTITION BY cnpj)
    )
    GROUP BY ALL HAVING n_named > qtde_socios
"""


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partner documents by month, partner type and format."""
    return quality.profile_document_formats(Inputs(spark, data_dir)["bronze_socios"])


DOCUMENT_SHAPES_SQL = f"""
    SELECT ano_mes, tipo_socio,
           CASE WHEN documento_socio IS NULL THEN 'missing'
                WHEN documento_socio = '' THEN 'empty'
                WHEN replace(documento_socio, '*', '') SIMILAR TO '9{{6,}}' THEN 'nines'
                WHEN documento_socio SIMILAR TO '[*]{{3}}[0-9]{{6}}[*]{{2}}' THEN 'masked'
                WHEN documento_socio SIMILAR TO '[0-9]{{11}}' THEN 'person'
                WHEN documento_socio SIMILAR TO '[0-9]{{14}}' THEN 'company'
                ELSE 'other' END AS shape,
           count(*) AS n_rows, count(DISTINCT documento_socio) AS n_documents
    FROM ({CLEAN_PARTNERS_SQL}) GROUP BY ALL
"""


def document_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete, unmasked CPFs and CNPJs with invalid check digits in silver and filings."""
    tables = Inputs(spark, data_dir)
    return union_by_name(
        quality.find_invalid_check_digits(tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("silver_socios", "partner_filings")
    )


_CHECK_DIGIT_SQL = """
    list_value(0, 0, 9, 8, 7, 6, 5, 4, 3, 2, 1)[1 + list_sum([
        reverse({0})[place + 1]::INT * (2 + if(kind = 'company', place % 8, place))
        FOR place IN range(length({0}))
    ])::INT % 11]::TEXT
"""

DOCUMENT_CHECK_DIGITS_SQL = f"""
    WITH cleaned AS (
        SELECT table_name, cnpj, regexp_replace(documento_socio, '[^0-9*]', '', 'g') AS number
        FROM (SELECT 'silver_socios' AS table_name, cnpj, documento_socio FROM silver_socios
              UNION ALL SELECT 'partner_filings', cnpj, documento_socio FROM partner_filings)
    ), whole AS MATERIALIZED (
        SELECT *, if(length(number) = 11, 'person', 'company') AS kind, left(number, -2) AS body
        FROM cleaned
        WHERE regexp_full_match(number, '[0-9]{{11}}|[0-9]{{14}}') AND trim(number, '9') != ''
    ), once AS (SELECT *, body || {_CHECK_DIGIT_SQL.format("body")} AS longer FROM whole),
    twice AS (SELECT *, longer || {_CHECK_DIGIT_SQL.format("longer")} AS expected FROM once)
    SELECT table_name, number AS documento_socio, kind, right(expected, 2) AS expected_digits,
           count(*) AS n_rows, count(DISTINCT cnpj) AS n_companies
    FROM twice WHERE number != expected GROUP BY ALL
"""


def capital_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose declared capital is implausibly large for their legal form."""
    return quality.find_capital_outliers(Inputs(spark, data_dir)["silver_empresas"])


CAPITAL_OUTLIERS_SQL = """
    WITH valued AS (
        FROM silver_empresas WHERE isfinite(capital_social) AND capital_social > 0
    ), medians AS (
        SELECT natureza_juridica AS form,
               list_sort(list(capital_social))[(count(*) + 1) // 2] AS median_capital
        FROM valued GROUP BY natureza_juridica
    )
    SELECT cnpj, natureza_juridica, capital_social, median_capital,
           capital_social / median_capital AS ratio
    FROM valued JOIN medians ON form IS NOT DISTINCT FROM natureza_juridica
    WHERE capital_social > 1000 * median_capital
"""


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants by fuzzy matching partner names that share a document."""
    return quality.find_name_variants(Inputs(spark, data_dir)["silver_socios"])


def check_digit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for CNPJs with invalid check digits by matching against known companies."""
    tables = Inputs(spark, data_dir)
    partner_documents = union_by_name(
        tables[name].select("cnpj", "documento_socio")
        for name in ("silver_socios", "partner_filings")
    )
    known_cnpjs = union_by_name(
        tables[name].select("cnpj") for name in ("silver_empresas", "bronze_empresas")
    )
    return quality.suggest_cnpj_repairs(partner_documents, known_cnpjs)


CHECK_DIGIT_REPAIRS_SQL = f"""
    WITH wrong AS MATERIALIZED (
        SELECT documento_socio AS typed, sum(n_rows)::BIGINT AS n_rows
        FROM ({DOCUMENT_CHECK_DIGITS_SQL}) WHERE kind = 'company' GROUP BY ALL
    ), slips AS (
        SELECT typed, left(typed, place) || digit || substr(typed, place + 2) AS candidate
        FROM wrong, range(14) AS places(place), range(10) AS digits(digit)
        UNION
        SELECT typed, left(typed, place) || reverse(substr(typed, place + 1, 2))
                      || substr(typed, place + 3)
        FROM wrong, range(13) AS places(place)
    ), known AS (
        SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS number
        FROM (SELECT cnpj FROM silver_empresas UNION SELECT cnpj FROM bronze_empresas)
    ), named AS MATERIALIZED (
        SELECT *, 'company' AS kind, left(candidate, 12) AS body, left(candidate, 13) AS longer
        FROM slips
        WHERE left(candidate, 8) IN (
            SELECT lpad(number, 8, '0') FROM known WHERE length(number) BETWEEN 1 AND 8
        )
    ), sound AS (
        FROM named WHERE longer = body || {_CHECK_DIGIT_SQL.format("body")}
                     AND candidate = longer || {_CHECK_DIGIT_SQL.format("longer")}
    )
    SELECT typed AS documento_socio, n_rows, count(candidate) AS n_candidates,
           if(count(candidate) = 1, min(candidate), NULL) AS repaired
    FROM wrong LEFT JOIN sound USING (typed) GROUP BY typed, n_rows
"""
