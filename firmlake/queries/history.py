"""Change tracking across monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import history
from firmlake.queries.shared_sql import (
    CLEAN_COMPANIES_SQL,
    CLEAN_PARTNERS_SQL,
    COMPANY_RECENCY_SQL,
    NEWEST_COMPANIES_SQL,
)
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import Lake

_MONTHLY_STATES_SQL = f"""
    SELECT *, lag(ano_mes) OVER months AS previous_ano_mes,
           lag(capital_social) OVER months AS old_capital,
           concat_ws(',',
               if(capital_social IS DISTINCT FROM old_capital, 'capital_social', NULL),
               if(cod_porte IS DISTINCT FROM lag(cod_porte) OVER months, 'cod_porte', NULL),
               if(natureza_juridica IS DISTINCT FROM lag(natureza_juridica) OVER months,
                  'natureza_juridica', NULL),
               if(qualificacao_responsavel
                      IS DISTINCT FROM lag(qualificacao_responsavel) OVER months,
                  'qualificacao_responsavel', NULL),
               if(razao_social IS DISTINCT FROM lag(razao_social) OVER months, 'razao_social', NULL)
           ) AS changed_columns
    FROM (
        FROM ({CLEAN_COMPANIES_SQL}) WHERE cnpj IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cnpj, ano_mes ORDER BY {COMPANY_RECENCY_SQL}) = 1
    )
    WINDOW months AS (PARTITION BY cnpj ORDER BY ano_mes)
"""


def company_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which company attributes changed between consecutive snapshots."""
    return history.detect_company_changes(Inputs(spark, data_dir)["bronze_empresas"])


COMPANY_CHANGE_FEED_SQL = f"""
    SELECT cnpj, ano_mes, previous_ano_mes, changed_columns, old_capital,
           capital_social AS new_capital
    FROM ({_MONTHLY_STATES_SQL}) WHERE previous_ano_mes IS NOT NULL AND changed_columns <> ''
"""


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 table of company versions and their validity periods."""
    versions = history.build_company_scd2(Inputs(spark, data_dir)["bronze_empresas"])
    return Lake.fresh(spark).publish("silver/empresas_history", versions)


COMPANY_HISTORY_SQL = f"""
    SELECT cnpj, razao_social, natureza_juridica, qualificacao_responsavel, capital_social,
           cod_porte, ano_mes AS valid_from,
           lead(ano_mes) OVER (PARTITION BY cnpj ORDER BY ano_mes) AS valid_to
    FROM ({_MONTHLY_STATES_SQL}) WHERE previous_ano_mes IS NULL OR changed_columns <> ''
"""


def vanished_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies missing from their shard's latest snapshot, which silver and gold retain."""
    return history.find_missing_companies(Inputs(spark, data_dir)["bronze_empresas"])


VANISHED_COMPANIES_SQL = f"""
    SELECT cnpj, lote, ano_mes AS last_ano_mes,
           max(ano_mes) OVER (PARTITION BY lote) AS missed_ano_mes
    FROM (SELECT *, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits FROM ({CLEAN_COMPANIES_SQL}))
    QUALIFY cnpj IS NOT NULL AND ano_mes < missed_ano_mes AND row_number() OVER (
        PARTITION BY if(length(digits) BETWEEN 1 AND 8, lpad(digits, 8, '0'), cnpj)
        ORDER BY ano_mes DESC, data_carga DESC, lote DESC, cnpj DESC
    ) = 1
"""


def partner_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partners who joined, left and stayed in each company between snapshots."""
    return history.compute_partner_turnover(Inputs(spark, data_dir)["bronze_socios"])


PARTNER_TURNOVER_SQL = f"""
    WITH seen AS (
        SELECT DISTINCT cnpj, ano_mes, documento_socio FROM ({CLEAN_PARTNERS_SQL})
        WHERE cnpj IS NOT NULL
    ), steps AS (
        SELECT cnpj, ano_mes, lag(ano_mes) OVER months AS previous_ano_mes,
               count(documento_socio) AS n_now, lag(count(documento_socio)) OVER months AS n_before
        FROM seen GROUP BY cnpj, ano_mes WINDOW months AS (PARTITION BY cnpj ORDER BY ano_mes)
    ), common AS (
        SELECT cnpj, later.ano_mes, earlier.ano_mes AS previous_ano_mes, count(*) AS n
        FROM seen AS later JOIN seen AS earlier USING (cnpj, documento_socio) GROUP BY ALL
    )
    SELECT cnpj, ano_mes, previous_ano_mes, n_now - coalesce(n, 0) AS n_joined,
           n_before - coalesce(n, 0) AS n_left, coalesce(n, 0) AS n_stayed
    FROM steps LEFT JOIN common USING (cnpj, ano_mes, previous_ano_mes)
    WHERE previous_ano_mes IS NOT NULL
"""


def size_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count size class transitions from existing silver records to the latest bronze records."""
    tables = Inputs(spark, data_dir)
    return history.count_size_transitions(
        tables["silver_empresas"], tables["bronze_empresas"]
    )


SIZE_TRANSITIONS_SQL = f"""
    SELECT CASE WHEN b.cnpj IS NULL THEN 'silver_only' WHEN s.cnpj IS NULL THEN 'bronze_only'
                ELSE 'both' END AS presence,
           s.cod_porte AS old_porte, b.cod_porte AS new_porte, count(*) AS n_companies
    FROM silver_empresas AS s FULL JOIN ({NEWEST_COMPANIES_SQL}) AS b ON s.cnpj = b.cnpj
    WHERE coalesce(s.cnpj, b.cnpj) IS NOT NULL GROUP BY ALL
"""
