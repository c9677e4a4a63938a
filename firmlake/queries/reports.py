"""Reporting queries for consumers of the registry data."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import reports
from firmlake.queries.shared_sql import STAKES_SQL, build_gold_sql
from firmlake.sources.inputs import Inputs


def name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined directory of all company and partner names."""
    return reports.build_name_directory(*Inputs(spark, data_dir).silver())


NAME_DIRECTORY_SQL = """
    SELECT 'partner' AS entry_kind, nome_socio AS entry_name, cnpj, documento_socio, ano_mes
    FROM silver_socios
    UNION ALL SELECT 'company', razao_social, cnpj, NULL, ano_mes FROM silver_empresas
"""


def target_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List target companies with their name, capital and partner names."""
    return reports.list_target_companies(*Inputs(spark, data_dir).silver())


TARGET_COMPANY_LIST_SQL = f"""
    SELECT cnpj, razao_social, capital_social, qtde_socios, flag_socio_estrangeiro,
           list_sort(list_distinct(list(nome_socio))) AS partner_names
    FROM ({build_gold_sql()}) JOIN silver_empresas USING (cnpj) JOIN silver_socios USING (cnpj)
    WHERE doc_alvo GROUP BY ALL
"""


def gold_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold metrics by size class and legal form, with subtotals and a grand total."""
    return reports.build_segment_cube(*Inputs(spark, data_dir).silver())


GOLD_SEGMENT_CUBE_SQL = f"""
    SELECT CASE grouping(cod_porte, natureza_juridica)
               WHEN 0 THEN 'both' WHEN 1 THEN 'porte' WHEN 2 THEN 'natureza' ELSE 'total'
           END AS grain,
           cod_porte, natureza_juridica, count(*) AS n_companies,
           coalesce(sum(qtde_socios), 0)::BIGINT AS n_partners,
           count(*) FILTER (flag_socio_estrangeiro) AS n_foreign,
           count(*) FILTER (doc_alvo) AS n_targets, n_targets / n_companies AS target_share
    FROM silver_empresas LEFT JOIN ({build_gold_sql()}) USING (cnpj)
    GROUP BY CUBE (cod_porte, natureza_juridica) HAVING n_companies > 0
"""


def capital_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and exact percentiles of declared capital per size class."""
    return reports.compute_capital_distribution(
        Inputs(spark, data_dir)["silver_empresas"]
    )


CAPITAL_DISTRIBUTION_SQL = """
    SELECT * EXCLUDE (ascending),
           ascending[(n_valued * 25 + 99) // 100] AS p25,
           ascending[(n_valued * 50 + 99) // 100] AS p50,
           ascending[(n_valued * 75 + 99) // 100] AS p75,
           ascending[(n_valued * 99 + 99) // 100] AS p99
    FROM (
        SELECT cod_porte, count(*) AS n_companies, count(capital) AS n_valued,
               fsum(capital) AS total_capital, list(capital ORDER BY capital) AS ascending
        FROM (
            SELECT cod_porte, if(isfinite(capital_social), capital_social, NULL) AS capital
            FROM silver_empresas
        ) GROUP BY cod_porte
    )
"""


def top_companies_by_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by capital for each legal form."""
    return reports.rank_companies_by_capital(*Inputs(spark, data_dir).silver())


TOP_COMPANIES_BY_CAPITAL_SQL = f"""
    SELECT natureza_juridica,
           (row_number() OVER (
               PARTITION BY natureza_juridica ORDER BY capital_social DESC, cnpj
           ))::INT AS place,
           cnpj, razao_social, capital_social, qtde_socios
    FROM silver_empresas JOIN ({build_gold_sql()}) USING (cnpj)
    WHERE isfinite(capital_social) QUALIFY place <= 10
"""


def partner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of companies each partner holds and their total capital."""
    return reports.summarize_partner_portfolios(*Inputs(spark, data_dir).silver())


PARTNER_PORTFOLIOS_SQL = f"""
    SELECT documento_socio, nome_socio, count(*) AS n_companies, count(c.cnpj) AS n_known,
           count(*) FILTER (cod_porte = '03') AS n_small,
           fsum(capital_social) FILTER (isfinite(capital_social)) AS total_capital
    FROM ({STAKES_SQL}) AS s LEFT JOIN silver_empresas AS c ON c.cnpj = s.cnpj GROUP BY ALL
"""
