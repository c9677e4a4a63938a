"""DuckDB SQL fragments shared by the query modules."""

_WHITESPACE_PATTERN = r"[\t-\r ]"
_DECIMAL_PATTERN = rf"{_WHITESPACE_PATTERN}*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?){_WHITESPACE_PATTERN}*"

# DuckDB's upper() maps characters one-to-one, so expand the sharp s to 'ss' first.
CLEAN_COMPANIES_SQL = f"""
    SELECT nullif(trim(raw.cnpj, ' '), '') AS cnpj,
           upper(replace(regexp_replace(raw.razao_social, '{_WHITESPACE_PATTERN}+', ' ', 'g'), 'ß', 'ss'))
               AS razao_social,
           try_cast(nullif(regexp_replace(raw.natureza_juridica, '[^0-9-]', '', 'g'), '-') AS INT)
               AS natureza_juridica,
           try_cast(
               nullif(regexp_replace(raw.qualificacao_responsavel, '[^0-9-]', '', 'g'), '-') AS INT
           ) AS qualificacao_responsavel,
           CASE WHEN isfinite(capital) THEN capital END AS capital_social,
           nullif(trim(raw.cod_porte, ' '), '') AS cod_porte,
           data_carga, ano_mes, lote, raw
    FROM (
        SELECT *, try_cast(regexp_extract(
            replace(replace(capital_social, '.', ''), ',', '.'), '^{_DECIMAL_PATTERN}$', 1
        ) AS DOUBLE) AS capital
        FROM bronze_empresas
    ) AS raw
"""

CLEAN_PARTNERS_SQL = f"""
    SELECT nullif(trim(raw.cnpj, ' '), '') AS cnpj,
           try_cast(regexp_extract(raw.tipo_socio, '^{_WHITESPACE_PATTERN}*([+-]?[0-9]+){_WHITESPACE_PATTERN}*$', 1) AS INT)
               AS tipo_socio,
           upper(replace(regexp_replace(raw.nome_socio, '{_WHITESPACE_PATTERN}+', ' ', 'g'), 'ß', 'ss'))
               AS nome_socio,
           regexp_replace(raw.documento_socio, '[^0-9*]', '', 'g') AS documento_socio,
           codigo_qualificacao_socio, data_carga, ano_mes, lote, raw
    FROM bronze_socios AS raw
"""

COMPANY_RECENCY_SQL = """
    ano_mes DESC, data_carga DESC, cod_porte DESC NULLS LAST, capital_social DESC NULLS LAST,
    qualificacao_responsavel DESC NULLS LAST, natureza_juridica DESC NULLS LAST,
    razao_social DESC NULLS LAST
"""

PARTNER_RECENCY_SQL = """
    ano_mes DESC, data_carga DESC, codigo_qualificacao_socio DESC NULLS LAST,
    nome_socio DESC NULLS LAST
"""

NEWEST_COMPANIES_SQL = f"""
    SELECT * EXCLUDE (lote, raw) FROM ({CLEAN_COMPANIES_SQL})
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY {COMPANY_RECENCY_SQL}) = 1
"""

NEWEST_PARTNERS_SQL = f"""
    SELECT * EXCLUDE (lote, raw) FROM ({CLEAN_PARTNERS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, documento_socio, tipo_socio ORDER BY {PARTNER_RECENCY_SQL}
    ) = 1
"""

FOREIGN_RULE_SQL = """
    CASE WHEN regexp_replace(documento_socio, '[^0-9]', '', 'g') = '99999999999999'
             THEN 'fourteen_nines'
         WHEN tipo_socio = 2 AND regexp_replace(documento_socio, '[^0-9]', '', 'g') LIKE '%999999%'
             THEN 'six_nines'
    END
"""

STAKES_SQL = """
    SELECT DISTINCT documento_socio, nome_socio, cnpj FROM silver_socios
    WHERE cnpj IS NOT NULL AND nome_socio <> '' AND documento_socio <> ''
      AND documento_socio NOT LIKE '%999999%'
"""

CORPORATE_STAKES_SQL = """
    SELECT left(documento_socio, 8) AS owner_cnpj, cnpj, nome_socio FROM silver_socios
    WHERE cnpj IS NOT NULL AND tipo_socio = 1 AND documento_socio <> '99999999999999'
      AND regexp_full_match(documento_socio, '[0-9]{14}')
"""


def build_gold_sql(
    companies: str = "FROM silver_empresas",
    partners: str = "FROM silver_socios",
    key: str = "cnpj",
) -> str:
    """Build the SQL that computes gold rows from the given company and partner queries."""
    return f"""
        SELECT {key},
               coalesce(n_documents, 0) AS qtde_socios,
               coalesce(n_foreign > 0, false) AS flag_socio_estrangeiro,
               CASE WHEN n_documents > 1 THEN cod_porte = '03' ELSE false END AS doc_alvo
        FROM ({companies}) LEFT JOIN (
            SELECT {key}, count(DISTINCT documento_socio) AS n_documents,
                   count({FOREIGN_RULE_SQL}) AS n_foreign
            FROM ({partners}) GROUP BY {key}
        ) USING ({key})
    """
