"""Queries over the company ownership graph."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import ownership
from firmlake.queries.shared_sql import (
    CORPORATE_STAKES_SQL,
    FOREIGN_RULE_SQL,
    STAKES_SQL,
)
from firmlake.sources.inputs import Inputs

_EDGES_SQL = f"""
    SELECT DISTINCT owner_cnpj, cnpj FROM ({CORPORATE_STAKES_SQL}) WHERE owner_cnpj <> cnpj
"""

_CHAINS_SQL = f"""
    WITH RECURSIVE edges AS ({_EDGES_SQL}), chains AS (
        SELECT [owner_cnpj, cnpj] AS chain FROM edges
        UNION ALL
        SELECT list_append(chain, cnpj) FROM chains JOIN edges ON owner_cnpj = chain[-1]
        WHERE NOT list_contains(chain, cnpj)
    )
    SELECT chain[1] AS above, chain[-1] AS below, (min(len(chain)) - 1)::INT AS links
    FROM chains GROUP BY ALL
"""


def ownership_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ownership edges by resolving corporate partners to registered companies."""
    return ownership.resolve_owners(*Inputs(spark, data_dir).silver())


OWNERSHIP_EDGES_SQL = f"""
    SELECT owner_cnpj, s.cnpj, c.cnpj IS NOT NULL AS owner_known, razao_social AS owner_name,
           coalesce(bool_or(trim(nome_socio, ' ') = trim(razao_social, ' ')), false) AS name_agrees
    FROM ({CORPORATE_STAKES_SQL}) AS s LEFT JOIN silver_empresas AS c ON c.cnpj = owner_cnpj
    GROUP BY ALL
"""


def shared_partner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sister companies: pairs that share at least two partners."""
    return ownership.find_sister_companies(Inputs(spark, data_dir)["silver_socios"])


SHARED_PARTNER_PAIRS_SQL = f"""
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY cnpj) AS n_partners FROM ({STAKES_SQL}))
    SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS n_shared,
           count(*) / (min(a.n_partners + b.n_partners) - count(*)) AS overlap
    FROM held AS a JOIN held AS b USING (documento_socio, nome_socio)
    WHERE a.cnpj < b.cnpj GROUP BY a.cnpj, b.cnpj HAVING n_shared > 1
"""


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies linked by shared partners or ownership."""
    return ownership.find_economic_groups(Inputs(spark, data_dir)["silver_socios"])


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ultimate parent companies of each company."""
    return ownership.find_ultimate_owners(Inputs(spark, data_dir)["silver_socios"])


ULTIMATE_OWNERS_SQL = f"""
    SELECT below AS cnpj, above AS top_cnpj, links AS depth FROM ({_CHAINS_SQL})
    WHERE above NOT IN (SELECT cnpj FROM ({_EDGES_SQL}))
"""


def indirect_foreign_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ownership hops from each company up to the nearest one with a foreign partner."""
    return ownership.compute_foreign_exposure(*Inputs(spark, data_dir).silver())


INDIRECT_FOREIGN_EXPOSURE_SQL = f"""
    WITH flagged AS (
        SELECT DISTINCT cnpj AS above FROM silver_socios WHERE {FOREIGN_RULE_SQL} IS NOT NULL
    ), exposed AS (
        SELECT above, below, links FROM ({_CHAINS_SQL}) JOIN flagged USING (above)
        UNION ALL SELECT above, above, 0 FROM flagged
    )
    SELECT cnpj, links AS hops, above AS via_cnpj
    FROM silver_empresas LEFT JOIN exposed ON below = cnpj WHERE cnpj IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY links, above) = 1
"""


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles of companies that own each other, directly or indirectly."""
    return ownership.find_ownership_cycles(Inputs(spark, data_dir)["silver_socios"])


OWNERSHIP_CYCLES_SQL = f"""
    WITH reach AS ({_CHAINS_SQL})
    SELECT there.above AS cnpj, least(there.above, min(there.below)) AS ring_cnpj,
           count(*) + 1 AS ring_size
    FROM reach AS there JOIN reach AS back ON back.above = there.below AND back.below = there.above
    GROUP BY there.above
"""


def owner_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holding companies by their direct and indirect ownership across the registry."""
    return ownership.compute_owner_influence(Inputs(spark, data_dir)["silver_socios"])
