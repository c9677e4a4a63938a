"""Ownership graph analysis of companies linked by corporate or shared partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions import documents
from firmlake.operators.components import connected_components
from firmlake.operators.influence import compute_influence_scores
from firmlake.operators.joins import lookup_join, anti_join
from firmlake.operators.overlap import find_overlapping_sets
from firmlake.operators.paths import compute_distances_from_roots
from firmlake.operators.rings import find_strongly_connected_components
from firmlake.plans import gold
from firmlake.storage.scratch import materialize

INFLUENCE_ITERATIONS = 10
BASE_INFLUENCE = 0.15


def filter_identifiable_partners(partners: DataFrame) -> DataFrame:
    """Keep rows whose document and name together identify a partner across companies."""
    document = F.col("documento_socio")
    return partners.filter(
        (document != "")
        & (F.col("nome_socio") != "")
        & ~document.contains(documents.SIX_NINES)
    )


def get_partner_stakes(partners: DataFrame) -> DataFrame:
    """Return distinct (documento_socio, nome_socio, cnpj) rows for identifiable partners."""
    stakes = filter_identifiable_partners(partners).filter("cnpj IS NOT NULL")
    return stakes.select("documento_socio", "nome_socio", "cnpj").distinct()


def get_corporate_stakes(partners: DataFrame) -> DataFrame:
    """Return rows where the partner is a company, adding its CNPJ root as ``owner_cnpj``."""
    document = F.col("documento_socio")
    is_corporate_stake = (
        documents.is_identified_corporate_partner(document, F.col("tipo_socio"))
        & F.col("cnpj").isNotNull()
    )
    return partners.filter(is_corporate_stake).withColumn(
        "owner_cnpj", documents.extract_cnpj_root(document)
    )


def build_ownership_graph(partners: DataFrame) -> DataFrame:
    """Return distinct edges from owner (src) to owned company (dst), excluding self-loops."""
    edges = get_corporate_stakes(partners).selectExpr(
        "owner_cnpj AS src", "cnpj AS dst"
    )
    return edges.filter("src != dst").distinct()


def resolve_owners(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Look up the owner's registered name per (owner, owned) pair and compare it to the partner name."""
    owner_lookup = companies.selectExpr(
        "cnpj AS owner_cnpj", "true AS is_known", "razao_social AS owner_name"
    )
    return (
        lookup_join(get_corporate_stakes(partners), owner_lookup, ["owner_cnpj"])
        .groupBy(
            "owner_cnpj",
            "cnpj",
            F.expr("is_known IS true AS owner_known"),
            "owner_name",
        )
        .agg(
            F.expr(
                "bool_or(trim(nome_socio) = trim(owner_name)) IS true AS name_agrees"
            )
        )
    )


def find_sister_companies(partners: DataFrame) -> DataFrame:
    """Find company pairs that share at least two partners, with their Jaccard similarity."""
    partner_key_expr = (
        "concat(length(documento_socio), ':', documento_socio, nome_socio)"
    )
    members = materialize(
        get_partner_stakes(partners).selectExpr(
            "cnpj AS set", f"{partner_key_expr} AS item"
        )
    )
    set_sizes = members.groupBy("set").count()
    pairs = lookup_join(
        find_overlapping_sets(members),
        set_sizes.toDF("set_a", "n_a"),
        ["set_a"],
        "inner",
    )
    return lookup_join(
        pairs, set_sizes.toDF("set_b", "n_b"), ["set_b"], "inner"
    ).selectExpr(
        "set_a AS cnpj_a",
        "set_b AS cnpj_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS overlap",
    )


def find_economic_groups(partners: DataFrame) -> DataFrame:
    """Group companies into connected components over shared-partner and ownership edges."""
    partner_key = ["documento_socio", "nome_socio"]
    stakes = get_partner_stakes(partners)
    # Linking a partner's companies to one hub gives the same components as linking every pair.
    hubs = stakes.groupBy(*partner_key).agg(
        F.min("cnpj").alias("src"), F.count("*").alias("n")
    )
    shared_partner_edges = lookup_join(
        stakes, hubs.filter("n > 1"), partner_key, "inner"
    ).selectExpr("src", "cnpj AS dst")
    components = connected_components(
        shared_partner_edges.unionByName(build_ownership_graph(partners))
    )
    companies = (
        partners.filter("cnpj IS NOT NULL").selectExpr("cnpj AS node").distinct()
    )
    return companies.join(components, "node", "full").selectExpr(
        "node AS cnpj",
        "coalesce(least, node) AS group_cnpj",
        "coalesce(size, 1) AS group_size",
    )


def find_ultimate_owners(partners: DataFrame) -> DataFrame:
    """Find each company's ancestors that have no corporate owner, with the shortest path length."""
    edges = materialize(build_ownership_graph(partners))
    roots = (
        edges.selectExpr("stack(2, src, false, dst, true) AS (node, is_owned)")
        .groupBy("node")
        .agg(F.bool_or("is_owned").alias("is_owned"))
        .filter("NOT is_owned")
    )
    descendants = compute_distances_from_roots(edges, roots).filter("depth > 0")
    return descendants.selectExpr(
        "node AS cnpj", "root AS top_cnpj", "int(depth) AS depth"
    )


def compute_foreign_exposure(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Find each company's nearest ancestor (including itself) with a foreign partner, if any."""
    foreign_partners = gold.filter_foreign_partners(partners).filter("cnpj IS NOT NULL")
    roots = materialize(foreign_partners.selectExpr("cnpj AS node").distinct())
    # A path through another root is never the shortest, so edges into roots can be pruned.
    edges = materialize(anti_join(build_ownership_graph(partners), roots.toDF("dst")))
    exposure = compute_distances_from_roots(edges, roots, nearest_only=True).selectExpr(
        "node AS cnpj", "int(depth) AS hops", "root AS via_cnpj"
    )
    return (
        companies.select("cnpj")
        .filter("cnpj IS NOT NULL")
        .join(exposure, "cnpj", "left")
    )


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Find companies in ownership cycles, with their strongly connected component's ID and size."""
    return find_strongly_connected_components(build_ownership_graph(partners)).toDF(
        "cnpj", "ring_cnpj", "ring_size"
    )


def compute_owner_influence(
    partners: DataFrame,
    iterations: int = INFLUENCE_ITERATIONS,
    base_score: float = BASE_INFLUENCE,
) -> DataFrame:
    """Score each company by its direct and indirect ownership of other companies."""
    scores = compute_influence_scores(
        build_ownership_graph(partners), iterations, base_score
    )
    return scores.toDF("cnpj", "score", "n_owned")
