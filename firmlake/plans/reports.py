"""Analytical reports over the silver and gold layers of the company registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.entities import PARTNERS
from firmlake.functions.cleaning import is_finite
from firmlake.operators.joins import lookup_join, semi_join
from firmlake.operators.quantiles import compute_exact_percentiles
from firmlake.plans import gold, ownership
from firmlake.storage.scratch import materialize

CAPITAL_PERCENTILES = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
DEFAULT_TOP_N = 10


def list_target_companies(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the target companies with their name, capital and list of partner names.

    Partner names are collected into one array per company. Duplicates and irrelevant companies are
    dropped before that aggregation, so tasks only receive the values that go into the arrays.
    """
    small_companies = companies.filter(F.col("cod_porte") == gold.SMALL_COMPANY).select(
        "cnpj", "razao_social", "capital_social", "cod_porte"
    )
    keys_with_names = partners.select(*PARTNERS.key, "nome_socio")
    matched_partners = materialize(
        semi_join(keys_with_names, small_companies.select("cnpj"))
    )
    partner_names = (
        matched_partners.select("cnpj", "nome_socio")
        .distinct()
        .groupBy("cnpj")
        .agg(F.sort_array(F.collect_list("nome_socio")).alias("partner_names"))
    )
    targets = (
        gold.add_gold_measures(small_companies, matched_partners)
        .filter("doc_alvo")
        .drop("cod_porte", "doc_alvo")
    )
    return targets.join(partner_names, "cnpj")


def build_segment_cube(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Aggregate gold measures by size class and legal form, with subtotals and a grand total."""
    dimensions = ["cod_porte", "natureza_juridica"]
    measures = {
        "n_companies": F.count("*"),
        "n_partners": F.sum("qtde_socios"),
        "n_foreign": F.count_if("flag_socio_estrangeiro"),
        "n_targets": F.count_if("doc_alvo"),
    }
    # Pre-aggregate by segment, because the cube expands each input row into four grouping sets.
    segment_totals = (
        gold.add_gold_measures(companies, partners)
        .groupBy(*dimensions)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    grain = F.lit(["both", "porte", "natureza", "total"])[F.grouping_id()]
    return (
        segment_totals.cube(*dimensions)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .selectExpr(
            "grain", *dimensions, *measures, "n_targets / n_companies AS target_share"
        )
    )


def compute_capital_distribution(companies: DataFrame) -> DataFrame:
    """Compute the total and exact percentiles of declared capital per size class."""
    capital = _finite_capital()
    totals = companies.groupBy("cod_porte").agg(
        F.count("*").alias("n_companies"),
        F.count(capital).alias("n_valued"),
        F.sum(capital).alias("total_capital"),
    )
    with_capital = companies.filter(capital.isNotNull())
    percentiles = compute_exact_percentiles(
        with_capital, ["cod_porte"], "capital_social", CAPITAL_PERCENTILES
    )
    return lookup_join(totals, percentiles, ["cod_porte"], nulls_match=True)


def rank_companies_by_capital(
    companies: DataFrame, partners: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` companies by capital for each legal form, with their partner counts.

    Spark applies the limit within each task before the shuffle, so skew across legal forms does
    not carry over into the shuffle.
    """
    rank_window = Window.partitionBy("natureza_juridica").orderBy(
        F.desc("capital_social"), "cnpj"
    )
    top_companies = materialize(
        companies.filter(F.col("cnpj").isNotNull() & is_finite(F.col("capital_social")))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("natureza_juridica", "place", "cnpj", "razao_social", "capital_social")
    )
    partner_counts = gold.aggregate_partners(
        semi_join(partners, top_companies.select("cnpj"))
    )
    return top_companies.join(partner_counts, "cnpj", "left").selectExpr(
        *top_companies.columns, "coalesce(qtde_socios, 0) AS qtde_socios"
    )


def summarize_partner_portfolios(
    companies: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count each partner's total, known and small companies, and sum their capital."""
    company_attrs = companies.select(
        "cnpj",
        F.lit(True).alias("is_known"),
        "cod_porte",
        _finite_capital().alias("capital"),
    )
    return (
        lookup_join(ownership.get_partner_stakes(partners), company_attrs, ["cnpj"])
        .groupBy("documento_socio", "nome_socio")
        .agg(
            F.count("*").alias("n_companies"),
            F.count("is_known").alias("n_known"),
            F.count_if(F.col("cod_porte") == gold.SMALL_COMPANY).alias("n_small"),
            F.sum("capital").alias("total_capital"),
        )
    )


def build_name_directory(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Union company and partner names into a single lookup table."""
    partner_entries = partners.selectExpr(
        "'partner' AS entry_kind",
        "nome_socio AS entry_name",
        "cnpj",
        "documento_socio",
        "ano_mes",
    )
    company_entries = companies.selectExpr(
        "'company' AS entry_kind", "razao_social AS entry_name", "cnpj", "ano_mes"
    )
    return partner_entries.unionByName(company_entries, allowMissingColumns=True)


def _finite_capital() -> Column:
    return F.when(is_finite(F.col("capital_social")), F.col("capital_social"))
