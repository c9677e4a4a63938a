"""Entity resolution for partners: one identity per person or firm, across companies and months.

A mention is a distinct combination of company, partner type, name and document. Matching rules are
applied from strongest to weakest, and a mention that matches several identities is linked to none.

``document``
    A full document number is sufficient: eleven digits for a person, or for a firm the eight-digit
    CNPJ root shared by its branches.
``mask_and_name``
    A masked number exposes six digits, which are not unique. Mentions with the same six digits and
    similar names resolve to one person: the holder of the full number, if exactly one matches.
``company``
    A mention without a usable number, or without a name, is linked to the only identity in the
    same company with a similar name, or with the same six digits.
``name``
    Otherwise, a distinctive name resolves to one identity across all companies, unless documents
    show that several people share it.
``none``
    Remaining mentions get an identity scoped to their company.

Names are similar if, ignoring accents, they differ by a typo, an initial or an encoding error, or
are linked transitively by such differences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.entities import PARTNERS
from firmlake.functions import cleaning, documents, names
from firmlake.operators.components import connected_components
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.edit_distance import close_pairs
from firmlake.operators.joins import lookup_join, semi_join
from firmlake.plans import gold, silver
from firmlake.storage.scratch import materialize

MAX_TYPOS = 2
LETTERS_PER_TYPO = 7

_MENTION_COLUMNS = ["cnpj", "tipo_socio", "nome_socio", "documento_socio"]


def resolve_partners(bronze_partners: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each mention with its ``partner_id``, most frequent partner name and ``evidence``."""
    all_partners = silver.normalize(PARTNERS, bronze_partners).unionByName(partners)
    mentions = materialize(_normalize_mentions(all_partners))
    name_clusters = materialize(_cluster_similar_names(mentions))
    document_results = materialize(_resolve_by_document(mentions, name_clusters))
    resolved_by_document = document_results.filter("identity IS NOT NULL")
    resolved_by_context = _resolve_by_context(
        document_results.filter("identity IS NULL"), resolved_by_document, name_clusters
    )
    resolved = resolved_by_document.unionByName(materialize(resolved_by_context))

    spellings = resolved.filter("name IS NOT NULL").groupBy("identity", "nome_socio")
    canonical_names = greatest_per_key(
        spellings.agg(F.sum("n_rows").alias("uses")),
        ["identity"],
        ["uses", "nome_socio"],
    ).selectExpr("identity", "trim(nome_socio) AS partner_name")
    return lookup_join(resolved, canonical_names, ["identity"]).select(
        F.md5("identity").alias("partner_id"),
        "partner_name",
        "evidence",
        *_MENTION_COLUMNS,
        "first_ano_mes",
        "last_ano_mes",
        "n_rows",
    )


def recount_partners(
    bronze_partners: DataFrame, companies: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute the partner count and target flag per non-null CNPJ, by document and by identity.

    Gold counts distinct documents. It undercounts partners who share a masked number or the
    all-nines foreign placeholder, or have no document, and double-counts those that appear both
    masked and unmasked.
    """
    counts = (
        resolve_partners(bronze_partners, partners)
        .groupBy("cnpj")
        .agg(
            F.count_distinct("documento_socio").alias("qtde_socios"),
            F.count_distinct("partner_id").alias("resolved_socios"),
        )
    )
    n_documents = F.zeroifnull("qtde_socios")
    n_identities = F.zeroifnull("resolved_socios")
    return (
        companies.filter("cnpj IS NOT NULL")
        .join(counts, "cnpj", "left")
        .select(
            "cnpj",
            n_documents.alias("qtde_socios"),
            gold.is_target(n_documents).alias("doc_alvo"),
            n_identities.alias("resolved_socios"),
            gold.is_target(n_identities).alias("resolved_doc_alvo"),
        )
        .withColumn(
            "flag_changed", F.expr("doc_alvo IS DISTINCT FROM resolved_doc_alvo")
        )
    )


def _normalize_mentions(partners: DataFrame) -> DataFrame:
    """Aggregate partner rows into mentions and add the columns used for matching.

    These are the normalized ``company`` and ``name``, the full document key (``whole``) and the six
    unmasked digits (``visible``).
    """
    digits, shape = F.col("digits"), F.col("shape")
    document_key = F.when(
        shape == "person", _build_namespaced_key("person", digits)
    ).when(
        shape == "company",
        _build_namespaced_key("firm", documents.extract_cnpj_root(digits)),
    )
    # Masking hides the first three and last two digits of a person's document number.
    visible_digits = F.when(shape == "person", F.substring(digits, 4, 6)).when(
        (shape != "nines") & (F.length(digits) == 6), digits
    )
    match_columns = {
        "company": F.coalesce(documents.normalize_cnpj(F.col("cnpj")), "cnpj"),
        "name": names.normalize_name(F.col("nome_socio")),
        "whole": document_key,
        "visible": visible_digits,
    }
    document = F.col("documento_socio")
    return (
        partners.groupBy(*_MENTION_COLUMNS)
        .agg(
            F.min("ano_mes").alias("first_ano_mes"),
            F.max("ano_mes").alias("last_ano_mes"),
            F.count("*").alias("n_rows"),
        )
        .withColumns(
            {"digits": cleaning.digits(document), "shape": documents.shape(document)}
        )
        .withColumns(match_columns)
        .drop("digits", "shape")
    )


def _cluster_similar_names(mentions: DataFrame) -> DataFrame:
    """Return (scope, name, family) for each name that has similar names in its scope.

    ``family`` is the cluster's lexicographically smallest name. ``scope`` is the blocking key:
    either six visible digits, or a company in which some mention has no usable document number.
    """
    named_mentions = mentions.filter("name IS NOT NULL")
    companies_missing_documents = (
        named_mentions.filter("whole IS NULL AND visible IS NULL")
        .select("company")
        .distinct()
    )
    by_digits = named_mentions.filter("visible IS NOT NULL").withColumn(
        "scope", _digits_scope()
    )
    by_company = semi_join(named_mentions, companies_missing_documents).withColumn(
        "scope", _company_scope()
    )
    scoped = by_digits.unionByName(by_company)
    spellings = materialize(
        scoped.selectExpr("scope", "name AS text", "nome_socio").distinct()
    )
    distinct_names = spellings.select("scope", "text").distinct()

    max_length = F.greatest(F.length("text_a"), F.length("text_b"))
    typo_pairs = close_pairs(distinct_names, MAX_TYPOS).filter(
        F.col("distance") * LETTERS_PER_TYPO <= max_length
    )
    text = F.col("text")
    observed_variants = distinct_names.filter(
        text.contains(". ") | text.contains(names.REPLACEMENT_CHARACTER)
    )
    variants = F.array(
        names.abbreviate_middle_name(text),
        names.to_mojibake(names.normalize_whitespace(F.col("nome_socio"))),
    )
    candidate_pairs = semi_join(
        spellings, observed_variants.select("scope").distinct()
    ).select("scope", text.alias("original"), F.explode(variants).alias("text"))
    similar_pairs = typo_pairs.drop("distance").union(
        semi_join(candidate_pairs, observed_variants)
    )
    edges = similar_pairs.selectExpr(
        "(scope, text_a AS text) AS src", "(scope, text_b AS text) AS dst"
    )
    components = connected_components(edges)
    return components.selectExpr(
        "node.scope", "node.text AS name", "least.text AS family"
    )


def _resolve_by_document(mentions: DataFrame, name_clusters: DataFrame) -> DataFrame:
    """Add ``identity`` and ``evidence`` from a full document number, or a masked one and a name."""
    match_key = ["visible", "family"]
    clustered = _add_name_cluster(mentions, name_clusters, _digits_scope())
    document_holders = _aggregate_consensus(clustered, match_key, "whole", "holder")
    masked_identity = F.coalesce(
        "holder.value", _build_namespaced_key("masked", F.concat(*match_key))
    )
    evidence = F.when(F.col("whole").isNotNull(), "document").otherwise("mask_and_name")
    return lookup_join(clustered, document_holders, match_key).select(
        *mentions.columns,
        F.coalesce("whole", masked_identity).alias("identity"),
        evidence.alias("evidence"),
    )


def _resolve_by_context(
    unresolved: DataFrame, resolved: DataFrame, name_clusters: DataFrame
) -> DataFrame:
    """Assign identities to ``unresolved`` mentions, reusing unique matches from ``resolved``."""
    mentions = materialize(
        _add_name_cluster(unresolved, name_clusters, _company_scope())
    )
    company_candidates = semi_join(resolved, mentions.select("company").distinct())
    match_rules = {
        "like_named": (
            _add_name_cluster(company_candidates, name_clusters, _company_scope()),
            ["company", "family"],
        ),
        "like_masked": (company_candidates, ["company", "visible"]),
        "namesake": (resolved.withColumn("family", F.col("name")), ["family"]),
    }
    for rule_name, (candidates, join_key) in match_rules.items():
        mentions = lookup_join(
            mentions,
            _aggregate_consensus(candidates, join_key, "identity", rule_name),
            join_key,
        )

    company_match = F.coalesce("like_named.value", "like_masked.value")
    name_identity = F.when(
        F.col("namesake").isNull(), _build_namespaced_key("name", F.col("family"))
    ).otherwise(F.col("namesake.value"))
    name_match = F.when(names.is_distinctive(F.col("family")), name_identity)
    unnamed_key = F.when(
        F.col("name").isNull(), F.struct("tipo_socio", "documento_socio")
    )
    local_identity = _build_namespaced_key(
        "local", F.to_json(F.struct("company", "family", unnamed_key.alias("unnamed")))
    )
    evidence = (
        F.when(company_match.isNotNull(), "company")
        .when(name_match.isNotNull(), "name")
        .otherwise("none")
    )
    result_columns = {
        "identity": F.coalesce(company_match, name_match, local_identity),
        "evidence": evidence,
    }
    return mentions.withColumns(result_columns).select(unresolved.columns)


def _add_name_cluster(
    mentions: DataFrame, name_clusters: DataFrame, scope: Column
) -> DataFrame:
    """Add each name's cluster within ``scope`` as ``family``, defaulting to the name itself."""
    joined = lookup_join(
        mentions.withColumn("scope", scope), name_clusters, ["scope", "name"]
    )
    return joined.withColumn("family", F.coalesce("family", "name")).drop("scope")


def _aggregate_consensus(
    df: DataFrame, key: list[str], column: str, alias: str
) -> DataFrame:
    """Aggregate the non-null values of ``column`` per key into a struct named ``alias``.

    The struct's ``value`` field holds the single distinct value, or null if the values conflict.
    """
    consensus = F.when(F.min(column) == F.max(column), F.min(column)).alias("value")
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*key)
        .agg(F.struct(consensus).alias(alias))
    )


def _digits_scope() -> Column:
    return _build_namespaced_key("digits", F.col("visible"))


def _company_scope() -> Column:
    return _build_namespaced_key("company", F.col("company"))


def _build_namespaced_key(namespace: str, value: Column) -> Column:
    """Build a length-prefixed key that stays unique even with a suffix; null for a null value."""
    return F.concat(
        F.lit(f"{namespace}:"), F.length(value).cast("string"), F.lit(":"), value
    )
