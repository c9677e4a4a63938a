"""Data quality checks for registry issues that can distort gold metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.entities import COMPANIES, PARTNERS, Entity
from firmlake.functions import cleaning, documents, names
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.edit_distance import close_pairs
from firmlake.operators.joins import lookup_join, flag_matches, semi_join
from firmlake.operators.quantiles import compute_exact_percentiles
from firmlake.plans import gold, ownership
from firmlake.storage.scratch import materialize

OUTLIER_RATIO = 1000
MAX_NAME_EDITS = 2


def find_invalid_check_digits(partners: DataFrame) -> DataFrame:
    """Find complete document numbers in ``documento_socio`` with invalid check digits.

    These numbers were mistyped, so gold may count the partner twice. Punctuation is stripped first;
    masked numbers and the nines placeholder for foreign partners cannot be validated.
    """
    document = F.col("documento_socio")
    # Materialize to block pushdown of the final filter, which would clean each row once per digit.
    document_counts = materialize(
        partners.withColumn("documento_socio", cleaning.digits_and_mask(document))
        .withColumn("kind", documents.classify_full_document(document))
        .filter("kind IS NOT NULL")
        .groupBy(document, "kind")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("cnpj").alias("n_companies")
        )
    )
    expected_digits = documents.compute_check_digits(document, F.col("kind")).alias(
        "expected_digits"
    )
    with_expected_digits = document_counts.select(
        document, "kind", expected_digits, "n_rows", "n_companies"
    )
    return with_expected_digits.filter(~document.endswith(F.col("expected_digits")))


def suggest_cnpj_repairs(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return (documento_socio, n_rows, n_candidates, repaired) for each mistyped CNPJ.

    A candidate differs by one typo, has valid check digits, and matches a normalized CNPJ in
    ``companies``. ``repaired`` is the candidate if there is exactly one, otherwise null.
    Each distinct CNPJ is processed once, and check digit validation filters out nearly all variants
    before the join.
    """
    invalid_cnpjs = find_invalid_check_digits(partners).filter("kind = 'company'")
    candidate = F.col("candidate")
    valid_candidates = (
        invalid_cnpjs.withColumn(
            "candidate",
            F.explode(documents.generate_typo_variants(F.col("documento_socio"))),
        )
        .filter(
            candidate.endswith(
                documents.compute_check_digits(candidate, F.lit("company"))
            )
        )
        .select(
            "documento_socio",
            candidate,
            documents.extract_cnpj_root(candidate).alias("cnpj"),
        )
    )
    known_cnpjs = companies.select(
        documents.normalize_cnpj(F.col("cnpj")).alias("cnpj")
    ).distinct()
    matches = (
        semi_join(valid_candidates, known_cnpjs)
        .groupBy("documento_socio")
        .agg(F.count("*").alias("n"), F.min(candidate).alias("candidate"))
    )
    return invalid_cnpjs.join(matches, "documento_socio", "left").selectExpr(
        "documento_socio",
        "n_rows",
        "coalesce(n, 0) AS n_candidates",
        "if(n = 1, candidate, NULL) AS repaired",
    )


def find_orphan_partners(
    bronze_partners: DataFrame, bronze_companies: DataFrame, companies: DataFrame
) -> DataFrame:
    """Find CNPJs in partner rows that match no company, causing gold to drop those partners.

    ``suggested_cnpj`` is the known company that matches after fixing punctuation or missing zeros.
    """
    bronze_cnpjs = COMPANIES.clean(bronze_companies).select("cnpj")
    known_cnpjs = (
        bronze_cnpjs.union(companies.select("cnpj"))
        .filter("cnpj IS NOT NULL")
        .distinct()
    )
    orphans = (
        _clean_partners_with_cnpj(bronze_partners)
        .groupBy("cnpj")
        .agg(F.count("*").alias("n_rows"), F.max("ano_mes").alias("last_ano_mes"))
        .join(known_cnpjs, "cnpj", "left_anti")
        .withColumn("repaired", documents.normalize_cnpj(F.col("cnpj")))
    )
    return flag_matches(orphans, known_cnpjs.toDF("repaired"), "is_known").selectExpr(
        "cnpj",
        "n_rows",
        "last_ano_mes",
        "if(is_known, repaired, NULL) AS suggested_cnpj",
    )


def find_malformed_cnpjs(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Find companies with a punctuated or unpadded CNPJ, adding the normalized ``meant_cnpj``.

    ``is_duplicate`` is true if the normalized CNPJ also exists, so gold lists the company twice.
    ``n_missed_partners`` counts the partner documents under the normalized CNPJ, which are missing
    from this company's gold row.
    """
    cnpjs = companies.select(
        "cnpj", documents.normalize_cnpj(F.col("cnpj")).alias("meant_cnpj")
    )
    malformed_cnpjs = materialize(cnpjs.filter("meant_cnpj != cnpj"))
    missed_partners = semi_join(
        partners, malformed_cnpjs.selectExpr("meant_cnpj AS cnpj").distinct()
    )
    partner_counts = gold.aggregate_partners(missed_partners).withColumnRenamed(
        "cnpj", "meant_cnpj"
    )
    flagged_cnpjs = flag_matches(
        malformed_cnpjs, companies.selectExpr("cnpj AS meant_cnpj"), "is_duplicate"
    )
    return lookup_join(flagged_cnpjs, partner_counts, ["meant_cnpj"]).selectExpr(
        *flagged_cnpjs.columns, "coalesce(qtde_socios, 0) AS n_missed_partners"
    )


def suggest_name_repairs(
    entity: Entity, silver: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Suggest repairs for silver names garbled by an encoding error (mojibake).

    ``repaired_name`` is the intact bronze name for the same company that produces the same mojibake.
    It is null unless there is exactly one such name.
    """
    name = F.col(entity.name_column)
    clean_name = entity.cleaners[entity.name_column]
    is_garbled = name.contains(names.REPLACEMENT_CHARACTER)
    garbled_names = materialize(
        silver.filter(is_garbled).select("cnpj", name.alias("garbled_name")).distinct()
    )
    non_ascii_names = bronze.filter(
        ~is_garbled & (F.octet_length(name) > F.length(name))
    ).select(entity.cleaned_columns["cnpj"].alias("cnpj"), name)
    repair_lookup = (
        semi_join(non_ascii_names, garbled_names.select("cnpj").distinct())
        .select(
            "cnpj",
            names.to_mojibake(name).alias("misread"),
            clean_name(name).alias("name"),
        )
        .groupBy("cnpj", clean_name(F.col("misread")).alias("garbled_name"))
        .agg(F.expr("if(min(name) = max(name), min(name), NULL) AS repaired_name"))
    )
    # Use a null-safe join; otherwise Spark would push down an IS NOT NULL filter on the join key
    # and compute the mojibake of every bronze name just to evaluate it.
    repairs = lookup_join(
        garbled_names, repair_lookup, ["cnpj", "garbled_name"], nulls_match=True
    )
    return repairs.select(F.lit(entity.silver_name).alias("table_name"), "*")


def find_key_conflicts(bronze_partners: DataFrame) -> DataFrame:
    """Find merge keys with multiple names in the same month; a merge keeps only one of them."""
    return (
        _clean_partners_with_cnpj(bronze_partners)
        .select(
            "ano_mes", *PARTNERS.key, F.nullif("nome_socio", F.lit("")).alias("name")
        )
        .distinct()
        .groupBy(*PARTNERS.key, "ano_mes")
        .agg(
            F.count("name").alias("n_names"),
            F.min("name").alias("least_name"),
            F.max("name").alias("greatest_name"),
        )
        .filter("n_names > 1")
        .select("ano_mes", *PARTNERS.key, "n_names", "least_name", "greatest_name")
    )


def find_undercounted_companies(bronze_partners: DataFrame) -> DataFrame:
    """Find companies with more named partners than distinct documents in their latest month."""
    monthly_counts = (
        _clean_partners_with_cnpj(bronze_partners)
        .groupBy("cnpj", "ano_mes", "documento_socio")
        .agg(F.count_distinct(F.struct("nome_socio")).alias("n_names"))
        .groupBy("cnpj", "ano_mes")
        .agg(
            F.count("documento_socio").alias("qtde_socios"),
            F.sum("n_names").alias("n_named"),
        )
    )
    latest_counts = greatest_per_key(
        monthly_counts, ["cnpj"], ["ano_mes", "qtde_socios", "n_named"]
    )
    return latest_counts.filter("n_named > qtde_socios")


def profile_document_formats(bronze_partners: DataFrame) -> DataFrame:
    """Count rows and distinct documents per month, partner type and document format."""
    document_format = documents.shape(F.col("documento_socio")).alias("shape")
    return (
        PARTNERS.clean(bronze_partners)
        .groupBy("ano_mes", "tipo_socio", "documento_socio")
        .count()
        .groupBy("ano_mes", "tipo_socio", document_format)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("documento_socio").alias("n_documents"),
        )
    )


def find_capital_outliers(
    companies: DataFrame, ratio: float = OUTLIER_RATIO
) -> DataFrame:
    """Find companies whose capital exceeds ``ratio`` times the median for their legal form."""
    capital = F.col("capital_social")
    median = F.col("median_capital")
    group_cols = ["natureza_juridica"]
    valid_companies = companies.filter(cleaning.is_finite(capital) & (capital > 0))
    medians = materialize(
        compute_exact_percentiles(
            valid_companies, group_cols, "capital_social", {"median_capital": 50}
        )
    )
    return (
        lookup_join(valid_companies, medians, group_cols, "inner", nulls_match=True)
        .filter(capital > ratio * median)
        .select("cnpj", *group_cols, capital, median, (capital / median).alias("ratio"))
    )


def find_name_variants(
    partners: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find likely duplicate partners: name pairs within ``max_edits`` edits that share a document."""
    distinct_names = (
        ownership.filter_identifiable_partners(partners)
        .select("documento_socio", "nome_socio")
        .distinct()
    )
    pairs = close_pairs(distinct_names.toDF("scope", "text"), max_edits)
    return pairs.toDF("documento_socio", "name_a", "name_b", "distance")


def _clean_partners_with_cnpj(bronze_partners: DataFrame) -> DataFrame:
    cleaned = PARTNERS.clean(bronze_partners).filter("cnpj IS NOT NULL")
    return cleaned.withColumn("nome_socio", F.trim("nome_socio"))
