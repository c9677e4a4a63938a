"""Month-over-month change tracking for companies and their partners.

Rows are reduced to one per company and month before any window function, so the size of a window
partition is bounded by the number of months.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmlake.entities import COMPANIES, PARTNERS
from firmlake.functions.documents import normalize_cnpj
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import lookup_join
from firmlake.plans import gold
from firmlake.storage.scratch import materialize

_TRACKED_ATTRIBUTES = sorted(COMPANIES.tie_breakers)


def detect_company_changes(bronze_companies: DataFrame) -> DataFrame:
    """Return one row per company and month where an attribute changed since its previous month."""
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name)
        for name in _TRACKED_ATTRIBUTES
    ]
    return (
        _filter_changed_states(bronze_companies)
        .filter("before IS NOT NULL")
        .select(
            "cnpj",
            "ano_mes",
            "previous_ano_mes",
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            F.col("before.capital_social").alias("old_capital"),
            F.col("capital_social").alias("new_capital"),
        )
    )


def build_company_scd2(bronze_companies: DataFrame) -> DataFrame:
    """Build SCD Type 2 company history, with inclusive ``valid_from`` and exclusive ``valid_to``."""
    return _filter_changed_states(bronze_companies).select(
        *COMPANIES.fields.names,
        F.col("ano_mes").alias("valid_from"),
        F.lead("ano_mes").over(_company_month_window()).alias("valid_to"),
    )


def find_missing_companies(bronze_companies: DataFrame) -> DataFrame:
    """Find companies missing from a later month of their shard, reported as ``missed_ano_mes``.

    Excludes companies whose shard has not been delivered since they were last seen, and those that
    reappear with a differently formatted CNPJ. ``cnpj`` keeps the format that was last seen.
    """
    cleaned = COMPANIES.clean(bronze_companies).filter("cnpj IS NOT NULL")
    normalized = cleaned.withColumn(
        "number", F.coalesce(normalize_cnpj(F.col("cnpj")), "cnpj")
    )
    last_seen = greatest_per_key(
        normalized, ["number"], ["ano_mes", "data_carga", "lote", "cnpj"]
    )
    months_by_shard = (
        bronze_companies.select("lote", "ano_mes").distinct().groupBy("lote")
    )
    latest_months = materialize(
        months_by_shard.agg(F.max("ano_mes").alias("missed_ano_mes"))
    )
    return (
        lookup_join(last_seen, latest_months, ["lote"], "inner")
        .filter("ano_mes < missed_ano_mes")
        .selectExpr("cnpj", "lote", "ano_mes AS last_ano_mes", "missed_ano_mes")
    )


def compute_partner_turnover(bronze_partners: DataFrame) -> DataFrame:
    """Count added, removed and retained partner documents per company and month after its first.

    A document is retained if it was last seen in the company's previous month. The last-seen month
    is computed per document, which avoids collecting or joining all partners of a skewed company.
    """
    counts_by_last_seen = (
        PARTNERS.clean(bronze_partners)
        .filter("cnpj IS NOT NULL")
        .groupBy("cnpj", "documento_socio")
        .agg(F.sort_array(F.collect_set("ano_mes")).alias("months"))
        .select("*", F.posexplode("months").alias("index", "ano_mes"))
        .groupBy(
            "cnpj", "ano_mes", F.get("months", F.col("index") - 1).alias("last_seen")
        )
        .agg(F.count("documento_socio").alias("n"))
    )
    monthly_counts = greatest_per_key(
        counts_by_last_seen.repartition("cnpj"),
        ["cnpj", "ano_mes"],
        ["last_seen", "n"],
        n_now=F.sum("n"),
    )
    lag_columns = {
        "previous_ano_mes": F.lag("ano_mes").over(_company_month_window()),
        "n_before": F.lag("n_now").over(_company_month_window()),
    }
    return (
        monthly_counts.withColumns(lag_columns)
        .filter("previous_ano_mes IS NOT NULL")
        .withColumn("n_stayed", F.expr("if(last_seen = previous_ano_mes, n, 0)"))
        .selectExpr(
            "cnpj",
            "ano_mes",
            "previous_ano_mes",
            "n_now - n_stayed AS n_joined",
            "n_before - n_stayed AS n_left",
            "n_stayed",
        )
    )


def count_size_transitions(
    companies: DataFrame, bronze_companies: DataFrame
) -> DataFrame:
    """Count companies by size class transition from silver to their latest bronze row."""
    existing = companies.filter("cnpj IS NOT NULL").selectExpr(
        "cnpj", "cod_porte AS old_porte", "true AS in_silver"
    )
    incoming = gold.get_latest_size_classes(bronze_companies).selectExpr(
        "cnpj", "cod_porte AS new_porte", "true AS in_bronze"
    )
    presence = (
        F.when(F.col("in_bronze").isNull(), "silver_only")
        .when(F.col("in_silver").isNull(), "bronze_only")
        .otherwise("both")
    )
    return (
        existing.join(incoming, "cnpj", "full")
        .groupBy(presence.alias("presence"), "old_porte", "new_porte")
        .agg(F.count("*").alias("n_companies"))
    )


def _company_month_window() -> WindowSpec:
    return Window.partitionBy("cnpj").orderBy("ano_mes")


def _filter_changed_states(bronze_companies: DataFrame) -> DataFrame:
    """Keep each company's first monthly state and every change, with the prior state as ``before``."""
    cleaned = COMPANIES.clean(bronze_companies).filter("cnpj IS NOT NULL")
    monthly_states = greatest_per_key(
        cleaned, ["cnpj", "ano_mes"], ["data_carga", *COMPANIES.tie_breakers]
    )
    state = F.struct(*_TRACKED_ATTRIBUTES)
    lag_columns = {
        "before": F.lag(state).over(_company_month_window()),
        "previous_ano_mes": F.lag("ano_mes").over(_company_month_window()),
    }
    return monthly_states.withColumns(lag_columns).filter(
        ~state.eqNullSafe(F.col("before"))
    )
