"""Gold layer: partner count, foreign partner flag and target flag for each company."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake import schemas
from firmlake.entities import COMPANIES, PARTNERS
from firmlake.functions.documents import match_foreign_partner_rule, is_foreign
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import semi_join
from firmlake.plans import silver
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import Snapshot, materialize
from firmlake.storage.table import Table

# A target is a company in the small size class with at least two partners.
SMALL_COMPANY = "03"
MIN_TARGET_PARTNERS = 2

_MEASURES = ("qtde_socios", "flag_socio_estrangeiro", "doc_alvo")


def aggregate_partners(
    partners: DataFrame, key: Sequence[str] = ("cnpj",)
) -> DataFrame:
    """Compute the row count, distinct document count and foreign partner flag per ``key``.

    Spark first groups by key and document, which spreads a skewed company across all tasks.
    """
    is_foreign_partner = is_foreign(F.col("documento_socio"), F.col("tipo_socio"))
    return partners.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("documento_socio").alias("qtde_socios"),
        F.bool_or(is_foreign_partner).alias("flag_socio_estrangeiro"),
    )


def is_target(n_partners: Column) -> Column:
    """Return whether a company is a target, based on ``n_partners`` and its ``cod_porte``."""
    return (n_partners >= MIN_TARGET_PARTNERS) & (F.col("cod_porte") == SMALL_COMPANY)


def add_gold_measures(
    companies: DataFrame, partners: DataFrame, key: Sequence[str] = ("cnpj",)
) -> DataFrame:
    """Add the three gold measures to every company row.

    Partners are aggregated first so that the join is one-to-one. ``doc_alvo`` is null when a
    company has enough partners but its size class is null.
    """
    n_partners = F.coalesce("qtde_socios", F.lit(0))
    return companies.join(aggregate_partners(partners, key), list(key), "left").select(
        *companies.columns,
        n_partners.alias("qtde_socios"),
        F.coalesce("flag_socio_estrangeiro", F.lit(False)).alias(
            "flag_socio_estrangeiro"
        ),
        is_target(n_partners).alias("doc_alvo"),
    )


def build_company_flat(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the gold table, with one row per company."""
    return add_gold_measures(companies, partners).select(schemas.GOLD.names)


def rebuild(lake: Lake) -> None:
    """Overwrite the lake's gold table from its two silver tables."""
    lake.gold.overwrite(
        build_company_flat(lake.silver(COMPANIES).read(), lake.silver(PARTNERS).read())
    )


def recompute(lake: Lake, company_keys: DataFrame) -> None:
    """Recompute gold for each ``cnpj`` in ``company_keys``, deleting those no longer in silver."""
    snapshot = Snapshot.counted(company_keys.distinct())
    with snapshot as keys:
        if snapshot.count:
            companies = semi_join(lake.silver(COMPANIES).read(), keys, nulls_match=True)
            partners = semi_join(lake.silver(PARTNERS).read(), keys)
            lake.gold.restate(keys, build_company_flat(companies, partners))


def diff_gold_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two gold tables by non-null CNPJ, returning ``change``, new and ``old_`` measures.

    ``change`` is 'insert', 'delete', 'update' or 'same'. The measure comparison is null-safe.
    """
    old_measures, new_measures = (
        df.filter("cnpj IS NOT NULL").select("cnpj", F.struct(*_MEASURES).alias(side))
        for side, df in [("old", old), ("new", new)]
    )
    return old_measures.join(new_measures, "cnpj", "full").selectExpr(
        "cnpj",
        """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                WHEN old = new THEN 'same' ELSE 'update' END AS change""",
        "new.*",
        *(f"old.{name} AS old_{name}" for name in _MEASURES),
    )


def filter_foreign_partners(partners: DataFrame) -> DataFrame:
    """Return the partner rows classified as foreign, each with its ``matched_rule``."""
    rule = match_foreign_partner_rule(
        F.col("documento_socio"), F.col("tipo_socio")
    ).alias("matched_rule")
    classified = partners.select(
        "cnpj", "tipo_socio", "nome_socio", "documento_socio", rule
    )
    return classified.filter("matched_rule IS NOT NULL")


def build_monthly_snapshots(
    bronze_companies: DataFrame, bronze_partners: DataFrame
) -> DataFrame:
    """Build gold for each month from only that month's data, so former partners are excluded."""
    key = ["cnpj", "ano_mes"]
    cleaned = COMPANIES.clean(bronze_companies).filter("cnpj IS NOT NULL")
    companies = greatest_per_key(cleaned, key, ["data_carga", "cod_porte"])
    snapshots = add_gold_measures(companies, PARTNERS.clean(bronze_partners), key)
    return snapshots.select(schemas.MONTHLY_GOLD.names)


def get_latest_size_classes(bronze_companies: DataFrame) -> DataFrame:
    """Return (cnpj, cod_porte) from each company's latest bronze row."""
    cleaned = COMPANIES.clean(bronze_companies).filter("cnpj IS NOT NULL")
    latest = greatest_per_key(cleaned, ["cnpj"], ["ano_mes", "data_carga", "cod_porte"])
    return latest.select("cnpj", "cod_porte")


def refresh(
    table: Table,
    companies: DataFrame,
    partners: DataFrame,
    bronze_companies: DataFrame,
    bronze_partners: DataFrame,
) -> DataFrame:
    """Incrementally update the gold table with bronze rows not yet merged into silver.

    Only companies referenced in bronze are recomputed. New or changed rows are upserted and
    returned, with ``change`` ('insert' or 'update') and ``old_qtde_socios``.
    """
    # The measures depend only on key columns and a merge never deletes, so the union of existing
    # and incoming keys is equivalent to the merged partners.
    incoming_partners = silver.normalize(PARTNERS, bronze_partners).select(
        *PARTNERS.key
    )
    incoming_companies = get_latest_size_classes(bronze_companies)
    with_new_partners = (
        companies.select("cnpj", "cod_porte")
        .join(incoming_partners.select("cnpj").distinct(), "cnpj", "left_semi")
        .join(incoming_companies, "cnpj", "left_anti")
    )
    affected_companies = materialize(incoming_companies.unionByName(with_new_partners))
    existing_partners = semi_join(
        partners.select(*PARTNERS.key), affected_companies.select("cnpj")
    )

    old_measures = table.read().select("cnpj", F.struct(*_MEASURES).alias("old"))
    changes = materialize(
        build_company_flat(
            affected_companies, existing_partners.unionByName(incoming_partners)
        )
        .join(old_measures, "cnpj", "left")
        .filter(~F.struct(*_MEASURES).eqNullSafe(F.col("old")))
        .selectExpr(
            *schemas.GOLD.names,
            "if(old IS NULL, 'insert', 'update') AS change",
            "old.qtde_socios AS old_qtde_socios",
        )
    )
    table.replace_keys(changes, ["cnpj"])
    return changes
