import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from firmlake.plans import estimates
from firmlake.queries import estimates as queries
from firmlake.queries.shared_sql import CLEAN_COMPANIES_SQL, CLEAN_PARTNERS_SQL
from firmlake.sources.inputs import Inputs
from tests.support.tables import assert_same_rows, to_multiset, run_sql


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT ano_mes, lote, count(*), count(DISTINCT cnpj), count(DISTINCT documento_socio)
        FROM ({CLEAN_PARTNERS_SQL}) GROUP BY ROLLUP (ano_mes, lote)
    """
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=3)
        for row in run_sql(sql, data_dir)[1]
    }
    actual = queries.approx_distinct_partners(spark, data_dir).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_approx_capital_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT ano_mes, cod_porte, list_sort(list(capital_social)) FROM ({CLEAN_COMPANIES_SQL})
        WHERE capital_social IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in run_sql(sql, data_dir)[1]}
    for row in queries.approx_capital_quantiles(spark, data_dir).collect():
        values = groups.pop(row[:2])
        assert row.n_values == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            tolerance = 0.005 * len(values) + 1
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                estimate in values
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not groups


def assert_frequent_keys(actual, rows):
    n_rows = len(rows)
    actual = {row[:2]: row.approx_rows for row in actual.collect()}
    counts = Counter(
        pair for row in rows for pair in zip(("cnpj", "documento_socio"), row)
    )
    frequent_keys = {
        key for key, n in counts.items() if key[1] is not None and n >= n_rows / 200
    }
    assert frequent_keys <= actual.keys()
    for key, estimate in actual.items():
        assert key[1] is not None and counts[key] >= 0.004 * n_rows
        assert abs(estimate - counts[key]) <= 0.001 * n_rows


def test_frequent_keys(spark, data_dir):
    rows = run_sql(
        f"SELECT cnpj, documento_socio FROM ({CLEAN_PARTNERS_SQL})", data_dir
    )[1]
    assert_frequent_keys(queries.frequent_partner_keys(spark, data_dir), rows)


def test_frequent_keys_when_cardinality_exceeds_counter_capacity(spark):
    partners_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'enough' WHEN id % 256 = 1 THEN 'too few'"
        " ELSE string(id) END AS cnpj",
        "if(id < 1500, '', string(id)) AS documento_socio",
        "'2' AS tipo_socio",
        "'' AS nome_socio",
    )
    assert_frequent_keys(
        estimates.find_frequent_keys(partners_df), partners_df.collect()
    )


def test_samples_five_percent_per_stratum_regardless_of_row_order(spark, data_dir):
    companies_df = Inputs(spark, data_dir)["silver_empresas"]
    sample_df = queries.stratified_company_sample(spark, data_dir)
    stratum_sizes = Counter(
        row.cod_porte for row in companies_df.filter("cnpj IS NOT NULL").collect()
    )
    expected = [
        (size_class, n, math.ceil(n / 20)) for size_class, n in stratum_sizes.items()
    ]
    assert_same_rows(sample_df.groupBy("cod_porte", "class_size").count(), expected)
    assert not to_multiset(sample_df.drop("class_size")) - to_multiset(
        companies_df.select(sample_df.columns[:-1])
    )
    assert_same_rows(
        estimates.draw_stratified_sample(companies_df.repartition(5)), sample_df
    )
