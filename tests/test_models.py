import logging
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from firmlake.plans import models
from firmlake.queries import models as queries
from firmlake.queries.shared_sql import build_gold_sql
from firmlake.sources.inputs import Inputs
from tests.support.tables import assert_matches_sql, assert_same_rows, read_table


def test_every_company_gets_a_size_class(spark, data_dir):
    predictions_df = queries.company_size_imputation(spark, data_dir)
    sql = """
        SELECT cnpj, CASE WHEN coalesce(cod_porte, '') NOT IN ('01', '03', '05') THEN 'unlabelled'
                          WHEN right(cnpj, 1) IN ('0', '1') THEN 'test' ELSE 'train' END AS split
        FROM silver_empresas WHERE cnpj IS NOT NULL
    """
    assert_matches_sql(predictions_df.drop("predicted_porte"), sql, data_dir)
    assert {row.predicted_porte for row in predictions_df.collect()} <= set(
        models.SIZE_CLASSES
    )


def test_size_imputation_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, caplog
):
    companies_df, partners_df = Inputs(spark, sample_dir).silver()
    with caplog.at_level(logging.INFO, "firmlake"):
        rows = models.impute_size_classes(companies_df, partners_df).collect()
    majority_label = Counter(
        row.label for row in rows if row.split == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.predicted == row.label for row in test_rows])
    assert accuracy >= np.mean([row.label == majority_label for row in test_rows]) + 0.2
    assert f"all labels: {accuracy:.3f}" in caplog.text

    altered_label = F.expr("if(cnpj RLIKE '[01]$', '05', cod_porte)")
    relabelled_df = companies_df.withColumn("cod_porte", altered_label)
    rerun_df = models.impute_size_classes(relabelled_df.repartition(5), partners_df)
    assert_same_rows(
        rerun_df.select("cnpj", "predicted"),
        [(row.cnpj, row.predicted) for row in rows],
    )


def test_size_imputation_predicts_only_classes_seen_in_training(spark, odd_dir):
    companies_df, partners_df = Inputs(spark, odd_dir).silver()
    predictions_df = models.impute_size_classes(
        companies_df.withColumn("cod_porte", F.lit("05")), partners_df
    )
    assert {row.predicted for row in predictions_df.collect()} == {"05"}


def test_every_name_gets_a_partner_type(spark, data_dir):
    types_by_name = defaultdict(set)
    for row in read_table(data_dir, "silver_socios"):
        if row["nome_socio"] is not None:
            types_by_name[row["nome_socio"]].add(row["tipo_socio"])
    expected = []
    for name, partner_types in types_by_name.items():
        label = {(1,): "company", (2,): "person"}.get(tuple(partner_types & {1, 2}))
        split = "unlabelled" if label is None else "train" if len(name) % 5 else "test"
        expected.append((name, label, split))
    predictions_df = queries.partner_type_imputation(spark, data_dir)
    assert_same_rows(predictions_df.drop("predicted"), expected)
    assert {row.predicted for row in predictions_df.collect()} <= {"company", "person"}


def test_partner_type_imputation_has_high_recall_for_both_labels(spark, sample_dir):
    test_rows = (
        queries.partner_type_imputation(spark, sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    for label in ("company", "person"):
        assert (
            np.mean([row.predicted == label for row in test_rows if row.label == label])
            >= 0.85
        )


def test_segments_cover_every_company_with_valid_capital(spark, data_dir):
    sql = f"""
        SELECT cnpj, log10(1 + capital_social) AS log_capital, log2(1 + qtde_socios) AS log_partners
        FROM silver_empresas JOIN ({build_gold_sql()}) USING (cnpj)
        WHERE isfinite(capital_social) AND capital_social >= 0
    """
    segments_df = queries.company_segments(spark, data_dir)
    assert_matches_sql(segments_df.drop("segment"), sql, data_dir)
    assignments = {row[1:] for row in segments_df.collect()}
    assert len(assignments) == len({row[:2] for row in assignments})
    assert {row[2] for row in assignments} <= set(range(8))


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    rows = np.array(
        [row[1:] for row in queries.company_segments(spark, sample_dir).collect()]
    )
    points, segments = rows[:, :2], rows[:, 2]

    def compute_sse(cluster):
        return ((cluster - cluster.mean(axis=0)) ** 2).sum()

    assert sum(
        compute_sse(points[segments == s]) for s in set(segments)
    ) <= 0.2 * compute_sse(points)
