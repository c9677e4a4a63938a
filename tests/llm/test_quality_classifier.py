import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.llm import quality_classifier
from firmlake.llm.linear import SparseRows, fit_hinge
from firmlake.llm.training import (
    find_min_cost_threshold,
    sample_texts,
    select_document_sizes,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LABELS_SCHEMA,
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows


def test_rejects_junk_and_accepts_prose_on_held_out_data(table):
    generator = TextGenerator(1)
    is_prose = [n % 5 > 0 for n in range(900)]
    texts = [
        (generator.prose if label else generator.junk)(generator.randint(8, 200))
        for label in is_prose
    ]
    rows = with_edge_case_rows(texts)
    labels = [
        *enumerate(map(int, is_prose[:600])),
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (-1, 0),
    ]
    documents = with_conflicting_columns(table(rows))
    model = quality_classifier.train(
        documents, with_conflicting_columns(table(labels, LABELS_SCHEMA))
    )

    predictions = quality_classifier.classify(documents, model).collect()
    assert len(predictions) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    by_id = {row.doc_id: row for row in predictions}
    assert np.mean([by_id[n].predicted == is_prose[n] for n in range(600, 900)]) >= 0.99
    assert by_id[900].score == by_id[901].score

    accepted_df = quality_classifier.accepted(
        documents.filter("doc_id BETWEEN 3 AND 6"), model
    )
    assert_same_rows(
        accepted_df, [(*rows[n], *CONFLICTING_COLUMNS) for n in (3, 3, 4, 6)]
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_accepts_all_documents_when_trained_without_negative_examples(table, labels):
    documents = table([(1, "some text"), (2, None), (3, "###")])
    model = quality_classifier.train(documents, table(labels, LABELS_SCHEMA))
    assert quality_classifier.accepted(documents, model).count() == 3


def test_log_count_ratios():
    features = SparseRows(np.array([0, 2, 3, 5]), np.array([0, 1, 0, 1, 2]), np.ones(5))
    ratios = quality_classifier.compute_log_count_ratios(
        features, np.array([True, True, False])
    )
    expected = np.log(np.array([3, 2, 1]) / 6 / (np.array([1, 2, 2]) / 5))
    assert ratios[:4] == pytest.approx([*expected, 0])


def test_fit_hinge_converges_near_minimum_loss():
    rng = np.random.default_rng(1)
    labels = np.where(np.arange(80) % 2, 1.0, -1.0)
    values = labels + rng.standard_normal(80) + 0.5
    features = SparseRows(np.arange(81), np.zeros(80, int), values)
    model = fit_hinge(features, labels[:, None], n_features=1, cost=0.1)

    def objective(weight, bias):
        losses = (1 - labels * (weight * values + bias)).clip(0)
        return (weight**2 + bias**2) / 2 + 0.1 * losses.sum()

    grid = np.linspace(-2, 2, 161)
    min_objective = min(objective(weight, bias) for weight in grid for bias in grid)
    assert objective(model.weights[0, 0], model.biases[0]) <= 1.01 * min_objective


def test_sampling_respects_size_limits_and_supports_class_balancing(table):
    documents = table([(n, f"{n:010d}") for n in range(300)])
    labelled = select_document_sizes(documents, (F.col("doc_id") < 10).alias("label"))
    texts, labels = sample_texts(
        documents, labelled, max_rows=40, max_bytes=10**6, balanced=True
    )
    assert (len(texts), labels.sum()) == (40, 10)
    assert len(sample_texts(documents, labelled, max_rows=40, max_bytes=255)[0]) == 25


def test_threshold_accounts_for_false_positive_and_false_negative_costs():
    scores = np.array([0.1, 0.3, 0.5, 0.9])
    labels = np.array([0, 1, 0, 1])
    assert find_min_cost_threshold(scores, 3 * labels, 1 - labels) == pytest.approx(0.2)
    assert find_min_cost_threshold(scores, labels, 3 - 3 * labels) == pytest.approx(0.7)
    assert find_min_cost_threshold(scores[:0], scores[:0], scores[:0]) == 0.5
