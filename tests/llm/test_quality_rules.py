from collections import Counter

import numpy as np
import pytest

from firmlake.llm import quality_rules
from firmlake.llm.isolation import IsolationForest
from tests.llm.corpus import (
    LABELS_SCHEMA,
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import assert_same_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(table):
    generator = TextGenerator(1)
    fragments = [
        "a ",
        "A ",
        "é😀 ",
        "b\n",
        "b\r\n",
        "\n",
        " \n",
        "<#>\t",
        "c\xa0",
        "d ",
    ]
    texts = ["".join(generator.choices(fragments, k=n)) for n in range(120)]
    texts += [
        " ".join(map(str, [*range(n), *range(n), *range(100, 150)])) for n in (25, 26)
    ]
    rows = with_edge_case_rows(texts)
    result_df = quality_rules.apply_rules(
        with_conflicting_columns(table(rows)), table([], LABELS_SCHEMA)
    )
    assert_same_rows(
        result_df.select("doc_id", *BASE_COLUMNS),
        [(n, *brute_force(text)) for n, text in rows],
    )
    assert result_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()
    assert result_df.first().threshold == quality_rules.DEFAULT_ANOMALY_THRESHOLD


def test_calibrated_forest_rejects_junk_that_passes_base_rules(table):
    generator = TextGenerator(2)
    is_good = [n % 7 > 0 for n in range(1400)]
    texts = [
        (generator.prose if good else generator.junk)(generator.randint(60, 300))
        for good in is_good
    ]
    labels = [
        *enumerate(map(int, is_good[:700])),
        (1, 1),
        (None, 0),
        (2, None),
        (-1, 0),
    ]
    result_df = quality_rules.apply_rules(
        table(enumerate(texts)), with_conflicting_columns(table(labels, LABELS_SCHEMA))
    )
    held_out = result_df.filter("doc_id >= 700 AND NOT base_failed").collect()
    assert np.mean([row.kept for row in held_out if is_good[row.doc_id]]) >= 0.99
    assert np.mean([row.kept for row in held_out if not is_good[row.doc_id]]) <= 0.02


def test_labels_outside_tree_sample_affect_feature_weights(table, monkeypatch):
    generator = TextGenerator(3)
    texts = [generator.prose(80) for _ in range(400)]
    texts.append(texts[0].swapcase())
    original_grow = IsolationForest.grow
    captured_weights = []

    def grow_spy(points, n_trees, tree_rows, feature_weights):
        captured_weights.append(feature_weights)
        return original_grow(points, n_trees, tree_rows, feature_weights)

    monkeypatch.setattr(IsolationForest, "grow", grow_spy)
    labels_df = table([(0, 1), (400, 0)], LABELS_SCHEMA)
    quality_rules.apply_rules(
        table(enumerate(texts)), labels_df, n_trees=2, tree_rows=4
    )
    uppercase_only_weights = [0.02] * 4 + [1.02] + [0.02] * 4
    assert captured_weights[0] == pytest.approx(uppercase_only_weights)


def test_outlier_sampled_by_every_tree_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(1).standard_normal((500, 3)), [0, 9, 0]])
    scores = IsolationForest.grow(points, 100, len(points), np.ones(3)).anomaly(points)
    assert scores.argmax() == 500 and np.median(scores) < 0.5


@pytest.mark.parametrize("n_points", [0, 1, 40])
def test_zero_variance_training_data_gives_neutral_scores(n_points):
    forest = IsolationForest.grow(np.ones((n_points, 2)), 10, 16, np.ones(2))
    assert forest.anomaly(np.eye(2)) == pytest.approx([0.5, 0.5])
