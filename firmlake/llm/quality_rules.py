"""Quality filtering on text statistics: two hard rules plus an isolation forest for other anomalies.

Texts are scanned once into a narrow table of counts. The forest is fitted on a bounded sample of
that table and scores all of it. All labeled rows are used to choose the split probabilities and
the threshold.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.blocks import (
    to_binary_array,
    flatten_list_array,
    offsets_to_parent_indices,
    map_text_blocks,
    count_pairs,
)
from firmlake.llm.isolation import IsolationForest
from firmlake.llm.tables import store
from firmlake.llm.training import find_min_cost_threshold
from firmlake.llm.words import WORD, Words
from firmlake.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
N_TREES = 100
# Low-quality texts form clusters, whose members would mask each other in a larger subsample.
TREE_ROWS = 64
DEFAULT_ANOMALY_THRESHOLD = 0.65
SYMBOLS = "#*$%&|<>"

STATISTICS = {
    "n_words": "runs without ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur at least twice",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_punctuation": "ASCII punctuation marks, symbols included",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the commonest word",
}
# Isolation forest features. All are length-normalized, so length alone does not make an outlier.
_RATIOS = [
    "word_chars / n_words",
    "n_symbols / n_words",
    "n_dup_lines / n_lines",
    "n_repeat_words / n_words",
    "n_capitals / word_chars",
    "n_digits / word_chars",
    "n_punctuation / n_words",
    "ln(n_distinct_words + 1) / ln(n_words + 1)",
    "n_top_word / n_words",
]
_MIN_SPLIT_WEIGHT = 0.02


def apply_rules(
    documents: DataFrame,
    labels: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    n_trees: int = N_TREES,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Return doc_id, the ``STATISTICS`` and (base_failed, anomaly, threshold, kept) for each row.

    ``base_failed`` flags texts that are too short or too repetitive. The remaining texts are kept
    if ``anomaly`` is below the threshold that minimizes their misclassifications against ``labels``
    (doc_id, quality), where 1 is good and 0 is bad. Other values and nulls are ignored; a default
    threshold applies unless both classes are present. The forest is fitted on at most
    ``n_trees * tree_rows`` rows.

    Null, empty and blank texts get zero counts and a null anomaly score, and are rejected. Long
    text is not truncated. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    too_short = F.col("n_words") < max(min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = documents.select(
        "doc_id", text_statistics(F.col("text")).alias("counts")
    )
    stats_df = store(counts_df.select("doc_id", "counts.*")).withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "ratios": F.when(F.col("n_words") > 0, F.array(*map(F.expr, _RATIOS))),
        }
    )
    label_counts_df = labels.groupBy("doc_id").agg(
        F.expr("count_if(quality = 1) AS n_good"),
        F.expr("count_if(quality = 0) AS n_bad"),
    )
    candidates_df = store(
        lookup_join(
            stats_df.filter("NOT base_failed").select("doc_id", "ratios"),
            label_counts_df,
            ["doc_id"],
        )
    ).fillna(0, ["n_good", "n_bad"])
    labeled_df = candidates_df.filter("n_good + n_bad > 0")
    anomaly_score = _anomaly_score(
        _fit_isolation_forest(
            candidates_df, n_trees, tree_rows, _compute_split_probabilities(labeled_df)
        )
    )
    threshold = _calibrate_threshold(labeled_df, anomaly_score)
    return (
        stats_df.withColumns({"anomaly": anomaly_score, "threshold": F.lit(threshold)})
        .withColumn("kept", F.expr("NOT base_failed AND anomaly < threshold"))
        .drop("ratios")
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of the exact ``STATISTICS``, computed over the full text."""
    return map_text_blocks(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS), text
    )


def _fit_isolation_forest(
    df: DataFrame, n_trees: int, tree_rows: int, split_weights: np.ndarray
) -> IsolationForest:
    sample = (
        df.orderBy(F.xxhash64("doc_id", "ratios")).limit(n_trees * tree_rows).toArrow()
    )
    features = flatten_list_array(sample["ratios"].combine_chunks())[0].reshape(
        -1, len(_RATIOS)
    )
    return IsolationForest.grow(features, n_trees, tree_rows, split_weights)


def _compute_split_probabilities(labeled_df: DataFrame) -> np.ndarray:
    """Weight splits on each ratio by the fraction of bad texts outside the range of good texts.

    Without weighting, a good text with a rare but harmless feature, such as a few digits, would
    look as anomalous as a bad one. Ratios are rounded to four decimals to keep the histogram small
    regardless of the number of labels. Falls back to uniform weights only if a class is missing.
    """
    histogram_df = (
        labeled_df.select(
            "n_good", "n_bad", F.posexplode("ratios").alias("ratio", "value")
        )
        .groupBy("ratio", F.round("value", 4).alias("value"))
        .agg(
            F.expr("count_if(n_good > 0) AS n_good"),
            F.expr("count_if(n_bad > 0) AS n_bad"),
        )
    )
    percentile_bounds = F.expr(
        "percentile(value, array(0.001, 0.999), n_good) AS usual"
    )
    good_ranges_df = (
        histogram_df.filter("n_good > 0").groupBy("ratio").agg(percentile_bounds)
    )
    outlier_rates = (
        lookup_join(
            histogram_df.filter("n_bad > 0"),
            F.broadcast(good_ranges_df),
            ["ratio"],
            "inner",
        )
        .groupBy("ratio")
        .agg(
            F.expr(
                "sum(if(value < usual[0] OR value > usual[1], n_bad, 0)) / sum(n_bad)"
            )
        )
        .collect()
    )
    if not outlier_rates:
        return np.ones(len(_RATIOS))
    return _MIN_SPLIT_WEIGHT + np.array([rate for _, rate in sorted(outlier_rates)])


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(ratios: pa.Array) -> pa.Array:
        is_null = np.asarray(ratios.is_null())
        scores = np.zeros(len(ratios))
        scores[~is_null] = forest.anomaly(
            ratios.flatten().to_numpy().reshape(-1, len(_RATIOS))
        )
        return pa.array(scores.round(4), mask=is_null)

    return F.arrow_udf(score, "double")("ratios")


def _calibrate_threshold(labeled_df: DataFrame, anomaly_score: Column) -> float:
    """Find the anomaly threshold that minimizes misclassifications on the labeled rows.

    Scores have four decimals, so the collected histogram is small regardless of the label count.
    """
    histogram = (
        labeled_df.groupBy(anomaly_score).agg(F.sum("n_good"), F.sum("n_bad")).collect()
    )
    scores, n_good, n_bad = np.reshape(histogram, (-1, 3)).T
    if not n_good.any() or not n_bad.any():
        return DEFAULT_ANOMALY_THRESHOLD
    return find_min_cost_threshold(scores, cost_if_below=n_bad, cost_if_above=n_good)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    n_texts, words = len(texts), Words(texts)
    byte_keys = offsets_to_parent_indices(words.byte_bounds) << 8 | words.data
    byte_counts = np.bincount(byte_keys, minlength=n_texts << 8).reshape(n_texts, 256)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return byte_counts[:, list(byte_values)].sum(axis=1)

    word_ids = _dictionary_encode(to_binary_array(*words.spaced()))
    word_doc_indices, _, word_counts = count_pairs(
        words.owners, word_ids, len(word_ids) + 1
    )
    n_top_word = np.zeros(n_texts, np.int64)
    np.maximum.at(n_top_word, word_doc_indices, word_counts)

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD)
    line_doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = _dictionary_encode(lines.flatten().filter(has_word))
    distinct_line_doc_indices, _, _ = count_pairs(
        line_doc_indices, line_ids, len(line_ids) + 1
    )

    def count_per_doc(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices.astype(np.int64), minlength=n_texts)

    whitespace_and_continuation_bytes = string.whitespace.encode() + bytes(
        range(0x80, 0xC0)
    )
    counts = {
        "n_words": words.counts,
        "word_chars": byte_counts.sum(axis=1)
        - count_bytes(whitespace_and_continuation_bytes),
        "n_symbols": count_bytes(SYMBOLS.encode()),
        "n_dup_lines": count_per_doc(line_doc_indices)
        - count_per_doc(distinct_line_doc_indices),
        "n_repeat_words": count_per_doc(
            words.owners[_in_repeated_window(words, word_ids)]
        ),
        "n_lines": count_per_doc(line_doc_indices),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_punctuation": count_bytes(string.punctuation.encode()),
        "n_distinct_words": count_per_doc(word_doc_indices),
        "n_top_word": n_top_word,
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTICS], list(STATISTICS)
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer ids, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_window(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text.

    Trigrams are grouped by one more word at each step, dropping those with no duplicate.
    """
    window_ends = np.flatnonzero(words.positions() >= 2)
    group_ids = words.owners[window_ends]
    for lag in range(3):
        keys = group_ids * len(word_ids) + word_ids[window_ends - lag]
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_duplicate = counts[group_ids] > 1
        window_ends = window_ends[is_duplicate]
        group_ids = group_ids[is_duplicate]
    mask = np.zeros(len(word_ids), bool)
    mask[window_ends[:, None] - np.arange(3)] = True
    return mask
