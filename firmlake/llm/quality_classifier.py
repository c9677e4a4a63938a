"""Document quality classifier based on naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary word and word-shape n-gram features. Each feature is scaled by
its log-count ratio between good and bad texts, and a linear model is fitted with hinge loss.
Training uses a bounded sample; scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.blocks import map_text_blocks
from firmlake.llm.linear import LinearModel, SparseRows, fit_hinge
from firmlake.llm.training import sample_texts, select_document_sizes
from firmlake.llm.words import Words, ngram_hashes, mix64

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 16 << 20
COST = 1.0
_FEATURE_BITS = 20
# Sigmoid slope for converting margins to scores: margins of +1 and -1 map to 0.95 and 0.05.
_SLOPE = 3.0

_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[ord("a") : ord("z") + 1] = _SHAPE_OF_BYTE[0x80:] = ord("a")
_SHAPE_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    log_ratios: np.ndarray
    machine: LinearModel

    def score(self, text: Column) -> Column:
        """Return a score in [0, 1], where 0.5 or higher means good. Null is scored as empty text."""
        return map_text_blocks(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins = self.machine.margins(
            _scale_by_log_ratios(_extract_features(texts), self.log_ratios)
        )[:, 0]
        return pa.array((1 + np.tanh(_SLOPE * margins / 2)) / 2)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    cost: float = COST,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` labeled texts totaling at most ``max_bytes``.

    ``labels`` holds (doc_id, quality), where 1 is good and 0 is bad. Other values, nulls and labels
    with no matching document are ignored. Duplicate rows count once, and a document with both
    labels counts toward both classes. With no labels, every text scores 0.5 and none is rejected.
    """
    valid_labels_df = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id AS id", "int(quality) AS label"
    )
    labeled_df = (
        select_document_sizes(documents)
        .join(valid_labels_df.distinct(), F.expr("document.doc_id = id"))
        .drop("id")
    )
    texts, sample_labels = sample_texts(documents, labeled_df, max_rows, max_bytes)
    rows = SparseRows.of_texts(texts, _extract_features)
    log_ratios = compute_log_count_ratios(rows, sample_labels == 1)
    targets = 2.0 * sample_labels[:, None] - 1
    svm = fit_hinge(
        _scale_by_log_ratios(rows, log_ratios), targets, 1 << _FEATURE_BITS, cost
    )
    return QualityModel(log_ratios, svm)


def classify(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score, predicted) for each row; ``predicted`` is 1 if ``score >= 0.5``.

    The score depends only on the text, which is not truncated. Null and empty texts are scored as
    having no n-grams. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    scored_df = documents.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def accepted(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows that :func:`classify` predicts to be good, keeping all columns."""
    return documents.filter(model.score(F.col("text")) >= 0.5)


def compute_log_count_ratios(rows: SparseRows, is_good: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in good vs. bad rows."""
    in_good_row = np.repeat(is_good, np.diff(rows.bounds))
    good_counts = np.bincount(rows.features[in_good_row], minlength=1 << _FEATURE_BITS)
    bad_counts = np.bincount(rows.features[~in_good_row], minlength=1 << _FEATURE_BITS)
    seen = good_counts + bad_counts > 0
    good_counts = good_counts[seen] + 1
    bad_counts = bad_counts[seen] + 1
    ratios = np.zeros(len(seen), np.float32)
    ratios[seen] = np.log(
        (good_counts / good_counts.sum()) / (bad_counts / bad_counts.sum())
    )
    return ratios


def _scale_by_log_ratios(rows: SparseRows, log_ratios: np.ndarray) -> SparseRows:
    return rows.with_values(rows.values * log_ratios[rows.features])


def _extract_features(texts: pa.Array) -> SparseRows:
    """Hash word n-grams to even feature indices and word-shape n-grams to odd ones.

    Each group is normalized to unit length separately so that the many word features do not
    dominate the few shape features.
    """
    words = Words(texts)
    hashes = words.hashes()
    positions = words.positions()
    shapes = _compute_word_shapes(
        words, echoes=(hashes == np.roll(hashes, 1)) & (positions > 0)
    )
    row_indices, features = [], []
    for group, (token_hashes, max_n) in enumerate([(hashes, 2), (shapes, 3)]):
        for n in range(1, max_n + 1):
            ends, ngrams = ngram_hashes(token_hashes, positions, n)
            row_indices.append(2 * words.owners[ends] + group)
            features.append(2 * (ngrams >> 65 - _FEATURE_BITS) + group)
    rows = SparseRows.counted(
        np.concatenate(row_indices),
        np.concatenate(features),
        2 * len(texts),
        1 << _FEATURE_BITS,
    )
    rows = rows.with_values(np.ones_like(rows.values)).normalised()
    return SparseRows(rows.bounds[::2], rows.features, rows.values)


def _compute_word_shapes(words: Words, echoes: np.ndarray) -> np.ndarray:
    """Compute word-shape hashes, which generalize to unseen words.

    A shape encodes the character classes of a word's first, second and last bytes, and whether it
    repeats the previous word (``echoes``).
    """
    shapes = echoes.astype(np.uint64)
    for byte_offsets in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[words.data[byte_offsets]]
    return mix64(shapes)
