"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary classifier over character n-grams predicts each bit.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the codeword with the lowest
exponential loss, weighting each bit by its accuracy for that language on a holdout set.
Training uses a bounded sample; prediction is a single pass with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.blocks import map_text_blocks
from firmlake.llm.linear import LinearModel, SparseRows, fit_hinge
from firmlake.llm.training import sample_texts, select_document_sizes

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 8 << 20
COST = 10.0
# A prediction is ambiguous if the runner-up reaches at least this fraction of the top score.
AMBIGUITY_THRESHOLD = 0.25
_MAX_NGRAM_SIZE = 3
_FEATURE_BITS = 17
_EXCERPT_WORDS = 12
_SHARPNESS = 4.0
_LETTER = r"\p{L}"

_ASCII_NORMALIZATION_TABLE = np.array(
    [code if chr(code).isalpha() else 0x20 for code in range(128)], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``trust`` (decoding weights) have one row per language and one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    classifiers: LinearModel

    def predict(self, text: Column) -> Column:
        """Return a (lang_pred, score, ambiguous) struct column; see :func:`identify_languages`."""
        schema = "lang_pred string, score double, ambiguous boolean"
        return map_text_blocks(self._predictions, schema, text)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of per-bit margins to language scores that sum to 1."""
        margins = margins.clip(-20, 20)
        losses = sum(
            np.exp(-bit * margins) @ (self.trust * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        scores = (losses.min(axis=1, keepdims=True) / losses) ** _SHARPNESS
        return scores / scores.sum(axis=1, keepdims=True)

    def _predictions(self, texts: pa.Array) -> pa.Array:
        scores = self.decode(self.classifiers.margins(_extract_ngram_features(texts)))
        top_scores = scores.max(axis=1)
        is_ambiguous = (scores >= AMBIGUITY_THRESHOLD * top_scores[:, None]).sum(
            axis=1
        ) > 1
        labels = pa.array(self.languages).take(scores.argmax(axis=1))
        labels = pc.if_else(
            pc.match_substring_regex(texts, _LETTER), labels, UNDETERMINED
        )
        is_undetermined = np.asarray(pc.equal(labels, UNDETERMINED))
        return pa.StructArray.from_arrays(
            [
                labels,
                np.where(is_undetermined, 0.0, top_scores),
                is_ambiguous | is_undetermined,
            ],
            ["lang_pred", "score", "ambiguous"],
        )


def train(
    documents: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    cost: float = COST,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``max_rows`` rows and ``max_bytes`` in total.

    The sample is balanced across languages where the data allows, so rare languages are learned
    too. Rows with no language or no letters are ignored, and duplicate rows count once. If no rows
    remain, the model predicts undetermined for every input.
    """
    valid_df = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    labelled_df = select_document_sizes(
        valid_df, F.col("lang").cast("string").alias("label")
    )
    texts, labels = sample_texts(
        documents, labelled_df, max_rows, max_bytes, balanced=True
    )
    languages, classes = np.unique(labels, return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    codebook = codewords(len(languages))

    is_holdout = np.zeros(len(classes), bool)
    for class_id in range(len(languages)):
        is_holdout[np.flatnonzero(classes == class_id)[4::5]] = True
    # Augment with short excerpts: full texts separate too easily to fit good decision boundaries.
    texts = pa.concat_arrays([texts, _extract_excerpts(texts)])
    classes, is_holdout = np.tile(classes, 2), np.tile(is_holdout, 2)
    train_features, holdout_features = (
        SparseRows.of_texts(texts.filter(mask), _extract_ngram_features)
        for mask in (~is_holdout, is_holdout)
    )
    classifiers = fit_hinge(
        train_features, codebook[classes[~is_holdout]], 1 << _FEATURE_BITS, cost
    )
    weights = np.ones(codebook.shape)
    is_correct = (
        classifiers.margins(holdout_features) * codebook[classes[is_holdout]] > 0
    )
    np.add.at(weights, classes[is_holdout], is_correct)
    return LanguageModel(
        languages, codebook, weights / weights.sum(axis=1, keepdims=True), classifiers
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, ambiguous) for each row, based only on its full text.

    ``score`` is the top language's normalized score, from 0 to 1. ``ambiguous`` flags a close
    runner-up; ties go to the language that sorts first. Text that is null or has no letters is
    undetermined and ambiguous with score 0. Null ids and duplicate rows pass through, other columns
    are ignored, and empty input produces empty output.
    """
    predictions = documents.select(
        "doc_id", model.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def codewords(n_classes: int) -> np.ndarray:
    """Build a codebook with one row of -1 and 1 values per class.

    With few classes the code is exhaustive, with one bit per binary split of the classes. Otherwise
    it is the random balanced candidate with the largest minimum Hamming distance.
    """
    if n_classes == 1:
        return np.ones((1, 1))
    n_bits = math.ceil(10 * math.log2(n_classes))
    if 1 << n_classes - 1 <= n_bits + 1:
        splits = np.arange(1, 1 << n_classes - 1)
        return 2.0 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_code = np.tile((-1.0) ** np.arange(n_classes)[:, None], n_bits)
    rng = np.random.default_rng(0)
    candidates = [rng.permuted(balanced_code, axis=0) for _ in range(200)]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    rng, excerpts = np.random.default_rng(0), []
    for text in texts.to_pylist():
        words = text.split()
        start = rng.integers(len(words))
        excerpts.append(
            " ".join(words[start : start + 1 + rng.integers(_EXCERPT_WORDS)])
        )
    return pa.array(excerpts, texts.type)


def _extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return the normalized square roots of hashed character n-gram counts.

    Text is lowercased and ASCII non-letters are replaced with spaces first.
    """
    separator = " " * (_MAX_NGRAM_SIZE - 1)
    lowercased = pc.utf8_lower(texts)
    codepoints = np.frombuffer(
        separator.join([*lowercased.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    codepoints = np.where(
        codepoints < 128,
        _ASCII_NORMALIZATION_TABLE.take(codepoints, mode="clip"),
        codepoints,
    )
    lengths = pc.utf8_length(lowercased).to_numpy() + len(separator)
    text_indices = np.arange(len(texts), dtype=np.min_scalar_type(len(texts)))
    row_indices = np.repeat(text_indices, lengths * np.int64(_MAX_NGRAM_SIZE))
    # N-grams ending at the same character are adjacent, so each text's features stay contiguous.
    hashes = np.zeros_like(codepoints)
    features = np.empty((len(codepoints), _MAX_NGRAM_SIZE), np.uint32)
    for lag in range(_MAX_NGRAM_SIZE):
        hashes = ((hashes ^ hashes >> 15) + np.roll(codepoints, lag)) * np.uint32(
            0x9E3779B1
        )
        features[:, lag] = hashes >> 32 - _FEATURE_BITS
    counts = SparseRows.counted(
        row_indices, features.ravel(), len(texts), 1 << _FEATURE_BITS
    )
    return counts.with_values(np.sqrt(counts.values)).normalised()
