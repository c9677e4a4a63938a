import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmlake.llm import language_id
from tests.llm.corpus import (
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows

SCHEMA = "doc_id long, text string, lang string"


def measure_peak_memory(func, *args):
    func(*args)
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_identifies_language_of_held_out_texts(table):
    generator = TextGenerator(1)
    languages = generator.choices(["en", "de", "fr", "el"], [30, 8, 8, 1], k=900)
    texts = [
        generator.prose(generator.choice([4, 20, 150]), language)
        for language in languages
    ]
    train_rows = [
        *zip(range(600), texts, languages),
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, "a", None),
    ]
    model = language_id.train(
        with_conflicting_columns(table(train_rows, SCHEMA)), max_rows=200
    )
    assert model.languages == ["de", "el", "en", "fr"]

    bilingual = [
        f"{generator.prose(n, 'de')} {generator.prose(200 - n, 'fr')}"
        for n in range(60, 140, 4)
    ]
    rows = with_edge_case_rows([*texts, *bilingual, "12 + 3 = ½ 😀"])
    predictions = language_id.identify_languages(
        with_conflicting_columns(table(rows)), model
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean([by_id[n].lang_pred == languages[n] for n in range(600, 900)]) >= 0.99
    )
    assert np.mean([by_id[n].ambiguous for n in range(600, 900)]) <= 0.02
    assert any(by_id[n].ambiguous for n in range(900, 920))
    assert {by_id[n][1:] for n in range(920, 924)} == {("und", 0.0, True)}
    assert all(by_id[n].lang_pred in model.languages for n in range(924, 931))


@pytest.mark.parametrize(
    ("lang", "expected"), [("de", (1, "de", 1.0, False)), (None, (1, "und", 0.0, True))]
)
def test_handles_single_language_or_unlabelled_training_data(table, lang, expected):
    documents = table([(1, "ein wort", lang)], SCHEMA)
    assert_same_rows(
        language_id.identify_languages(documents, language_id.train(documents)),
        [expected],
    )


@pytest.mark.parametrize(
    ("n_languages", "n_errors"), [(2, 0), (4, 1), (5, 3), (12, 5), (150, 8)]
)
def test_decoding_corrects_bit_errors(n_languages, n_errors):
    codes = language_id.codewords(n_languages)
    model = language_id.LanguageModel([], codes, np.ones(codes.shape), classifiers=None)
    flips = np.tile(
        np.where(np.arange(codes.shape[1]) < n_errors, -1, 1), (n_languages, 1)
    )
    corrupted = codes * np.random.default_rng(1).permuted(flips, axis=1)
    assert model.decode(corrupted).argmax(axis=1).tolist() == list(range(n_languages))


@pytest.mark.parametrize("repeats", [1, 300])
def test_ngram_features_match_per_text_counts(repeats):
    texts = [
        text * repeats
        for text in ["", " ", "a", "a", "Über 12 ÜBEL!", "", "語言😀\0x", "7"]
    ]
    features = language_id._extract_ngram_features(pa.array(texts))
    for text, values in zip(
        texts, np.split(features.values, features.bounds[1:-1]), strict=True
    ):
        normalized = "".join(
            c if c.isalpha() or not c.isascii() else " " for c in text.lower()
        )
        ends, padded = range(3, len(normalized) + 5), f"  {normalized}  "
        counts = Counter(padded[end - n : end] for end in ends for n in (1, 2, 3))
        assert sorted(values**2 * counts.total()) == pytest.approx(
            sorted(counts.values())
        )


def test_feature_extraction_uses_under_16_bytes_per_ngram():
    texts = [TextGenerator(n).prose(400) for n in range(100)]
    n_ngrams = 3 * sum(map(len, texts))
    assert (
        measure_peak_memory(language_id._extract_ngram_features, pa.array(texts))
        < 16 * n_ngrams
    )
