import math
import re
from collections import Counter

import numpy as np
import pytest

from firmlake.llm import blocks
from firmlake.llm.language_model import score_documents
from tests.llm.corpus import (
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import assert_same_rows


def brute_force(rows, order):
    def count_ngrams(words):
        spans = (
            (start, n)
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
        return Counter(words[start : start + n] for start, n in spans) + Counter(
            {(): len(words)}
        )

    tokenized = [
        tuple(word.encode().lower() for word in split_words(text)) for _, text in rows
    ]
    corpus_counts = sum(map(count_ngrams, tokenized), Counter())
    for (doc_id, _), words in zip(rows, tokenized):
        counts = corpus_counts - count_ngrams(words)
        log10_score = 0.0
        n_matched = [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            score = 1.0
            while ngram and not counts[ngram]:
                ngram, score = ngram[1:], score * 0.4
            score *= (
                counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
            )
            log10_score += math.log10(score)
            n_matched[len(ngram)] += 1
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        yield doc_id, len(words), log10_score, perplexity, n_matched


@pytest.mark.parametrize(
    "options", [{"order": 3}, {"order": 4, "block_bytes": 3000, "blocks_per_lane": 5}]
)
def test_scores_match_brute_force(table, options):
    generator = TextGenerator(1)
    vocabulary = [*generator.words(25), "TH", "a" * 16, "a" * 17, "a" * 17 + "b", "a\0"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    rows = with_edge_case_rows(
        [" ".join(generator.choices(vocabulary, weights, k=n)) for n in range(70)]
    )
    scores = score_documents(with_conflicting_columns(table(rows)), **options)
    assert_same_rows(scores, brute_force(rows, options["order"]))


def test_shuffle_partitions_scale_with_word_count(spark, table, written):
    rows = [(n, f"a b c {n % 7} d") for n in range(40)]
    assert_same_rows(
        score_documents(table(rows), order=2, words_per_task=20), brute_force(rows, 2)
    )
    plans = "\n".join(write.plan for write in written)
    assert set(re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plans)) == {"10"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_shuffles_once_per_ngram_order(table, written):
    rows = [(n, f"a b c {n % 7} d") for n in range(40)]
    assert_same_rows(score_documents(table(rows)), brute_force(rows, 3))
    plans = "\n".join(write.plan for write in written)
    assert plans.count("Exchange hashpartitioning(bucket") == 3
    assert "Broadcast" not in plans


def test_edge_case_scores_are_independent_of_blocks_per_lane(table):
    texts = [None, "", " \n", "a", "a b", "a b c", "A b c a b c", "b c d e"]
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in texts] + [
        (2, "x y x y z")
    ]
    single_lane_df, multi_lane_df = (
        score_documents(table(rows), block_bytes=600, blocks_per_lane=n)
        for n in (100, 4)
    )
    assert_same_rows(single_lane_df, brute_force(rows, 3))
    assert sorted(map(repr, single_lane_df.collect())) == sorted(
        map(repr, multi_lane_df.collect())
    )


def test_score_excludes_ngram_counts_from_same_document(table):
    (scored,) = score_documents(table([(1, "so so so")]), order=2).collect()
    assert scored.n_matched == [3, 0, 0]
    assert scored.log10_score == pytest.approx(math.log10(0.4**5))


def test_only_first_step_tokenizes_text(table, written):
    rows = [(n, " ".join(TextGenerator(n % 2).words(9000 + n))) for n in range(4)]
    assert_same_rows(score_documents(table(rows, n_files=1)), brute_force(rows, 3))
    reads_text = [bool(re.search(r"\btexts?#\d", write.plan)) for write in written]
    assert reads_text[0] and not any(reads_text[1:])


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 256, 5000])
def test_sort_is_stable_for_hashes_differing_in_low_bits(dtype, size):
    rng = np.random.default_rng(size)
    high_bits = rng.integers(0, 16, size, np.uint64) << 60
    hashes = (high_bits | rng.integers(0, 9, size, np.uint64)).view(dtype)
    sorted_hashes, indices = blocks.sort_with_indices(hashes)
    assert indices.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
