import random
from collections import defaultdict

import pytest

from firmlake.operators.edit_distance import close_pairs
from firmlake.queries import audits
from tests.support import brute_force
from tests.support.tables import assert_same_rows, read_table


def generate_misspellings(seed, alphabet, lengths):
    """Generate random strings, each with variants up to three random edits away."""
    rng, texts = random.Random(seed), set()
    for length in lengths:
        original = rng.choices(alphabet, k=length)
        for n_edits in [0, 1, 1, 2, 2, 2, 3]:
            chars = list(original)
            for _ in range(n_edits):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.add("".join(chars))
    return texts


TEXTS = {
    "short": generate_misspellings(1, "ab", [0, 1, 2, 3, 4, 5, 6, 7] * 4),
    "wide_characters": generate_misspellings(2, "aÉÊ😀😁 ", [3, 8, 13, 21] * 6),
    "common_ends": {
        f"COMPANY {text} LTDA"
        for text in generate_misspellings(3, "012 L", [2, 5] * 12)
    },
    "common_middle": {
        f"{a} AND SONS AND {b}" for a in range(7, 19) for b in range(95, 105)
    },
}


@pytest.mark.parametrize("name", TEXTS)
@pytest.mark.parametrize(
    ("max_distance", "comparisons_per_row"), [(2, 1000), (2, 2), (1, 1)]
)
def test_finds_all_pairs_regardless_of_bucket_splitting(
    spark, name, max_distance, comparisons_per_row
):
    rows = [("main", text) for text in TEXTS[name]] + [
        ("other", max(TEXTS[name]) + "a")
    ]
    texts_df = spark.createDataFrame(rows, "scope string, text string")
    expected = [
        ("main", *pair)
        for pair in brute_force.find_similar_pairs(TEXTS[name], max_distance)
    ]
    assert_same_rows(close_pairs(texts_df, max_distance, comparisons_per_row), expected)


def test_compares_long_strings_without_truncation(spark):
    prefix = "AB" * 2500
    rows = [("s", prefix + suffix) for suffix in ("", "XY", "QRSTU")]
    texts_df = spark.createDataFrame(rows, "scope string, text string")
    assert_same_rows(close_pairs(texts_df, 2), [("s", prefix, prefix + "XY", 2)])


def test_large_scope_avoids_all_pairs_comparison(spark):
    """A naive self-join of these 40,000 names would need 800 million comparisons."""
    texts_df = spark.range(20_000).selectExpr(
        "'one' AS scope",
        "explode(array('', 'X')) AS slip",
        "concat('COOPERATIVA DE ', left(md5(string(id)), 18), slip, ' LTDA') AS text",
    )
    assert_same_rows(
        close_pairs(texts_df, 2).groupBy("distance").count(), [(1, 20_000)]
    )


def test_partner_name_variants(spark, data_dir):
    names_by_document = defaultdict(set)
    for row in read_table(data_dir, "silver_socios"):
        document, name = row["documento_socio"], row["nome_socio"]
        if document and name and "999999" not in document:
            names_by_document[document].add(name)
    expected = [
        (document, *pair)
        for document, names in names_by_document.items()
        for pair in brute_force.find_similar_pairs(names, 2)
    ]
    assert_same_rows(audits.partner_name_variants(spark, data_dir), expected)
