from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from firmlake.llm import (
    anchors,
    banded_distance,
    line_dedup,
    long_lines,
    queries,
    segments,
)
from firmlake.llm.banded_distance import pairs_within_edits, within_edits
from firmlake.llm.line_dedup import dedup_lines, without_repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    edit_distance,
    groups,
    with_conflicting_columns,
    split_words,
    write_table,
)
from tests.support.tables import assert_same_rows

LINE = "a line that is long enough to be compared"


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_distance_matches_full_edit_distance(left, right, limit):
    assert within_edits(left, right, limit) == (edit_distance(left, right) <= limit)


@pytest.mark.parametrize("n_letters", [3, 900])
def test_vectorized_edit_check_matches_scalar(n_letters):
    # Synthetic text pairs with edit counts close to their limits.
    generator = TextGenerator(n_letters)
    texts = []
    limits = []
    letters = [chr(0x4E00 + offset) for offset in range(n_letters)]
    for length in [5, 40, 300, 700] * 150:
        text = "".join(generator.choices(letters, k=length))
        n_edits = generator.randint(0, length // 3)
        texts += sorted([text, generator.mistyped(text, n_edits)], key=len)
        limits.append(int(n_edits * generator.uniform(0.75, 1.05)))
    expected = list(map(within_edits, texts[::2], texts[1::2], limits))
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    assert pairs_within_edits(texts, pairs, np.array(limits)).tolist() == expected
    assert 100 < sum(expected) < 500


def test_pairs_are_not_recompared_for_each_shared_segment(monkeypatch):
    # Synthetic variants of one line, edited so that only some are near-duplicates.
    generator = TextGenerator(5)
    original = " ".join(generator.words(60))
    lines = [generator.mistyped(original, generator.randint(4, 24)) for _ in range(200)]
    original_compare = long_lines._Tile._compare
    comparison_counts = Counter()

    def spy_compare(tile, left, right):
        comparison_counts.update(zip(left.tolist(), right.tolist()))
        assert all(
            comparison_counts[pair] <= 2 for pair in zip(left.tolist(), right.tolist())
        )
        original_compare(tile, left, right)

    monkeypatch.setattr(long_lines._Tile, "_compare", spy_compare)
    side_flags = dict.fromkeys(["indexed", "probing"], [True] * len(lines))
    tile = pa.record_batch({"node": lines, "line": lines, **side_flags})
    links = long_lines._join_tiles(tile, np.array([0, len(lines)]), 5).to_pydict()
    linked_pairs = set(zip(links["src"], links["dst"]))
    expected = groups(
        lines, lambda *pair: within_edits(*pair, min(map(len, pair)) // 20)
    )
    assert groups(lines, lambda *pair: pair in linked_pairs) == expected
    assert 20 < len(linked_pairs) < 180


def test_rarely_aligns_already_compared_or_connected_pairs(monkeypatch):
    # Synthetic variants of one line, edited so that most are near-duplicates.
    generator, alignments = TextGenerator(10), []
    original = " ".join(generator.words(60))
    lines = [generator.mistyped(original, 22 if n % 15 == 0 else 4) for n in range(150)]

    def spy_pairs_within_edits(texts, pairs, limits):
        is_match = pairs_within_edits(texts, pairs, limits)
        alignments.extend(zip(map(frozenset, pairs.T.tolist()), is_match.tolist()))
        return is_match

    monkeypatch.setattr(long_lines, "pairs_within_edits", spy_pairs_within_edits)
    side_flags = dict.fromkeys(["indexed", "probing"], [True] * len(lines))
    tile = pa.record_batch({"node": lines, "line": lines, **side_flags})
    links = long_lines._join_tiles(tile, np.array([0, len(lines)]), 5).to_pydict()
    linked_pairs = set(zip(links["src"], links["dst"]))
    expected = groups(
        lines, lambda *pair: within_edits(*pair, min(map(len, pair)) // 20)
    )
    assert groups(lines, lambda *pair: pair in linked_pairs) == expected
    assert (
        130
        < len(linked_pairs)
        <= sum(is_match for _, is_match in alignments)
        < 2 * len(lines)
    )
    assert len(alignments) - len(set(alignments)) < len(lines)


@pytest.mark.parametrize("letters", ["ab ", "abcdefghijklmnop ", "aé一😀 "])
@pytest.mark.parametrize("most", [6, 7, 14, 15, 30, 31, 55, 56, 130])
def test_edit_limit_boundary_is_exact_across_band_widths(letters, most):
    # Synthetic text pairs that differ by short substring replacements.
    generator, texts = TextGenerator(most), []
    for _ in range(200):
        text = variant = "".join(
            generator.choices(letters, k=generator.randint(most, 6 * most))
        )
        for _ in range(generator.randint(1, most // 2)):
            pos = generator.randint(0, len(variant))
            new_chars = generator.choices(letters, k=generator.randrange(5))
            variant = (
                variant[:pos]
                + "".join(new_chars)
                + variant[pos + generator.randrange(5) :]
            )
        texts += sorted([text, variant], key=len)
    ascii_texts = [text.translate(str.maketrans("é一😀", "EOS")) for text in texts]
    cursor = duckdb.execute(
        "SELECT levenshtein(unnest(?), unnest(?))",
        [ascii_texts[::2], ascii_texts[1::2]],
    )
    distances = np.array(cursor.fetchall()).ravel()
    limits = (distances - np.arange(len(distances)) % 2).clip(0, most)
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    expected = (distances <= limits).tolist()
    assert pairs_within_edits(texts, pairs, limits).tolist() == expected
    assert list(map(within_edits, texts[::2], texts[1::2], limits.tolist())) == expected


def test_alignment_exits_early_for_long_lines_with_few_edits(monkeypatch):
    # Synthetic variants of a long line with edit counts far below the limit.
    generator = TextGenerator(11)
    original_advance = banded_distance._advance
    calls = []
    line = " ".join(generator.words(2000))
    texts = sorted((generator.mistyped(line, 10) for _ in range(41)), key=len)
    monkeypatch.setattr(
        banded_distance, "_advance", lambda *args: calls.append(original_advance(*args))
    )
    assert pairs_within_edits(texts, np.arange(40) + [[0], [1]], np.full(40, 200)).all()
    assert len(calls) == 1


def brute_force(texts, max_edits, min_length):
    def is_near_duplicate(left, right):
        if (
            min(len(left), len(right)) < min_length
            or abs(len(left) - len(right)) > max_edits
        ):
            return False
        n_unmatched = (Counter(left) - Counter(right)).total()
        return n_unmatched <= max_edits and edit_distance(left, right) <= max_edits

    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    first_occurrences = {}
    for doc_id, lines in enumerate(lines_by_doc):
        for line_no, line in enumerate(lines):
            if split_words(line):
                first_occurrences.setdefault(line, (doc_id, line_no))
    clusters = groups(first_occurrences, is_near_duplicate)
    for doc_id, lines in enumerate(lines_by_doc):
        retained, removed = [], []
        for line_no, line in enumerate(lines):
            first = min(
                map(first_occurrences.get, clusters.get(line, [])),
                default=(doc_id, line_no),
            )
            if first == (doc_id, line_no):
                retained.append(line)
            else:
                removed.append((line_no, *first))
        yield doc_id, "\n".join(retained) if lines else None, len(lines), len(
            removed
        ), removed


@pytest.mark.parametrize(
    ("max_edits", "min_length", "tile_lines"), [(2, 20, 1024), (3, 8, 6)]
)
def test_dedup_lines_matches_brute_force(table, max_edits, min_length, tile_lines):
    generator = TextGenerator(max_edits)
    originals = [" ".join(generator.words(generator.randint(1, 9))) for _ in range(60)]
    lines = [
        generator.mistyped(line * 2, generator.randrange(4)) for line in originals * 4
    ]
    lines += [
        f"Posted by user {generator.randrange(10_000)} in the forum" for _ in range(50)
    ]
    lines += ["", " ", "short"] * 10
    texts = [
        "\n".join(generator.choices(lines, k=generator.randint(1, 12)))
        for _ in range(80)
    ]
    texts += EDGE_CASE_TEXTS * 2
    documents = with_conflicting_columns(table(enumerate(texts)))
    actual = dedup_lines(documents, max_edits, min_length, tile_lines)
    assert_same_rows(actual, brute_force(texts, max_edits, min_length))


def test_query_and_pipeline_remove_long_line_with_one_replaced_word(
    spark, table, tmp_path
):
    words = TextGenerator(1).words(60)
    long_line = " ".join(TextGenerator(2).words(5000))
    texts = [" ".join(words), " ".join([*words[:30], "replacement", *words[31:]])]
    texts += [
        long_line,
        TextGenerator(3).mistyped(long_line, 900),
        LINE,
        LINE.replace("long", "wide"),
    ]
    documents = spark.read.parquet(
        write_table(tmp_path, "documents", enumerate(texts), DOCUMENTS_SCHEMA)
    )
    actual = queries.deduplicated_lines(spark, str(tmp_path)).filter("n_removed > 0")
    assert_same_rows(
        actual.select("doc_id", "removed"), [(1, [(0, 0, 0)]), (3, [(0, 2, 0)])]
    )
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark, documents, str(tmp_path)
    )
    assert_same_rows(deduplicated_df, [(n, texts[n]) for n in (0, 2, 4, 5)])


@pytest.mark.parametrize("tile_bytes", [long_lines.TILE_BYTES, 3000])
def test_finds_all_clusters_when_edit_limit_scales_with_length(
    table, monkeypatch, tile_bytes
):
    # Synthetic lines and variants with edit counts close to their limits.
    generator, lines = TextGenerator(4), []
    for length in [*range(56, 66), 79, 80, 81, 99, 100, 140, 200, 333]:
        line, limit = " ".join(generator.words(length, "fr"))[:length], max(
            2, length // 20
        )
        lines += [line, "#" * limit + line, line + "%" * (limit + 1), line[limit:]]
        lines += [generator.mistyped(line, limit + delta) for delta in (-1, 0, 0, 1)]
    template = "This page of the archive has been served to reader {} by our mirror"
    lines += [template.format(generator.randrange(10**7)) for _ in range(150)]
    lines += [
        f"{generator.randrange(999)} {LINE * 2} {generator.randrange(10**5)}"
        for _ in range(150)
    ]
    lines = list(dict.fromkeys(lines))
    matching_pairs = set(
        duckdb.execute(
            "WITH t AS (SELECT unnest(?) AS line, unnest(?) AS bytes) SELECT a.line, b.line "
            "FROM t a, t b WHERE levenshtein(a.bytes, b.bytes) "
            "<= greatest(2, least(length(a.line), length(b.line)) // 20)",
            [lines, [line.translate(str.maketrans("éèç😀", "EFCS")) for line in lines]],
        ).fetchall()
    )
    clusters = groups(lines, lambda *pair: pair in matching_pairs)
    first_ids = [min(map(lines.index, clusters[line])) for line in lines]
    monkeypatch.setattr(long_lines, "TILE_BYTES", tile_bytes)
    actual = dedup_lines(table(enumerate(lines)), edit_percent=5).select(
        "doc_id", "removed"
    )
    assert_same_rows(
        actual,
        [
            (n, [(0, first_id, 0)] * (first_id != n))
            for n, first_id in enumerate(first_ids)
        ],
    )


@pytest.mark.parametrize("edit_percent", [5, 14])
def test_isolated_pairs_match_up_to_edit_limit_without_tiling(
    table, monkeypatch, edit_percent
):
    # Synthetic lines, each with a variant whose evenly spaced edits are at the limit or one over.
    generator = TextGenerator(6)
    lines = []
    expected = []
    for length in [*range(60, 420), *range(420, 1500, 7)]:
        line = " ".join(generator.words(length, generator.choice(["de", "el"])))[
            :length
        ]
        limit = length * edit_percent // 100
        over_limit = length % 7 == 3
        is_insert = length % 3 == 0
        variant, phase = list(line), generator.random()
        for edit in range(limit + over_limit):
            pos = int((edit + phase) * length / (limit + 1))
            variant[pos] = "#" + variant[pos] * is_insert
        expected += [(len(lines) + 1, [(0, len(lines), 0)])] * (not over_limit)
        lines += [line, "".join(variant)]
    original_map_tiles = long_lines.map_tiles
    tiled_lines = set()

    def spy_map_tiles(entries, *args):
        tiled_lines.update(row.line for row in entries.collect())
        return original_map_tiles(entries, *args)

    monkeypatch.setattr(long_lines, "map_tiles", spy_map_tiles)
    monkeypatch.setattr(anchors, "_PASS_CHARS", 100_000)
    monkeypatch.setattr(anchors, "_PART_CHARS", 30_000)
    actual = dedup_lines(table(enumerate(lines)), edit_percent=edit_percent).filter(
        "n_removed > 0"
    )
    assert_same_rows(actual.select("doc_id", "removed"), expected)
    # High edit limits produce short segments that collide by chance, so tiling may still occur.
    assert edit_percent > 5 or not tiled_lines


def get_candidate_pairs(table, lines, edit_percent):
    rows = [(n, len(line), line) for n, line in enumerate(lines)]
    lines_df = table(rows, "id long, length long, line string")
    return set(
        map(tuple, anchors.find_candidate_pairs(lines_df, edit_percent).collect())
    )


def test_single_shared_rare_segment_or_self_repetition_yields_no_candidates(table):
    # Synthetic lines: unrelated pairs with a shared prefix, a repeated phrase and a near-duplicate.
    generator = TextGenerator(7)

    def generate_letters(count):
        return "".join(generator.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    lines = [
        prefix + generate_letters(380)
        for prefix in [generate_letters(20) for _ in range(40)] * 2
    ]
    lines += [generate_letters(7) * 2000, f"{lines[0][:200]}#{lines[0][200:]}"]
    assert get_candidate_pairs(table, lines, 5) - {(81, 0)} == {(0, 81)}


def test_candidate_pairs_are_not_materialized_per_shared_segment(table, written):
    # Synthetic lines, each with a variant that is one character longer.
    generator, lines = TextGenerator(12), []
    for _ in range(20):
        line = "".join(generator.choices("abcdefghijklmnopqrstuvwxyz", k=1000))
        lines += [line, f"{line}#"]
    candidates = get_candidate_pairs(table, lines, 5)
    assert {tuple(sorted(pair)) for pair in candidates} == {
        (n, n + 1) for n in range(0, 40, 2)
    }
    assert max(len(write.rows) for write in written) == len(candidates)


@pytest.mark.parametrize("edit_percent", [1, 5, 10])
def test_variants_shifted_up_to_edit_limit_are_candidates(table, edit_percent):
    # Synthetic lines, each with a variant that has all its allowed edits at the start and end.
    generator, lines = TextGenerator(8), []
    for length in range(100, 2500, 4):
        line = "".join(generator.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
        limit = length * edit_percent // 100
        n_deleted = generator.choice([0, limit // 2, generator.randint(0, limit // 2)])
        padding = "#" * (limit - n_deleted)
        lines += [
            line,
            generator.choice(
                [padding + line[: length - n_deleted], line[n_deleted:] + padding]
            ),
        ]
    expected = {(n, n + 1) for n in range(0, len(lines), 2)}
    assert get_candidate_pairs(table, lines, edit_percent) >= expected


def test_repetitive_lines_are_indexed_once_per_distinct_segment_and_still_match():
    # Synthetic lines of one repeated phrase, edited so that only some are near-duplicates.
    generator = TextGenerator(9)
    lines = [
        generator.mistyped("buy it now " * 40, generator.randint(4, 24))
        for _ in range(50)
    ]
    side_flags = dict.fromkeys(["indexed", "probing"], [True] * len(lines))
    tile = pa.record_batch({"node": lines, "line": lines, **side_flags})
    links = long_lines._join_tiles(tile, np.array([0, len(lines)]), 5).to_pydict()
    linked_pairs = set(zip(links["src"], links["dst"]))
    expected = groups(
        lines, lambda *pair: within_edits(*pair, min(map(len, pair)) // 20)
    )
    assert groups(lines, lambda *pair: pair in linked_pairs) == expected
    assert 5 < len(linked_pairs) < 45
    assert len(long_lines._SegmentIndex(["ab" * 1000], np.array([101]), 19).owners) == 2


def test_unique_lines_are_filtered_out_before_shuffling_text(table, monkeypatch):
    texts = [" ".join(TextGenerator(n).words(30)) for n in range(50)] + [LINE * 2] * 3
    original_prefilter = line_dedup.sieved
    filtered_dfs = []

    def spy_prefilter(*args):
        filtered_dfs.append(original_prefilter(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(line_dedup, "sieved", spy_prefilter)
    actual = dedup_lines(table(enumerate(texts)), edit_percent=5).filter(
        "n_removed > 0"
    )
    assert_same_rows(
        actual.select("doc_id", "removed"), [(51, [(0, 50, 0)]), (52, [(0, 50, 0)])]
    )
    assert [row.line for row in filtered_dfs[0].collect()] == [LINE * 2] * 3


def test_templated_lines_avoid_all_pairs_comparison(table, monkeypatch):
    numbers = TextGenerator(1).sample(range(10**11, 10**12), 3000)
    texts = [
        f"This page has been served to reader {number} by our mirror"
        for number in numbers
    ]
    texts += [
        texts[5].replace("has", "hs"),
        texts[6].replace(str(numbers[6]), f"0{numbers[6]}0"),
    ]
    original_split = segments.split_crowded
    bucket_dfs = []

    def spy_split(*args):
        bucket_dfs.append(original_split(*args))
        return bucket_dfs[0]

    monkeypatch.setattr(segments, "split_crowded", spy_split)
    actual = dedup_lines(table(enumerate(texts))).filter("n_removed > 0")
    assert_same_rows(
        actual.select("doc_id", "removed"), [(3000, [(0, 5, 0)]), (3001, [(0, 6, 0)])]
    )
    assert (
        max(row["count"] for row in bucket_dfs[0].groupBy("bucket").count().collect())
        < 100
    )


def test_long_lines_and_long_documents_are_compared_without_truncation(table):
    line = " ".join(TextGenerator(1).words(20_000))
    texts = [line, f"1{line}2", f"{line[:-5]}12345"]
    texts.append("\n".join(str(number % 70_000) for number in range(100_000)))
    actual = dedup_lines(table(enumerate(texts)))
    expected = [texts[0], "", texts[2], "\n".join(map(str, range(70_000)))]
    assert_same_rows(actual.select("doc_id", "text"), enumerate(expected))


def test_drops_emptied_documents_and_preserves_columns_of_edge_case_rows(table):
    duplicate = (3, f"own\n{LINE}!\n\nown")
    rows = [
        (1, f"{LINE}\n \n{LINE}"),
        (None, LINE),
        (2, None),
        duplicate,
        duplicate,
        (3, "other"),
        (4, ""),
    ]
    deduplicated_df = without_repeated_lines(with_conflicting_columns(table(rows)))
    expected = [
        (None, LINE),
        (2, None),
        (3, "own\n"),
        (3, "own\n"),
        (3, "other"),
        (4, ""),
    ]
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )


def test_rejects_min_length_that_allows_empty_segments(table):
    with pytest.raises(ValueError, match="min_length"):
        dedup_lines(table([]), max_edits=3, min_length=3)
