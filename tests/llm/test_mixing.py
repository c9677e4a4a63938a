import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firmlake.llm.mixing import MixConfig, mix, plan_mix
from firmlake.llm.queries import MIX
from firmlake.llm.running_totals import with_running_totals
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import assert_same_rows, get_executed_plan

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [name for name in sources if name not in capped]
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def test_sampled_sizes_approximate_redistributed_targets(table):
    generator = TextGenerator(1)
    sources = ["hot"] * 12 + [
        "Z",
        "a",
        "a",
        "b",
        "b",
        "b",
        "",
        "￮",
        "😀",
        "😀",
        None,
        None,
    ]
    texts = with_edge_case_rows(
        [generator.prose(generator.randint(1, 60)) for _ in range(600)]
    )
    rows = [(*row, generator.choice(sources)) for row in texts] + [(900, None, "mute")]
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_expected_targets(sizes)

    plan_df = plan_mix(with_conflicting_columns(table(rows, SCHEMA)), MIX)
    expected = [
        (n, len(split_words(text)), sizes[s], float(targets[s])) for n, text, s in rows
    ]
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target"), expected
    )
    spans = []
    for row in plan_df.collect():
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        sampled_sizes[row.source] += row.taken
        spans += [(position, row.size) for position in row.positions]
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max_doc_sizes[name]
        for name in sizes
    )
    assert (
        0 <= 1.5 * sizes.total() - sampled_sizes.total() < max(max_doc_sizes.values())
    )
    positions, lengths = zip(*sorted(spans))
    assert list(positions) == list(accumulate(lengths[:-1], initial=0))

    assert not any(
        node in get_executed_plan(plan_df) for node in ("Python", "Arrow", "NestedLoop")
    )
    assert_same_rows(plan_mix(table(rows[::-1], SCHEMA, n_files=5), MIX), plan_df)


def test_sources_are_interleaved_in_target_proportions(table):
    rows = [
        (n, "five words in each text", ["a", "b", None, "unwanted"][n % 4])
        for n in range(400)
    ]
    config = MixConfig({"a": 3, "b": 1, None: 1}, budget_share=0.75, max_epochs=2)
    mixed_rows = mix(with_conflicting_columns(table(rows, SCHEMA)), config).collect()
    assert len(mixed_rows) == 300
    assert set(map(tuple, mixed_rows)) <= {(*row, *CONFLICTING_COLUMNS) for row in rows}
    for start in range(0, 300, 50):
        source_counts = Counter(row.source for row in mixed_rows[start : start + 50])
        assert source_counts == {"a": 30, "b": 10, None: 10}
    doc_ids = defaultdict(list)
    for row in mixed_rows:
        doc_ids[row.source].append(row.doc_id)
    assert len(set(doc_ids["a"][:100])) == 100 and doc_ids["b"] != sorted(doc_ids["b"])


def test_mix_includes_duplicate_rows_and_null_ids(table, settings):
    rows = [(1, "same", "a"), (1, "same", "a"), (1, "same", "b"), (None, "no id", None)]
    mixed_df = mix(table(rows, SCHEMA), MixConfig([1], 2, 2))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(mixed_df, rows * 2)
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*key#", get_executed_plan(mixed_df)
            )
        )
        == 2
    )


@pytest.mark.parametrize("within", [[], ["k"]])
def test_running_totals_carry_across_range_partitions(table, within):
    keys = ["hot", "hot", "hot", None, "z"]
    df = table(
        [(keys[n % 5], n, n % 7) for n in range(500)], "k string, n long, v long"
    )
    window = Window.partitionBy(*within or [F.lit(0)]).orderBy("n")
    expected = df.withColumn("before", F.sum("v").over(window) - F.col("v"))
    assert_same_rows(
        with_running_totals(df, ["n"], within, before=F.col("v")), expected
    )
