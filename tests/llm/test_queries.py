"""End-to-end tests of the queries and corpus pipeline against on-disk tables."""

import inspect
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from firmlake.llm import queries
from firmlake.llm.tables import store
from tests.llm.corpus import (
    LABELS_SCHEMA,
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
    write_table,
)
from tests.support.tables import assert_same_rows, read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": LABELS_SCHEMA,
    "embeddings": "vec_id long, embedding array<float>",
}
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def write_input_tables(data_dir, **tables):
    data_dir.mkdir()
    for name, schema in SCHEMAS.items():
        write_table(data_dir, name, tables.get(name, []), schema)
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_input_tables(tmp_path / "in")).collect() == []


@pytest.mark.parametrize(
    ("query", "prediction", "name", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.predicted_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_held_out_accuracy_on_sample_tables(
    spark, sample_dir, query, prediction, name, truth
):
    labels = {row["doc_id"]: row[truth] for row in read_table(sample_dir, name)}
    held_out = query(spark, sample_dir).filter("held_out").collect()
    is_correct = [
        row[prediction] == labels[row.doc_id]
        for row in held_out
        if row.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98


@pytest.mark.parametrize(
    ("query", "n_folds", "fold"),
    [(queries.quality_scores, 3, 1), (queries.predicted_languages, 4, 2)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, query, n_folds, fold
):
    held_out = [zlib.crc32(str(n).encode()) % n_folds == fold for n in range(60)]

    def run_query(name, labels):
        documents = [
            (n, TextGenerator(n).prose(20, ["en", "de"][n % 2]), str(label), name, 0)
            for n, label in enumerate(labels)
        ]
        data_dir = write_input_tables(
            tmp_path / name, documents=documents, labels=enumerate(labels)
        )
        return sorted(query(spark, data_dir).collect())

    baseline = run_query("honest", [n % 2 for n in range(60)])
    assert [row.held_out for row in baseline] == held_out
    assert_same_rows(
        run_query("flipped", [(n + held_out[n]) % 2 for n in range(60)]), baseline
    )


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    generator = TextGenerator(1)
    footer = "Thing reing the anly when ther inthe."
    texts = [
        generator.junk(80) if n % 4 == 0 else f"{generator.prose(80)}\n{footer}"
        for n in range(200)
    ]
    long_line = generator.prose(3000).replace("\n", " ")
    texts += [
        texts[5],
        long_line,
        f"{long_line} Anding.",
        f"{generator.prose(80)}\n{footer}..",
    ]
    texts.append(f"{long_line} Anding.".replace(". ", ".\n", 100))
    rows = [
        (doc_id, text, None, ["a", "b", None][n % 3], 0)
        for n, (doc_id, text) in enumerate(with_edge_case_rows(texts))
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)]
    data_dir = write_input_tables(tmp_path / "in", documents=rows, labels=labels)

    documents_df = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    outputs = []
    input_dtypes = documents_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = store(stage(spark, documents_df, data_dir))
        outputs.append(documents_df.collect())
    filtered, line_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in outputs[:4]
    )

    assert [n for n in range(205) if not filtered[n]] == list(range(0, 200, 4))
    assert [n for n in range(4, 205) if filtered[n] != line_deduped[n]] == [200, 202]
    assert sum(footer in (row.text or "") for row in outputs[1]) == 1
    assert all(row.n_chars == len(row.text) for row in outputs[1] if row.text)
    assert [n for n in range(3, 205) if line_deduped[n] != near_deduped[n]] == [3, 204]
    assert mixed <= near_deduped + near_deduped and mixed.total() > near_deduped.total()
    assert (
        Counter(segment.doc_id for segment in outputs[4] if segment.start == 0) == mixed
    )
