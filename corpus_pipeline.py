"""Five-stage pipeline that converts raw documents into packed training data.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the document columns.

In every stage, texts are never truncated, a null id is treated as a regular id, and empty input
produces empty output. Columns that a stage does not reference pass through unchanged, regardless
of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import (
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    queries,
    simhash,
)
from firmlake.llm.tables import store
from firmlake.session import build_session
from firmlake.storage import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If no
    document has a label, all are kept.
    """
    return quality_classifier.accepted(docs, queries.quality_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and drop documents that become empty.

    Lines match within an edit distance of two or 5% of their length. Null and blank texts are
    unchanged, and duplicate rows are preserved. ``n_chars`` is recomputed if present.
    """
    deduped_df = line_dedup.without_repeated_lines(
        docs, edit_percent=queries.LINE_EDIT_PERCENT
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near-duplicates.

    Identical rows belong to one cluster, as do all texts that contain no words.
    """
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights.

    Null is treated as a separate source. Texts that contain no words are excluded.
    """
    return mixing.mix(docs, queries.MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks that fill 1024-token sequences without gaps.

    Copies of a document are placed far apart. Null text produces only the end token.
    """
    return packing.pack(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into padded training sequences."
    )
    parser.add_argument(
        "inputs", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    with scratch.cleaned_up():
        packing.assemble_sequences(run(build_session(), args.inputs)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
