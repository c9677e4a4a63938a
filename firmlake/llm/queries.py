"""Queries that run each corpus operator with its production parameters.

``data_dir`` contains the ``documents``, ``labels`` and ``embeddings`` tables as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm import (
    embedding_dedup,
    language_id,
    language_model,
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
)
from firmlake.llm.pii import detection
from firmlake.llm.training import fold

MIX = mixing.MixConfig(weights=(3, 1, 2), budget_share=1.5, max_epochs=2)
LINE_EDIT_PERCENT = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines (within two edits or 5% of their length) from the documents."""
    documents = read_table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(documents, edit_percent=LINE_EDIT_PERCENT)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    checksum = packing.ids_crc32(F.col("ids")).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX)


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality_classifier.train(documents, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality_classifier.classify(
        documents, quality_model(spark, documents, data_dir)
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = fold(4).eqNullSafe(2)
    predicted = language_id.identify_languages(
        documents, language_id.train(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    documents = read_table(spark, data_dir, "documents")
    detections = detection.detect(documents, detection.default_detector(spark))
    certain_spans = F.filter("spans", lambda span: span.certain)
    counts = [
        F.expr(
            f"bigint(size(filter(spans, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    ]
    return detections.select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_rules(documents, labels)
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly", "threshold"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95) and connected component."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def _is_quality_holdout() -> Column:
    return fold(3).eqNullSafe(1)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
