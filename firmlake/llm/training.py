"""Shared helpers for model-based filters: folds, bounded sampling and threshold calibration."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.tables import document_key, store
from firmlake.operators.joins import lookup_join


def fold(n_folds: int) -> Column:
    """Assign a fold: the CRC-32 of the id as a string, modulo ``n_folds``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def select_document_sizes(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select (document, n_bytes) and ``extra_cols``, so that sampling does not shuffle the text."""
    n_bytes = F.zeroifnull(F.octet_length("text"))
    return documents.select(
        document_key().alias("document"), n_bytes.alias("n_bytes"), *extra_cols
    )


def sample_texts(
    documents: DataFrame,
    labelled: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of whole texts and their labels, capped at ``max_rows`` and ``max_bytes``.

    ``labelled`` has columns (document, n_bytes, label). Sampling is hash-based, so it does not
    depend on partitioning. Texts larger than ``max_bytes / 16`` are excluded. ``balanced`` samples
    each label equally until its rows are exhausted.
    """
    labelled = store(labelled.filter(F.col("n_bytes") * 16.0 <= max_bytes).distinct())
    sample_key = F.shiftrightunsigned(F.xxhash64("document"), 1).cast("double")
    if balanced:
        labelled = lookup_join(labelled, labelled.groupBy("label").count(), ["label"])
        sample_key *= F.col("count")
    order_by = [sample_key, "document", "label"]
    selected = (
        labelled.orderBy(*order_by)
        .limit(max_rows)
        .withColumn(
            "spent",
            F.sum("n_bytes").over(Window.partitionBy(F.lit(0)).orderBy(*order_by)),
        )
        .filter(F.col("spent") <= max_bytes)
        .select("document", "label")
    )
    sample = (
        documents.select(document_key().alias("document"), F.col("text").cast("string"))
        .join(F.broadcast(selected), "document")
        .select(F.xxhash64(F.lit("order"), "document").alias("turn"), "text", "label")
        .distinct()
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
    )
    return sample["text"].combine_chunks().fill_null(""), sample["label"].to_numpy()


def find_min_cost_threshold(
    scores: np.ndarray, cost_if_below: np.ndarray, cost_if_above: np.ndarray
) -> float:
    """Return the threshold between 0 and 1 that minimizes the total misclassification cost.

    The threshold is the midpoint of two adjacent scores. Ties are broken by the widest gap.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cost_deltas = np.bincount(
        inverse,
        np.subtract(cost_if_below, cost_if_above, dtype=float),
        len(unique_scores),
    )
    bin_edges = np.concatenate([[0.0], unique_scores, [1.0]])
    best = np.lexsort(
        [-np.diff(bin_edges), np.concatenate([[0.0], np.cumsum(cost_deltas)])]
    )[0]
    return float(bin_edges[best : best + 2].mean())
