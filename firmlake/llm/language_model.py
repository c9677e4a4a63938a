"""Stupid Backoff scoring (Brants et al., 2007) using corpus-wide n-gram counts.

For each order, documents are exploded into hashed n-grams, which are grouped by hash to build a
count table. The counts are joined back to the n-grams and aggregated into per-document scores. The
model grows with the corpus and is never collected or broadcast. Each count table partition is
joined in the task that builds it, so the aggregation and the join share one shuffle.

One Spark row per n-gram would shuffle many times the corpus size. Instead, documents are stored in
blocks of a few megabytes, and each exploded row packs all of a block's distinct n-grams for one
hash partition. Even the most frequent word then appears only once per block in any shuffle.

Texts are tokenized and hashed once. Blocks are dictionary-encoded: each stores the sorted hashes of
its distinct words, and represents every word by its rank in that vocabulary.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.blocks import (
    to_binary_array,
    lengths_to_offsets,
    find_group_offsets,
    to_list_array,
    offsets_to_parent_indices,
    raw_bytes,
    sort_with_indices,
    segmented_sum,
    slice_texts_by_size,
)
from firmlake.llm.tables import select_id_and_text, get_shuffle_partitions, sparing_disk
from firmlake.llm.words import Words, combine_hashes
from firmlake.operators.joins import union_by_name
from firmlake.session import overriding
from firmlake.storage.scratch import Snapshot, materialize

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 4 << 20
# The count join is salted into lanes of about this many blocks to split a hot n-gram's partition.
BLOCKS_PER_LANE = 1 << 20
# Shuffles are several times the corpus size, so the task count is derived from the word count.
WORDS_PER_TASK = 1 << 23
_WORDS_PER_BUCKET = 1 << 19
# Hashing is several times faster in batches that fit in the CPU cache.
_BATCH_BYTES = 1 << 17
_BATCH_WORDS = 1 << 14
# Parquet's defaults assume small rows, but a few blocks use as much memory as thousands of those.
_LARGE_ROW_CONF = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}
_COUNTS_SCHEMA = "bucket long, gram long, count long"
_BLOCK_TOTALS_SCHEMA = "block long, bucket long, totals binary"


def score_documents(
    documents: DataFrame,
    order: int = ORDER,
    backoff: float = BACKOFF,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_lane: int = BLOCKS_PER_LANE,
    words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """Return leave-one-out scores per row as (doc_id, n_words, log10_score, perplexity, n_matched).

    Only ASCII letters are lowercased. A word's score is the count of the longest known n-gram
    ending at it, divided by the count of that n-gram's context, times ``backoff`` for each context
    word dropped. A unigram's context count is the total word count, and an out-of-vocabulary word
    has a unigram score of ``backoff / (total + 1)``. A document's own n-grams are subtracted from
    every count so that it cannot inflate its own score. ``n_matched[k]`` counts the words whose
    longest known n-gram has order k.

    Null, empty or blank text has no words, score 0 and null perplexity; long texts are not
    truncated. Ids are only passed through, so null ids are allowed and duplicate rows contribute to
    each other's counts. Other columns are ignored, and empty input produces empty output. The last
    three parameters do not affect results.
    """
    spark = documents.sparkSession
    with sparing_disk(spark), overriding(spark, _LARGE_ROW_CONF):
        with Snapshot(_build_blocks(documents, block_bytes)) as blocks:
            n_blocks, n_words = blocks.selectExpr(
                "count(*)", "coalesce(sum(n_words), 0)"
            ).first()
            n_buckets = max(
                4 * get_shuffle_partitions(spark), n_words // _WORDS_PER_BUCKET
            )
            n_lanes = max(1, math.ceil(n_blocks / blocks_per_lane))
            n_tasks = max(get_shuffle_partitions(spark), n_words // words_per_task)
            with overriding(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
                count_dfs = [
                    _lookup_corpus_counts(blocks, n, n_buckets, n_lanes)
                    for n in range(order, 0, -1)
                ]
                scores = materialize(
                    _aggregate_scores(
                        blocks, union_by_name(count_dfs), order, backoff, n_words
                    )
                )
    perplexity = F.pow(F.lit(10.0), F.try_divide(-F.col("log10_score"), "n_words"))
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity.alias("perplexity"), "n_matched"
    )


def _build_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Encode documents as blocks of (doc_ids, sizes, vocabulary, ranks, n_words, block).

    ``sizes`` holds the word count of each document.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in slice_texts_by_size(batch["text"], block_bytes):
                ids, texts = batch[block_slice].columns
                sizes, hashes = map(np.concatenate, zip(*_hash_words(texts)))
                hashes, sort_indices = sort_with_indices(hashes)
                offsets = find_group_offsets(hashes)
                ranks = np.empty(len(hashes), np.int32)
                ranks[sort_indices] = offsets_to_parent_indices(offsets)
                yield pa.record_batch(
                    {
                        "doc_ids": to_list_array(ids, np.array([0, len(ids)])),
                        "sizes": [sizes.tobytes()],
                        "vocabulary": [_encode_byte_planes(hashes[offsets[:-1]])],
                        "ranks": [_encode_byte_planes(ranks)],
                        "n_words": [len(ranks)],
                    }
                )

    schema = "doc_ids array<long>, sizes binary, vocabulary binary, ranks binary, n_words long"
    blocks = select_id_and_text(documents).mapInArrow(encode_blocks, schema)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _hash_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-text word counts and word hashes for each small batch of texts."""
    for batch_slice in slice_texts_by_size(texts, _BATCH_BYTES):
        words = Words(pc.ascii_lower(texts[batch_slice]))
        yield words.counts, words.hashes()


class _Block:
    """A deserialized block of documents. ``bounds`` holds each document's word offsets."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.sizes = _unpack_array(row["sizes"], np.int64)
        self.vocabulary = _decode_byte_planes(row["vocabulary"], np.uint64)
        self.ranks = _decode_byte_planes(row["ranks"], np.int32)
        self.bounds = lengths_to_offsets(self.sizes)

    def ends(self, n: int) -> np.ndarray:
        """Return a mask of the words that end a complete ``n``-gram within their document."""
        end_mask = np.ones(len(self.ranks), bool)
        for position in range(n - 1):
            end_mask[self.bounds[:-1][self.sizes > position] + position] = False
        return end_mask

    def ngrams(self, n: int) -> np.ndarray:
        """Return n-gram hashes in text order, excluding n-grams that span documents."""
        grams = np.empty(max(len(self.ranks) - n + 1, 0), np.uint64)
        for start in range(0, len(grams), _BATCH_WORDS):
            word_hashes = self.vocabulary.take(
                self.ranks[start : start + _BATCH_WORDS + n - 1]
            )
            ngram_hashes = word_hashes[n - 1 :]
            for lag in range(1, n):
                ngram_hashes = combine_hashes(
                    ngram_hashes, word_hashes[n - 1 - lag : -lag]
                )
            grams[start : start + _BATCH_WORDS] = ngram_hashes
        return grams[self.ends(n)[n - 1 :]]

    def counted(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and their counts."""
        if n == 1:
            return self.vocabulary, np.bincount(self.ranks)
        grams = self.ngrams(n)
        grams.sort()
        offsets = find_group_offsets(grams)
        return grams.take(offsets[:-1]), np.diff(offsets)


def _lookup_corpus_counts(
    blocks: DataFrame, n: int, n_buckets: int, n_lanes: int
) -> DataFrame:
    """Return materialized corpus counts for each block's n-grams as (block, bucket, totals, n)."""
    ngrams = _explode_ngram_buckets(blocks, n, n_buckets)
    counts_df = (
        _join_counts_in_memory(ngrams)
        if n_lanes == 1
        else _join_counts_by_lane(ngrams, n_lanes)
    )
    return counts_df.withColumn("n", F.lit(n))


def _explode_ngram_buckets(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Range-partition each block's sorted n-gram hashes into (block, bucket, grams, counts) rows."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"]):
                grams, counts = _Block(batch.slice(row, 1)).counted(n)
                buckets = ((grams >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
                offsets = find_group_offsets(buckets)
                starts = offsets[:-1]
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(starts)),
                        "bucket": buckets[starts],
                        "grams": to_binary_array(grams, offsets),
                        "counts": to_binary_array(counts.astype(np.int32), offsets),
                    }
                )

    schema = "block long, bucket long, grams binary, counts binary"
    return blocks.select("block", "sizes", "vocabulary", "ranks").mapInArrow(
        explode_blocks, schema
    )


def _join_counts_in_memory(ngrams: DataFrame) -> DataFrame:
    """Count and join each bucket in memory and materialize the result (the single-lane case)."""

    def count_and_join(asking: pa.Table) -> pa.Table:
        return _left_join_counts(
            asking, pa.Table.from_batches(_build_count_table(asking.to_batches()))
        )

    return materialize(
        ngrams.groupBy("bucket").applyInArrow(count_and_join, _BLOCK_TOTALS_SCHEMA)
    )


def _join_counts_by_lane(ngrams: DataFrame, n_lanes: int) -> DataFrame:
    """Count buckets too large for memory as a stream, then join the counts salted by lane."""
    lanes = F.sequence(F.lit(0), F.lit(n_lanes - 1))
    counts_df = (
        ngrams.drop("block")
        .groupBy("bucket")
        .applyInArrow(_build_count_table, _COUNTS_SCHEMA)
    )
    salted_df = ngrams.drop("counts").withColumn(
        "lane", F.pmod(F.hash("block"), F.lit(n_lanes))
    )
    with Snapshot(counts_df) as counts:
        return materialize(
            salted_df.groupBy("bucket", "lane")
            .cogroup(
                counts.withColumn("lane", F.explode(lanes)).groupBy("bucket", "lane")
            )
            .applyInArrow(_left_join_counts, _BLOCK_TOTALS_SCHEMA)
        )


def _build_count_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate one bucket's n-grams into (bucket, gram, count) rows.

    Singleton n-grams are dropped because they occur in no other document.
    """
    grams, counts = np.empty((2, 0), np.int64)
    for batch in batches:
        grams, order = sort_with_indices(
            np.append(grams, _unpack_array(batch["grams"], np.int64))
        )
        cum_counts = lengths_to_offsets(
            np.append(counts, _unpack_array(batch["counts"], np.int32)).take(order)
        )
        offsets = find_group_offsets(grams)
        grams = grams.take(offsets[:-1])
        counts = np.diff(cum_counts.take(offsets))
    repeated = np.flatnonzero(counts > 1)
    bucket = pa.repeat(batch["bucket"][0], len(repeated))
    yield pa.record_batch(
        {"bucket": bucket, "gram": grams[repeated], "count": counts[repeated]}
    )


def _left_join_counts(asking: pa.Table, table: pa.Table) -> pa.Table:
    """Left join a bucket's packed n-grams to its count table, returning (block, bucket, totals)."""
    grams, byte_offsets = raw_bytes(asking["grams"].combine_chunks())
    row_indices = pc.index_in(grams.view(np.int64), table["gram"].combine_chunks())
    totals = table["count"].take(row_indices).fill_null(0).to_numpy()
    packed = to_binary_array(totals, byte_offsets // 8)
    return asking.select(["block", "bucket"]).append_column("totals", packed)


def _aggregate_scores(
    blocks: DataFrame,
    counts_df: DataFrame,
    order: int,
    backoff: float,
    n_corpus_words: int,
) -> DataFrame:
    """Score every document. Sorting a block's counts by bucket aligns them with its sorted n-grams."""

    def score_block(block_table: pa.Table, block_counts: pa.Table) -> pa.Table:
        block = _Block(block_table.to_batches()[0])
        block_counts = block_counts.sort_by("bucket")
        doc_indices = np.arange(len(block.sizes), dtype=np.int32).repeat(block.sizes)
        context_counts = (n_corpus_words - block.sizes).repeat(block.sizes)
        ratios = 1 / (context_counts + 1)
        matched_order, max_order = np.zeros(
            (2, len(doc_indices)), np.min_scalar_type(order)
        )
        for n in range(1, order + 1):
            packed = block_counts.filter(pc.equal(block_counts["n"], n))[
                "totals"
            ].combine_chunks()
            end_mask = block.ends(n)
            totals = _unpack_array(packed, np.int64)
            counts = np.zeros(len(doc_indices), np.int64)
            counts[end_mask] = _leave_one_out_counts(
                block.ngrams(n), doc_indices[end_mask], totals
            )
            is_known = (counts > 0) & (matched_order == n - 1) & (context_counts > 0)
            np.divide(counts, context_counts, out=ratios, where=is_known)
            matched_order += is_known
            max_order += end_mask
            context_counts = np.roll(counts, 1)
        log_scores = np.log10(ratios) + (max_order - matched_order) * math.log10(
            backoff
        )
        n_bins = len(block.sizes) * (order + 1)
        n_matched = np.bincount(
            doc_indices * np.int64(order + 1) + matched_order, minlength=n_bins
        )
        return pa.table(
            {
                "doc_id": block_table["doc_ids"][0].values,
                "n_words": block.sizes,
                "log10_score": segmented_sum(log_scores, block.bounds),
                "n_matched": to_list_array(
                    n_matched, np.arange(0, n_bins + 1, order + 1)
                ),
            }
        )

    schema = "doc_id long, n_words long, log10_score double, n_matched array<long>"
    return (
        blocks.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _leave_one_out_counts(
    grams: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each n-gram occurrence's corpus count minus its count in its own document."""
    grams, sort_indices = sort_with_indices(grams)
    in_doc_counts = np.diff(find_group_offsets(grams, doc_indices.take(sort_indices)))
    counts = np.empty(len(grams), np.int64)
    counts[sort_indices] = totals.repeat(
        np.diff(find_group_offsets(grams))
    ) - in_doc_counts.repeat(in_doc_counts)
    return counts


def _unpack_array(packed: pa.Array, dtype: type) -> np.ndarray:
    return raw_bytes(packed)[0].view(dtype)


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Group the values' bytes by position (byte shuffle) so the high-order bytes compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _decode_byte_planes(packed: pa.Array, dtype: type) -> np.ndarray:
    planes = _unpack_array(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).ravel().view(dtype)
