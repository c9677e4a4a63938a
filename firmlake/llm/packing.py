"""Pack documents into training sequences so that similar documents share a context window.

Each document's bag of tokens is hashed into a low-dimensional vector and mapped to a Hilbert curve
key. Documents are range-sorted by that key, concatenated, and split at sequence boundaries. Only
the last sequence of the corpus may need padding.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm import blocks
from firmlake.llm.hilbert import hilbert_keys
from firmlake.llm.running_totals import with_running_totals
from firmlake.llm.tables import select_id_and_text, store
from firmlake.llm.tokens import Encoder, Vocabulary
from firmlake.llm.words import mix64

SEQUENCE_LENGTH = 1024
DIMENSIONS = 4
_ENCODE_BYTES = 3 << 20
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "copy long, ids array<int>"
)


def pack(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return one row per chunk: (doc_id, start, length, doc_tokens, sequence_id, offset, copy, ids).

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` tokens in
    total. A chunk holds ``length`` tokens beginning at ``start`` and is placed at ``offset`` in its
    sequence. Sequence ids are zero-based.

    Null or empty text encodes to just ``end_id``; long text spans as many sequences as needed.
    Rows with duplicate ids, including null, are all packed and numbered by ``copy``. Rows are
    sorted by ``copy`` before the Hilbert key to keep duplicates out of the same context window,
    with ties broken by id. Other columns are ignored, and empty input produces empty output.
    """
    encode = partial(
        _encode,
        vocabulary=Vocabulary(tokenizer_path),
        end_id=end_id,
        dimensions=dimensions,
    )
    encoded_df = store(
        select_id_and_text(documents)
        .mapInArrow(encode, "doc_id long, doc_tokens long, curve long, ids binary")
        .withColumns(
            {"row": F.monotonically_increasing_id(), "digest": F.xxhash64("ids")}
        )
    )
    numbered_df = with_running_totals(
        encoded_df.drop("ids"), ["digest", "row"], ["doc_id"], copy=F.lit(1)
    )
    sort_keys = ["copy", "curve", "doc_id"]
    positions_df = with_running_totals(
        store(numbered_df), sort_keys, position=F.col("doc_tokens")
    )
    return (
        encoded_df.select("row", "doc_id", "doc_tokens", "ids")
        .join(positions_df.select("row", "copy", "position"), "row")
        .mapInArrow(
            partial(_split_at_sequence_boundaries, sequence_length=sequence_length),
            _PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble chunks into training rows: (sequence_id, input_ids, n_tokens, doc_ids, offsets).

    ``input_ids`` is padded to ``sequence_length``; ``offsets`` holds each document's start position.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    padding = F.array_repeat(
        F.lit(pad_id), (sequence_length - F.col("n_tokens")).cast("int")
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.concat(F.flatten("parts.ids"), padding).alias("input_ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of an array of ids, each encoded as four little-endian bytes."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = blocks.flatten_list_array(id_lists)
        ids_per_row = np.split(values.astype("<u4"), offsets[1:-1])
        return pa.array(map(zlib.crc32, ids_per_row), pa.int64())

    return F.arrow_udf(compute_checksums, "long")(ids)


def compute_document_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids.

    A document is represented by its L2-normalized, log-scaled term frequencies. A random projection
    with signs taken from the token hashes gives approximately standard normal coordinates, so a
    logistic function spreads them evenly over the grid without a pass over the corpus.
    """
    doc_indices, tokens, counts = blocks.count_pairs(
        blocks.offsets_to_parent_indices(offsets), ids, vocab_size
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    weights = 1 + np.log(counts)
    sign_bits = mix64(tokens.astype(np.uint64))
    norms = np.sqrt(blocks.segmented_sum(weights**2, offsets)).clip(1)
    coordinates = [
        blocks.segmented_sum(
            np.where(sign_bits >> axis & 1, weights, -weights), offsets
        )
        / norms
        for axis in range(dimensions)
    ]
    bits = min(62 // dimensions, 30)
    cells = ((1 << bits) - 1) / (1 + np.exp(-1.7 * np.column_stack(coordinates)))
    return hilbert_keys(cells, bits)


def _encode(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    dimensions: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize into the smallest dtype that fits the vocabulary, usually halving the shuffle size."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        id_dtype = np.min_scalar_type(max(encoder.n_ids - 1, end_id)).newbyteorder("<")
        for row_slice in blocks.slice_texts_by_size(batch["text"], _ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "doc_tokens": np.diff(offsets) + 1,
                    "curve": compute_document_hilbert_keys(
                        ids, offsets, encoder.n_ids, dimensions
                    ),
                    "ids": blocks.to_binary_array(
                        terminated_ids, offsets + np.arange(len(offsets))
                    ),
                }
            )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in blocks.slice_texts_by_size(batch["ids"]):
            docs = batch[row_slice]
            doc_starts, n_tokens = (
                docs[name].to_numpy() for name in ("position", "doc_tokens")
            )
            doc_ends = doc_starts + n_tokens
            last_sequence_ids = (doc_ends - 1) // sequence_length
            doc_indices, sequence_ids = blocks.ranges(
                doc_starts // sequence_length, last_sequence_ids + 1
            )
            chunk_starts = np.maximum(
                sequence_ids * sequence_length, doc_starts[doc_indices]
            )
            lengths = (
                np.minimum((sequence_ids + 1) * sequence_length, doc_ends[doc_indices])
                - chunk_starts
            )
            data, _ = blocks.raw_bytes(docs["ids"])
            ids = data.view(f"<u{len(data) // n_tokens.sum()}").astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": chunk_starts - doc_starts[doc_indices],
                    "length": lengths,
                    "doc_tokens": n_tokens[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": chunk_starts % sequence_length,
                    "copy": docs["copy"].take(doc_indices),
                    "ids": blocks.to_list_array(
                        ids, blocks.lengths_to_offsets(lengths)
                    ),
                }
            )
