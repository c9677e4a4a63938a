import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm import packing
from firmlake.llm.hilbert import hilbert_keys
from firmlake.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support.tables import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"    \n\n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000aaéÀ×語1.,😀\0",
    *["'s", "the", "ing", "<|endoftext|>"],
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], request.param))
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packed_chunks_reconstruct_documents_and_fill_sequences(table):
    generator = TextGenerator(1)
    tokenizer = Tokenizer.from_str(Vocabulary().definition)
    rows = with_edge_case_rows(
        [generator.prose(generator.choice([2, 30, 200]), "fr") for _ in range(60)]
    )
    packed_df = packing.pack(with_conflicting_columns(table(rows)), sequence_length=128)
    chunks = packed_df.withColumn("crc", packing.ids_crc32(F.col("ids"))).collect()

    tokens_by_doc, all_tokens = defaultdict(list), []
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        doc_tokens = tokens_by_doc[chunk.doc_id, chunk["copy"]]
        assert (chunk.start, chunk.length) == (len(doc_tokens), len(chunk.ids))
        assert (chunk.sequence_id, chunk.offset) == divmod(len(all_tokens), 128)
        assert 0 < chunk.length <= 128 - chunk.offset
        assert chunk.crc == zlib.crc32(struct.pack(f"<{chunk.length}I", *chunk.ids))
        doc_tokens += chunk.ids
        all_tokens += chunk.ids
    assert all(
        len(tokens_by_doc[chunk.doc_id, chunk["copy"]]) == chunk.doc_tokens
        for chunk in chunks
    )
    expected = [
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for n, text in rows
    ]
    assert Counter((n, *ids) for (n, _), ids in tokens_by_doc.items()) == Counter(
        expected
    )

    sequences = sorted(packing.assemble_sequences(packed_df, 128, pad_id=7).collect())
    assert [n for row in sequences for n in row.input_ids] == all_tokens + [7] * (
        -len(all_tokens) % 128
    )
    assert_same_rows(
        packing.pack(table(rows[::-1], n_files=2), sequence_length=128), packed_df
    )


def test_adjacent_documents_are_similar_but_not_duplicates(table):
    generator = TextGenerator(2)
    languages = list(SYLLABLES) * 50
    rows = [(n, generator.prose(150, language)) for n, language in enumerate(languages)]
    first_chunks = (
        packing.pack(table(rows * 2))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    doc_ids = [chunk.doc_id for chunk in first_chunks.collect()]
    assert all(a != b for a, b in pairwise(doc_ids))
    assert np.mean([languages[a] == languages[b] for a, b in pairwise(doc_ids)]) > 0.7
