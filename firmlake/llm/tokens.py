"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from firmlake.llm.blocks import to_binary_array, raw_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 << 20
_PLAIN_WORD = r"^ ?\pL+$"
# Bulk BPE merging is quadratic in word length, so longer words fall back to the full tokenizer.
_BULK_WORD_BYTES = 256
# Second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Vocabulary:
    """A ``tokenizers`` definition file, loaded from ``TOKENIZER_DIR`` by default.

    Only the driver needs the file; its contents are serialized with the tasks.
    """

    def __init__(self, path: str | None = None):
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        self.definition = file.read_text("utf-8")
        self.byte_ranks = _byte_ranks(json.loads(self.definition))


class Encoder:
    """A much faster way to get the ids of ``Tokenizer.encode(add_special_tokens=False)``.

    Byte-level BPE never merges across word boundaries. Texts are split at guaranteed boundaries,
    and the pieces, which repeat often, are looked up in a bounded cache. A cache miss that is a
    plain word only needs the BPE merges, which ``tiktoken`` applies in bulk. Other tokenizer types
    receive whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = vocabulary.byte_ranks and tiktoken.Encoding(
            "words",
            pat_str=".+|\n",
            mergeable_ranks=vocabulary.byte_ranks,
            special_tokens={},
        )
        self._pieces = self._ids = pa.array([], pa.binary())
        self.n_ids = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._merger:
            is_boundary[_find_word_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, piece_offsets = raw_bytes(
            self._looked_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _looked_up(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``pieces``, encoding and caching any misses.

        The hash table is built on ``pieces``, the smaller side, and probed with the cache keys.
        """
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._pieces = self._ids = pa.array([], pa.binary())
        hits = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(
            np.asarray(hits.is_valid())
        )
        misses = np.flatnonzero(cache_indices < 0)
        use_bulk = _is_short_word(pieces.take(misses)) & bool(self._merger)
        for indices, encode in [
            (misses[use_bulk], self._merged),
            (misses[~use_bulk], self._tokenized),
        ]:
            if len(indices):
                cache_indices[indices] = len(self._pieces) + np.arange(len(indices))
                self._pieces = pa.concat_arrays([self._pieces, pieces.take(indices)])
                self._ids = pa.concat_arrays([self._ids, encode(pieces.take(indices))])
        return self._ids.take(cache_indices)

    def _merged(self, words: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(words)
        ids = self._merger.encode_to_numpy(
            np.insert(data, offsets, ord("\n")).tobytes().decode()
        )
        is_separator = ids == self._merger.encode_single_token("\n")
        return to_binary_array(
            ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(offsets))
        )

    def _tokenized(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.string()).to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32).tobytes() for encoding in encodings]
        )


def _is_short_word(pieces: pa.Array) -> np.ndarray:
    is_word = pc.match_substring_regex(pieces.cast(pa.string()), _PLAIN_WORD)
    return np.asarray(is_word) & (
        pc.binary_length(pieces).to_numpy() <= _BULK_WORD_BYTES
    )


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(map(_is_safe_added_token, definition["added_tokens"]))
    )
    if not is_plain_bpe:
        return None
    alphabet = sorted(ByteLevel.alphabet())
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in alphabet + merged]
    if None in ids or ids[256:] != sorted(ids[256:]):
        return None
    # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
    ordered_bytes = sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
    char_to_byte = dict(zip(map(ord, alphabet), ordered_bytes))
    tokens = (
        token.translate(char_to_byte).encode("latin-1") for token in alphabet + merged
    )
    return dict(zip(tokens, ids))


def _is_safe_added_token(added: dict) -> bool:
    """Check that an added token can neither span a split boundary nor occur inside a word."""
    content = added["content"]
    is_context_sensitive = added["lstrip"] or added["rstrip"] or added["single_word"]
    return not (
        is_context_sensitive or content.isalpha() or set(content) & set(" \n.,")
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which byte-level BPE always splits, regardless of context.

    Boundaries fall before a space or newline that follows a visible character, between such a
    newline and a letter, and between a letter and a full stop or comma. Only Latin-1 letters count.
    """

    def is_letter(
        lead: np.ndarray, trail: np.ndarray, ascii_byte: np.ndarray
    ) -> np.ndarray:
        is_accented = (
            (lead == 0xC3) & (trail != "×".encode()[1]) & (trail != "÷".encode()[1])
        )
        return is_accented | (ascii_byte | 0x20 >= ord("a")) & (
            ascii_byte | 0x20 <= ord("z")
        )

    inner = data[2:-2]
    spaces = np.flatnonzero((inner == ord(" ")) | (inner == ord("\n"))) + 2
    previous = data[spaces - 1]
    spaces = spaces[
        (previous > 0x20)
        & ~((previous >= 0x80) & np.isin(data[spaces - 2], _WIDE_SPACE_BYTES))
    ]
    starts = spaces[data[spaces] == ord("\n")] + 1
    starts = starts[is_letter(data[starts], data[starts + 1], ascii_byte=data[starts])]
    punct = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 2
    punct = punct[
        is_letter(data[punct - 2], data[punct - 1], ascii_byte=data[punct - 1])
    ]
    return np.concatenate([spaces, starts, punct])
