"""Tokenize the texts of one shard without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from gaugebook.llm.arrays import sizes_to_offsets, offsets_to_row_ids

# Byte translation tables, applied before splitting on ASCII whitespace. LOWERCASE_TABLE lowercases
# A-Z. ALPHANUMERIC_TABLE also replaces every non-alphanumeric ASCII character with a space.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWERCASE_TABLE
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text `t` has `vocabulary[ids[bounds[t] : bounds[t + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, table: bytes = IDENTITY_TABLE) -> TokenizedTexts:
        """Translate bytes with `table` and split on ASCII whitespace. Texts must not be null."""
        data, offsets = text_bytes(texts)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data.tobytes().translate(table))
        tokens = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *buffers)
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        word_offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_ids(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(strings))
