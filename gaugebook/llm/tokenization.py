"""Encode documents as token ids using a `tokenizers` file, and split them into pieces."""

import os
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugebook.llm.shards import annotate
from gaugebook.llm.words import TokenizedTexts

ID_BYTES = 4

_CACHE_BYTES = 32 << 20
_TEXTS_PER_CALL = 128

# Matches Latin, Greek or Cyrillic letters with optional trailing punctuation. The dotted capital I
# is excluded because its lowercase form ends in a combining mark, which is not a letter.
_PLAIN_WORD_PATTERN = (
    r'^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ωА-я]+)(?P<marks>[.,;:!?)"#$%&*]*)$'
)

_CACHE_SCHEMA = pa.schema({"string": pa.large_string(), "ids": pa.large_binary()})


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str | Path,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into rows of (doc_id, piece, start, length, ids).

    `ids` holds little-endian 32-bit integers. `end_id` is appended to every document, so a null or
    empty text produces a single one-token piece. Only documents longer than `max_tokens` are split,
    into full-length pieces plus a remainder. `piece` is zero-based, and `start` is the token offset
    within the document. For `by_word`, see `load_encoder`.

    Duplicate rows produce duplicate pieces, empty input returns no rows, and other columns are
    ignored.
    """
    encoder = load_encoder(tokenizer, by_word)
    end_token = pack("<I", end_id)
    piece_bytes = max_tokens * ID_BYTES

    def encode_and_split(texts: pa.Array) -> dict[str, list]:
        encoded = (ids + end_token for ids in encoder.encode(texts))
        return {
            "pieces": [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ]
        }

    pieces = annotate(docs, encode_and_split, "pieces array<binary>")
    return pieces.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def load_encoder(tokenizer: str | Path, by_word: bool = False) -> "TextEncoder":
    """Load an encoder that is serialized with each task, so executors do not need the file.

    With `by_word`, a task encodes each distinct word once, which is several times faster. This is
    only valid for tokenizers that drop whitespace, split letters from punctuation and use an
    end-of-word suffix.
    """
    return (_WordEncoder if by_word else TextEncoder)(
        Path(tokenizer).read_text("utf-8")
    )


class TextEncoder:
    """Encodes texts as packed token ids. Each task initializes its tokenizer lazily."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self._encode_each(texts.to_pylist())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _encode_each(self, texts: Iterable[str]) -> list[bytes]:
        return [
            pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


class _TokenIdCache:
    """Caches token ids by string. The cache is cleared when it exceeds `_CACHE_BYTES`."""

    def __init__(self) -> None:
        self._table = _CACHE_SCHEMA.empty_table()

    def ids_of(
        self, strings: pa.Array, encode: Callable[[Sequence[str]], list[bytes]]
    ) -> pa.Array:
        """Return each string's token ids, calling `encode` on small batches of distinct cache misses."""
        if self._table.nbytes > _CACHE_BYTES:
            self._table = _CACHE_SCHEMA.empty_table()
        distinct = strings.unique()
        hits = self._table.filter(pc.is_in(self._table["string"], distinct))
        misses = distinct.filter(pc.invert(pc.is_in(distinct, hits["string"])))
        batches = batched(misses.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL)
        new_entries = pa.table(
            [misses, [ids for batch in batches for ids in encode(batch)]],
            schema=_CACHE_SCHEMA,
        )
        self._table = pa.concat_tables([self._table, new_entries])
        lookup = pa.concat_tables([hits, new_entries])
        return (
            lookup["ids"].combine_chunks().take(pc.index_in(strings, lookup["string"]))
        )


class _WordEncoder(TextEncoder):
    """Encodes texts by concatenating per-word ids, encoding letters and punctuation separately."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._letters = _TokenIdCache()
        self._others = _TokenIdCache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.split(texts)
        separator = pa.scalar(b"", pa.large_binary())
        letters, punctuation = pc.extract_regex(
            words.vocabulary, _PLAIN_WORD_PATTERN
        ).flatten()
        ids = pc.binary_join_element_wise(
            self._letters.ids_of(letters.fill_null(""), self._encode_together),
            self._others.ids_of(
                pc.coalesce(punctuation, words.vocabulary), self._encode_each
            ),
            separator,
        )
        ids_per_text = pa.LargeListArray.from_arrays(words.bounds, ids.take(words.ids))
        return pc.binary_join(ids_per_text, separator).to_pylist()

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode letter-only words as a single text, which halves the cost.

        Falls back to encoding each word if the end-of-word token count differs from the word count.
        """
        (ids,) = self._encode_each([" ".join(words)])
        end_offsets = ID_BYTES * (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1
        )
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokenizer = self._tokenizer
        suffix = self._tokenizer.model.end_of_word_suffix
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return np.array([token.endswith(suffix) for token in tokens])
