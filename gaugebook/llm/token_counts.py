"""Count document tokens under a unigram tokenizer, sharing work across common word prefixes.

A unigram tokenizer segments a word into the pieces with the highest total log-probability. The best
segmentation of a prefix does not depend on what follows it, so the distinct pre-tokens of a shard
are inserted into a trie. The forward (Viterbi) score and token count are computed once per node,
and each pre-token reads its count from its terminal node. The trie is built one level at a time.
For pre-tokens longer than the maximum depth, the remaining characters are scored individually.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gaugebook.llm.arrays import (
    sizes_to_offsets,
    lookup_sorted,
    offsets_to_row_ids,
    ranges,
    row_sums,
)
from gaugebook.llm.shards import annotate
from gaugebook.llm.words import TokenizedTexts

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Longer prefixes are rarely shared. The depth does not affect the counts.
TRIE_DEPTH = 512

# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

_NUM_CODE_POINTS = 0x110000
_SHARD_BYTES = 8 << 20


@dataclass(frozen=True)
class UnigramVocabulary:
    """A trie of vocabulary pieces. State 0 is the root, and `edges[i]` leads to state `targets[i]`.

    An edge is encoded as `source_state * _NUM_CODE_POINTS + code_point`. `scores` holds the
    log-probability of the piece ending at each state, or negative infinity if there is none.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    unknown_score: float

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> UnigramVocabulary:
        transitions, scores = {}, [-np.inf]
        for piece, score in log_probabilities.items():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state * _NUM_CODE_POINTS + ord(character), len(scores)
                )
                if state == len(scores):
                    scores.append(-np.inf)
            scores[state] = score
        edges, targets = np.array(sorted(transitions.items())).T.copy()
        unknown_score = min(log_probabilities.values()) - UNKNOWN_PENALTY
        return cls(edges, targets, np.array(scores), unknown_score)

    @cached_property
    def arcs(self) -> dict[int, tuple[int, float]]:
        """A mapping from each edge to its target state and that state's score."""
        scored_targets = zip(self.targets.tolist(), self.scores[self.targets].tolist())
        return dict(zip(self.edges.tolist(), scored_targets))


def read_pieces(model_file: str | Path) -> dict[str, float]:
    """Read the pieces of a SentencePiece model and their log-probabilities.

    BPE models score pieces only by rank, so their probabilities are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, log_probabilities: Mapping[str, float]) -> DataFrame:
    """Return doc_id, n_words, n_tokens and the tokens' total `log_probability` for each input row.

    A pre-token is a word of any length, delimited by ASCII whitespace and prefixed with the
    word-start marker. Out-of-vocabulary characters fall back to one token per UTF-8 byte. Score
    ties go to the segmentation with the fewest tokens. Null and empty texts return zeros, and
    duplicate rows get identical counts. Empty input returns no rows, and other columns are ignored
    regardless of their names.
    """
    count_fn = partial(_count, vocabulary=UnigramVocabulary.of(log_probabilities))
    fields = "n_words long, n_tokens long, log_probability double"
    return annotate(docs, count_fn, fields, shard_bytes=_SHARD_BYTES)


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes at one depth, with the `score` and `tokens` of each prefix's best segmentation.

    Each node also tracks its partially matched pieces: their vocabulary state, and the score and
    token count of the ancestor where they started. `open_bounds` holds each node's offsets into
    those arrays.
    """

    score: np.ndarray
    tokens: np.ndarray
    open_bounds: np.ndarray
    open_state: np.ndarray
    open_score: np.ndarray
    open_tokens: np.ndarray

    @classmethod
    def root(cls) -> _TrieLevel:
        zero = np.zeros(1, np.int64)
        return cls(np.zeros(1), zero, np.arange(2), zero, np.zeros(1), zero)

    def children(
        self,
        parents: np.ndarray,
        code_points: np.ndarray,
        vocabulary: UnigramVocabulary,
    ) -> _TrieLevel:
        """Build the next level, where each node extends a parent on this level by one character."""
        sizes = np.diff(self.open_bounds)[parents]
        pieces = ranges(self.open_bounds[parents], sizes)
        nodes = offsets_to_row_ids(sizes_to_offsets(sizes))
        edges = lookup_sorted(
            vocabulary.edges,
            self.open_state[pieces] * _NUM_CODE_POINTS + code_points[nodes],
        )
        has_edge = edges >= 0
        pieces = pieces[has_edge]
        nodes = nodes[has_edge]
        states = vocabulary.targets[edges[has_edge]]
        base_score = self.open_score[pieces]
        base_tokens = self.open_tokens[pieces]

        fallback_score = self.score[parents] + vocabulary.unknown_score
        piece_score = base_score + vocabulary.scores[states]
        score = fallback_score.copy()
        np.maximum.at(score, nodes, piece_score)
        n_bytes = _utf8_byte_lengths(code_points)
        tokens = np.where(
            score == fallback_score,
            self.tokens[parents] + n_bytes,
            np.iinfo(np.int64).max,
        )
        is_best = piece_score == score[nodes]
        np.minimum.at(tokens, nodes[is_best], base_tokens[is_best] + 1)

        # Every node also starts a new piece.
        ends = np.cumsum(np.bincount(nodes, minlength=len(parents)))
        return _TrieLevel(
            score,
            tokens,
            np.append(0, ends) + np.arange(len(parents) + 1),
            np.insert(states, ends, 0),
            np.insert(base_score, ends, score),
            np.insert(base_tokens, ends, tokens),
        )

    def follow(
        self, node: int, suffix: np.ndarray, vocabulary: UnigramVocabulary
    ) -> tuple[float, int]:
        """Continue the Viterbi pass from `node` over `suffix`; return the score and token count."""
        span = slice(*self.open_bounds[node : node + 2])
        columns = self.open_state, self.open_score, self.open_tokens
        open_pieces = list(zip(*(column[span].tolist() for column in columns)))
        score = self.score[node].item()
        tokens = self.tokens[node].item()
        arcs = vocabulary.arcs
        for code_point, n_bytes in zip(
            suffix.tolist(), _utf8_byte_lengths(suffix).tolist()
        ):
            score = score + vocabulary.unknown_score
            tokens = tokens + n_bytes
            extended_pieces = []
            for state, base_score, base_tokens in open_pieces:
                if arc := arcs.get(state * _NUM_CODE_POINTS + code_point):
                    target, piece_score = arc[0], base_score + arc[1]
                    extended_pieces.append((target, base_score, base_tokens))
                    if piece_score > score or (
                        piece_score == score and base_tokens < tokens
                    ):
                        score, tokens = piece_score, base_tokens + 1
            open_pieces = [*extended_pieces, (0, score, tokens)]
        return score, tokens


def _count(texts: pa.Array, vocabulary: UnigramVocabulary) -> dict[str, np.ndarray]:
    words = TokenizedTexts.split(texts)
    joined_pretokens = WORD_START.join(
        ["", *words.vocabulary.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(joined_pretokens.encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 1)
    score, tokens = (
        row_sums(pretoken_values[words.ids], words.bounds)
        for pretoken_values in _score_pretokens(
            code_points, offsets[:-1], offsets[1:], vocabulary
        )
    )
    return {"n_words": words.counts, "n_tokens": tokens, "log_probability": score}


def _score_pretokens(
    code_points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    vocabulary: UnigramVocabulary,
) -> tuple[np.ndarray, np.ndarray]:
    """Insert all pre-tokens into one trie and return the score and token count of each."""
    score = np.zeros(len(starts))
    tokens = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    nodes = np.zeros_like(starts)
    positions = starts
    level = _TrieLevel.root()
    for _ in range(min(TRIE_DEPTH, (ends - starts).max(initial=0))):
        edges, nodes = np.unique(
            nodes * _NUM_CODE_POINTS + code_points[positions], return_inverse=True
        )
        level = level.children(*np.divmod(edges, _NUM_CODE_POINTS), vocabulary)
        done = positions + 1 == ends[active]
        score[active[done]] = level.score[nodes[done]]
        tokens[active[done]] = level.tokens[nodes[done]]
        active = active[~done]
        nodes = nodes[~done]
        positions = positions[~done] + 1
    for index, node, start in zip(active, nodes, positions):
        suffix = code_points[start : ends[index]]
        score[index], tokens[index] = level.follow(node, suffix, vocabulary)
    return score, tokens


def _utf8_byte_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
