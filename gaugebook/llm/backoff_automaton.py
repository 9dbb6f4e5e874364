"""An n-gram language model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state represents a history. Each n-gram seen in training is an arc from its history's state,
weighted by the smoothed log-probability of its last token. If a state has no arc for a token, its
failure arc applies the backoff weight and leads to the history that is one token shorter.

Smoothing uses a Dirichlet prior (MacKay and Peto, 1995), which only requires raw counts:

    P(w | h) = (c(h w) + strength * P(w | h without its first token)) / (c(h) + strength)
    P(w)     = (c(w) + 0.5) / (N + 0.5 * (V + 1))

Texts are stored as one stream of token ids that starts with END and has an END after every text.
END is also the history of a text's first word, and histories never extend back past it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from gaugebook.llm.arrays import extend_hashes, lookup_sorted

END = 0
ROOT = 0

_TOKENS_PER_LANE = 64


def ngram_hashes(
    tokens: np.ndarray, token_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of all n-grams, for n = 1, 2, ..."""
    unigram_hashes = token_hashes[tokens]
    hashes = unigram_hashes
    is_complete = np.ones(len(tokens), bool)
    is_history = is_complete
    while True:
        yield np.flatnonzero(is_complete), hashes[is_complete]
        hashes = extend_hashes(np.roll(hashes, 1), unigram_hashes)
        is_complete = np.append(False, is_history[:-1])
        is_history = is_complete & (tokens != END)


def unigram_probabilities(
    counts: np.ndarray, num_tokens: int, vocab_size: int
) -> np.ndarray:
    """Return the smoothed P(w) for each word count, given the training and vocabulary sizes."""
    return (counts + 0.5) / (num_tokens + 0.5 * (vocab_size + 1))


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with arcs sorted by `arc_key` (source state * `alphabet` + token).

    The root has an arc for every token. All weights are base-10 logarithms.
    """

    order: int
    alphabet: int
    arc_key: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def covering(
        cls,
        tokens: np.ndarray,
        token_hashes: np.ndarray,
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        prior_strengths: Iterable[float],
    ) -> BackoffAutomaton:
        """Build the subset of the model that the token stream can reach.

        `counts[n - 1]` holds the training counts of the stream's distinct n-grams, ordered by
        hash. Token ids must also be assigned in hash order.
        """
        vocab_size = len(token_hashes)
        ngrams = ngram_hashes(tokens, token_hashes)
        next(ngrams)
        # For the previous order: the n-gram id per position, and each n-gram's count, P and target.
        ngram_ids = tokens
        count = counts[0]
        probability = unigram_probs
        target = (
            1 + np.arange(vocab_size) if len(counts) > 1 else np.full(vocab_size, ROOT)
        )
        arcs = [(np.arange(vocab_size), np.log10(probability), target)]
        failure_weights = [np.zeros(1)]
        failure_targets = [np.full(1 + vocab_size, ROOT)]
        for order, (all_counts, strength) in enumerate(
            zip(counts[1:], prior_strengths, strict=True), 2
        ):
            next_ids, end_pos = _index_seen_ngrams(
                *next(ngrams), all_counts > 0, len(tokens)
            )
            history = ngram_ids[end_pos - 1]
            suffix = ngram_ids[end_pos]
            token = tokens[end_pos]
            failure_weights.append(np.log10(strength / (count + strength)))
            denominator = count[history] + strength
            count = all_counts[all_counts > 0]
            probability = (count + strength * probability[suffix]) / denominator
            source, target = target[history], target[suffix]
            if order < len(counts):
                new_states = sum(map(len, failure_targets)) + np.arange(len(count))
                failure_targets.append(target)
                target = np.where(token == END, target, new_states)
            arcs.append((source * vocab_size + token, np.log10(probability), target))
            ngram_ids = next_ids

        keys, weights, targets = map(np.concatenate, zip(*arcs))
        by_key = np.argsort(keys)
        failures = np.concatenate(failure_weights), np.concatenate(failure_targets)
        return cls(
            len(counts),
            vocab_size,
            keys[by_key],
            weights[by_key],
            targets[by_key],
            *failures,
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton over a token stream and return each token's log-probability.

        The stream is split into lanes that advance in lockstep. A state depends on at most
        `order - 1` tokens, so each lane warms up on that many to reach its correct initial state.
        """
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), ROOT)
        weights = np.empty((_TOKENS_PER_LANE, len(starts)))
        for step in range(1 - self.order, _TOKENS_PER_LANE):
            lane_tokens = tokens.take(starts + step, mode="clip")
            states, weights[max(step, 0)] = self.step(states, lane_tokens)
        return weights.T.ravel()[: len(tokens)]

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off as needed. Return the new states and weights."""
        states, weights, lanes = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(lanes):
            arcs = lookup_sorted(
                self.arc_key, states[lanes] * self.alphabet + tokens[lanes]
            )
            matched = lanes[arcs >= 0]
            lanes = lanes[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weight[arcs]
            states[matched] = self.arc_target[arcs]
            weights[lanes] += self.failure_weight[states[lanes]]
            states[lanes] = self.failure_target[states[lanes]]
        return states, weights


def _index_seen_ngrams(
    positions: np.ndarray, hashes: np.ndarray, is_seen: np.ndarray, num_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to the n-grams seen in training.

    Returns the id of the n-gram ending at each position (-1 if none), and one end position per id.
    """
    _, inverse = np.unique(hashes, return_inverse=True)
    positions = positions[is_seen[inverse]]
    ids = (np.cumsum(is_seen) - 1)[inverse[is_seen[inverse]]]
    id_by_position = np.full(num_tokens, -1)
    position_by_id = np.empty(is_seen.sum(), np.int64)
    id_by_position[positions], position_by_id[ids] = ids, positions
    return id_by_position, position_by_id
