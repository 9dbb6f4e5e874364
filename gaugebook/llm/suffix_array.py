"""A word-level suffix array for one shard, with vectorized search over many patterns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gaugebook.llm.arrays import run_starts
from gaugebook.llm.words import TokenizedTexts


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over concatenated texts.

    `symbols` holds the word ids of all texts, `starts` the offset of each text, and `order` the
    suffix positions in sorted order. Each text ends in a unique sentinel, so matches never cross
    text boundaries.
    """

    symbols: np.ndarray
    starts: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: TokenizedTexts) -> SuffixArray:
        text_indices = np.arange(len(words.counts))
        symbols = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + text_indices
        )
        return cls(symbols, words.bounds[:-1] + text_indices, _sort_suffixes(symbols))

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range [low, high) to the suffixes that have `symbol` at offset `depth`.

        The suffixes in a range must share their first `depth` symbols.
        """
        low = self._first_not_below(low, high, depth, symbol)
        return low, self._first_not_below(low, high, depth, symbol + 1)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array indices to their text index and the word offset within that text."""
        positions = self.order[indices]
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]

    def all_follow(
        self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray
    ) -> np.ndarray:
        """Return whether every suffix in [low, high) is immediately preceded by `symbol`."""
        run_ids = self._runs_of_predecessors
        return (run_ids[low] == run_ids[high - 1]) & (
            self.symbols[self.order[low] - 1] == symbol
        )

    @cached_property
    def _runs_of_predecessors(self) -> np.ndarray:
        return np.cumsum(run_starts(self.symbols[self.order - 1]))

    def _first_not_below(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, symbol: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[mid] + depth[active]] < symbol[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass re-sorts only the suffixes that are still tied."""
    size = len(symbols)
    order = np.arange(size)
    unresolved = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_len = 1
    while len(unresolved):
        tied = order[unresolved]
        keys = ranks[tied] * size + ranks[np.minimum(tied + prefix_len, size - 1)]
        key_order = np.argsort(keys)
        tied = tied[key_order]
        is_run_start = run_starts(keys[key_order])
        order[unresolved] = tied
        ranks[tied] = np.maximum.accumulate(np.where(is_run_start, unresolved, 0))
        unresolved = unresolved[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len *= 2
    return order
