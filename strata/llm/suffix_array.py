"""A suffix array over the words of one shard, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from strata.llm.arrays import run_starts

# Maximum number of words compared in one step.
_COMPARISON_BATCH_SIZE = 1 << 20


class SuffixArray:
    """A suffix array over ``tokens``, where ``order`` holds the start positions of the sorted suffixes.

    Tokens must be non-negative and end with a unique sentinel. A query is a token array that ends with a
    negative sentinel, and each pattern is identified by its start offset in the query.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position in ``tokens`` of the longest prefix match for each query suffix."""
        limits = np.full(len(starts), len(query))
        insert_idx = self._bisect(query, starts, limits, past_equal=False)
        left, right = (
            self.order.take(neighbour, mode="clip")
            for neighbour in (insert_idx - 1, insert_idx)
        )
        left_lcp, right_lcp = (
            self._common(suffixes, query, starts, limits) for suffixes in (left, right)
        )
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp >= right_lcp, left, right
        )

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``order`` of the first matching suffix and the match count for each pattern."""
        lower_bound = self._bisect(query, starts, lengths, past_equal=False)
        return (
            lower_bound,
            self._bisect(query, starts, lengths, past_equal=True) - lower_bound,
        )

    def _bisect(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), int)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffixes = self.order[middle]
            lcp = self._common(suffixes, query, starts[active], limits[active])
            is_smaller = self.tokens[suffixes + lcp] < query[starts[active] + lcp]
            search_right = np.where(lcp == limits[active], past_equal, is_smaller)
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
        return low

    def _common(
        self,
        suffixes: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix and its pattern, using growing strides."""
        lcp = (self.tokens[suffixes] == query[starts]).astype(int)
        active, stride = np.flatnonzero(lcp), 1
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            suffix_tokens = self.tokens.take(
                suffixes[active, None] + offsets, mode="clip"
            )
            is_equal = suffix_tokens == query.take(
                starts[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
            active = active[all_equal & (lcp[active] < limits[active])]
            stride = min(4 * stride, 1 + _COMPARISON_BATCH_SIZE // (len(active) + 1))
        return np.minimum(lcp, limits)


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes on each pass."""
    order = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    rank, prefix_len = tokens.astype(np.int64), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_len, mode="clip")
        sort_indices = np.argsort(keys)
        is_run_start = run_starts(keys[sort_indices])
        order[tied] = suffixes = suffixes[sort_indices]
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len *= 2
    return order
