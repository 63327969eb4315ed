"""Forward-backward sums over all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strata.llm.arrays import (
    binary_array,
    flat_bytes,
    parent_row_indices,
    concat_ranges,
    run_starts,
)

# Words are processed in blocks of this many bytes. About three pieces start at each byte.
_BLOCK_BYTES = 1 << 17
# A lattice uses up to 2 kB of memory per input byte, so words longer than this are processed in chunks.
WORD_CHUNK_BYTES = 1 << 14


def split_long_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words every ``WORD_CHUNK_BYTES`` bytes and return the chunks with their source word indices."""
    data, offsets = flat_bytes(words)
    counts = -(-np.diff(offsets) // WORD_CHUNK_BYTES)
    word_idx = parent_row_indices(counts)
    return (
        binary_array(
            data,
            np.append(
                offsets[word_idx] + concat_ranges(0, counts) * WORD_CHUNK_BYTES,
                len(data),
            ),
        ),
        word_idx,
    )


class PieceTrie:
    """A byte-level vocabulary trie. Every single byte is included as a piece so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([value]) for value in range(256))})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.children = np.zeros(
            (len(node_ids), 256), np.min_scalar_type(len(node_ids))
        )
        for prefix in prefixes[1:]:
            self.children[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self._longest = max(map(len, self.pieces))

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Yield the slice and lattice for each block of ``words``."""
        block_ids = flat_bytes(words)[1][:-1] // _BLOCK_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(block_ids)), len(words)]
        ):
            yield slice(start, end), Lattice(self, words[start:end])

    def log_totals(
        self,
        words: pa.Array,
        log_probabilities: np.ndarray,
        chunk_bytes: int = WORD_CHUNK_BYTES,
    ) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations.

        ``chunk_bytes`` bounds memory use and does not affect the result.
        """
        totals = np.zeros((len(words), *log_probabilities.shape[1:]))
        is_long = np.diff(flat_bytes(words)[1]) > chunk_bytes
        short_indices = np.flatnonzero(~is_long)
        for block, lattice in self.lattices(words.take(short_indices)):
            totals[short_indices[block]] = lattice.log_totals(
                log_probabilities[lattice.piece]
            )
        for word_idx in np.flatnonzero(is_long):
            totals[word_idx] = self._long_total(
                words[word_idx].as_py(), log_probabilities, chunk_bytes
            )
        return totals

    def _long_total(
        self, word: bytes, log_probabilities: np.ndarray, chunk_bytes: int
    ) -> np.ndarray:
        """Score a long word in chunks, carrying over enough forward scores to span the longest piece."""
        prefix_scores = np.zeros((1, *log_probabilities.shape[1:]))
        for start in range(0, len(word), chunk_bytes):
            lattice = Lattice(
                self,
                pa.array([word[start - len(prefix_scores) + 1 : start + chunk_bytes]]),
            )
            prefix_scores = lattice.resumed(
                log_probabilities[lattice.piece], prefix_scores
            )[-self._longest :]
        return prefix_scores[-1]


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per piece occurrence."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = flat_bytes(words)
        byte_to_word = parent_row_indices(np.diff(offsets))
        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), int)
        length = 0
        while len(starts):
            nodes = trie.children[nodes, data[starts + length]]
            length += 1
            pieces = trie.piece_at[nodes]
            match_starts = starts[pieces >= 0]
            edges.append((match_starts, match_starts + length, pieces[pieces >= 0]))
            can_extend = (nodes > 0) & (
                starts + length < offsets[1:][byte_to_word[starts]]
            )
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, ends, self.piece = map(np.concatenate, zip(*edges))
        self.word = byte_to_word[starts]
        self._tail, self._head = starts + self.word, ends + self.word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_totals(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on edge log probabilities and return each word's total log probability."""
        return self._forward(weights)[self._last]

    def edge_shares(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word."""
        forward = self._forward(weights)
        backward = self._sweep(
            self._head, self._tail, self._last[self.word] - self._tail, weights
        )
        return np.exp(
            forward[self._tail]
            + weights
            + backward[self._head]
            - forward[self._last][self.word]
        )

    def resumed(self, weights: np.ndarray, prefix_scores: np.ndarray) -> np.ndarray:
        """Return forward scores for all nodes of a single word, given ``prefix_scores`` for its first nodes."""
        is_pending = self._head >= len(prefix_scores)
        return self._sweep(
            self._tail[is_pending],
            self._head[is_pending],
            self._head[is_pending],
            weights[is_pending],
            prefix_scores,
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._tail, self._head, self._head - self._first[self.word], weights
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
        weights: np.ndarray,
        prefix_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths into each node, one byte per step, vectorized across words."""
        order = np.argsort(steps << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        is_new_target = run_starts(targets)
        totals = np.zeros((self._last[-1] + 1, *weights.shape[1:]))
        if prefix_scores is not None:
            totals[: len(prefix_scores)] = prefix_scores
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(steps[order])).tolist(), len(order)]
        ):
            group_starts = is_new_target[start:end].nonzero()[0]
            incoming_scores = totals[sources[start:end]] + weights[start:end]
            totals[targets[start:end][group_starts]] = np.logaddexp.reduceat(
                incoming_scores, group_starts
            )
        return totals
