"""Word shingling: MinHash signatures for candidate search and exact shingle sets for verification.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle
width produces a single shingle containing all of them, and a text with no words produces no shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from strata.llm import arrays
from strata.llm.arrays import NOT_SPACE, Segments, lengths_to_offsets, concat_ranges

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<smallint>"

# Shingles per batch, chosen so that all permuted hashes of a batch fit in the CPU cache.
_HASH_BATCH_SIZE = 1024


def sketches(width: int, symbols: int, texts: pa.Array) -> pa.Array:
    """Return each text's shingle set size, 128-bit set digest, and signature of ``symbols`` 16-bit MinHash values.

    See Li and König, "b-Bit Minwise Hashing" (WWW 2010).
    """
    words = arrays.words(texts, NOT_SPACE)
    padded_ids, starts, counts = _shingle_windows(words, width)
    hashes = arrays.window_hashes(
        np.append(words.hashes(), np.uint64(0))[padded_ids], width
    )[starts]
    permutations = np.array(
        [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(symbols)], np.uint32
    )
    min_hashes = np.full((len(texts), symbols), np.iinfo(np.uint32).max, np.uint32)
    sizes, digests = [], []
    for minima, (start, end) in zip(min_hashes, pairwise(lengths_to_offsets(counts))):
        distinct_hashes = arrays.sorted_distinct(hashes[start:end])
        sizes.append(len(distinct_hashes))
        digests.append(xxhash.xxh3_128_digest(distinct_hashes))
        hashes32 = distinct_hashes.astype(np.uint32)
        for offset in range(0, len(hashes32), _HASH_BATCH_SIZE):
            np.minimum(
                minima,
                (permutations * hashes32[offset : offset + _HASH_BATCH_SIZE]).min(
                    axis=1
                ),
                out=minima,
            )
    signatures = arrays.list_array(
        min_hashes.astype(np.int16).ravel(), np.arange(len(texts) + 1) * symbols
    )
    return arrays.struct_array(
        n_shingles=np.array(sizes), digest=pa.array(digests), signature=signatures
    )


def spanning_links(
    texts: pa.Array,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    width: int,
    threshold_pct: int,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the candidate pairs with Jaccard similarity of at least ``threshold_pct`` percent."""
    shingle_ids, offsets = _exact_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    in_left = np.zeros(len(shingle_ids), bool)
    component = np.arange(len(texts))
    left_indices, right_indices = arrays.distinct_pairs(left_indices, right_indices)
    for start, end in pairwise(
        [*np.flatnonzero(arrays.run_starts(left_indices)), len(left_indices)]
    ):
        left = left_indices[start]
        candidates = right_indices[start:end]
        candidates = candidates[component[candidates] != component[left]]
        left_shingles = shingle_ids[offsets[left] : offsets[left + 1]]
        in_left[left_shingles] = True
        overlap = arrays.row_sums(
            in_left[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]],
            lengths_to_offsets(sizes[candidates]),
        )
        in_left[left_shingles] = False
        for right in candidates[
            100 * overlap >= threshold_pct * (sizes[left] + sizes[candidates] - overlap)
        ]:
            if component[right] != component[left]:
                component[component == component[right]] = component[left]
                yield left, right


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets and per-text offsets. Shingles are dictionary-encoded, not hashed."""
    padded_ids, starts, counts = _shingle_windows(arrays.words(texts, NOT_SPACE), width)
    shingles = padded_ids[starts[:, None] + np.arange(width)]
    encoded = arrays.binary_array(
        shingles, np.arange(len(starts) + 1) * width * shingles.itemsize
    ).dictionary_encode()
    text_indices, shingle_ids = arrays.distinct_pairs(
        arrays.parent_row_indices(counts), encoded.indices.to_numpy()
    )
    return shingle_ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _shingle_windows(
    words: Segments, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word IDs (short texts padded with -1), shingle start offsets, and the shingle count per text."""
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded_ids = np.insert(words.ids, np.repeat(words.offsets[1:], padding), -1)
    counts = np.maximum(words.lengths + padding - width + 1, 0)
    return (
        padded_ids,
        concat_ranges(lengths_to_offsets(words.lengths + padding)[:-1], counts),
        counts,
    )
