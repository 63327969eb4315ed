"""Vectorised helpers for tokenising batches of text and processing ragged arrays within a task."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at once, plus at most one document. Its arrays use about 30 times as much memory.
SLICE_BYTES = 4 << 20


class Segments(NamedTuple):
    """Dictionary-encoded text segments. The segments of text ``i`` are ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct segment, deterministic across tasks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, objects(self.distinct)),
            np.uint64,
            len(self.distinct),
        )


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match ``pattern``."""
    return np.array(
        [
            re.fullmatch(pattern, bytes([value]), re.DOTALL) is not None
            for value in range(256)
        ]
    )


ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")


def words(texts: pa.Array, word_bytes: np.ndarray) -> Segments:
    """Lowercase ASCII letters and tokenise texts into maximal runs of the bytes in ``word_bytes``."""
    return segment(pc.ascii_lower(texts), keep=word_bytes)


def segment(
    texts: pa.Array, keep: np.ndarray | None = None, cuts: np.ndarray | None = None
) -> Segments:
    """Split texts on bytes that are not in ``keep``, and between bytes ``a`` and ``b`` where ``cuts[a, b]`` is true."""
    data, text_offsets = flat_bytes(texts)
    starts = np.zeros(len(data) + 1, bool)
    starts[text_offsets] = True
    starts = starts[:-1]
    if cuts is not None:
        starts[1:] |= cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    if keep is not None:
        keep_mask = np.frombuffer(data.tobytes().translate(keep.tobytes()), bool)
        starts[1:] |= ~keep_mask[:-1]
        starts &= keep_mask
    offsets = np.searchsorted(np.flatnonzero(starts), text_offsets)
    if keep is not None:
        data, starts = data[keep_mask], starts[keep_mask]
    encoded = binary_array(
        data, np.append(np.flatnonzero(starts), len(data))
    ).dictionary_encode()
    return Segments(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def text_slices(texts: pa.Array, size: int | None = None) -> list[slice]:
    """Return consecutive slices covering all texts, each of about ``size`` bytes (default ``SLICE_BYTES``)."""
    slice_ids = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ] // (size or SLICE_BYTES)
    return [
        slice(*bounds)
        for bounds in pairwise([0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)])
    ]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def objects(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings to Python objects, ten times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty rows sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of integers in ``[0, 2 ** 31)``."""
    pairs = sorted_distinct(first.astype(np.int64) << 32 | second)
    return pairs >> 32, pairs & 0xFFFFFFFF


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        # 2 ** 64 divided by the golden ratio.
        combined = combined * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(29)
        combined += hashes[offset : offset + num_windows]
    return combined


class WordCache:
    """Memoise an expensive per-word function. The cache is cleared when it exceeds ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 64 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._forget()

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._answers = pa.concat_arrays([self._answers, self._compute(misses)])
        self._words = pa.concat_arrays([self._words, misses])
        results = self._answers.take(cache_indices)
        if self._words.nbytes + self._answers.nbytes > self._capacity:
            self._forget()
        return results

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._answers = self._compute(self._words)
