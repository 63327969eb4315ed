"""Generate and hash seeds: the shortest windows of consecutive lines that meet the minimum block length."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

# Blank lines can make a window arbitrarily long. A polynomial hash needs only two prefix hashes, avoiding a rescan.
_PRIME = 2**128 - 159
_BASE = 0x9E3779B97F4A7C15F39CC0605CEDC835


def generate_seeds(
    line_nos: Sequence[int],
    digests: Sequence[bytes],
    char_counts: Sequence[int],
    is_rare: Sequence[bool],
    min_chars: int,
) -> Iterator[tuple[int, int, bytes, bool]]:
    """Yield the shortest windows of at least ``min_chars`` characters that start or end at each line.

    Each seed is a tuple of (first line number, line count, hash, whether any line is rare).

    A block of at least ``min_chars`` is fully covered by its seeds: a line too close to both ends to start or end
    a seed falls within the seed of the block's first line. ``line_nos`` must be increasing; seeds never span a gap.
    """
    cum_chars, cum_rare = (
        list(accumulate(map(int, counts), initial=0))
        for counts in (char_counts, is_rare)
    )
    prefix_hashes = list(accumulate(digests, _extend_prefix_hash, initial=0))
    windows = {
        (start, bisect_left(cum_chars, cum_chars[start] + min_chars, lo=start + 1))
        for start in range(len(line_nos))
    }
    windows |= {
        (bisect_right(cum_chars, cum_chars[end] - min_chars, hi=end) - 1, end)
        for end in range(1, len(line_nos) + 1)
    }
    for start, end in windows:
        if (
            start >= 0
            and end <= len(line_nos)
            and line_nos[end - 1] - line_nos[start] == end - 1 - start
        ):
            digest = (
                prefix_hashes[end]
                - prefix_hashes[start] * pow(_BASE, end - start, _PRIME)
            ) % _PRIME
            yield int(line_nos[start]), end - start, digest.to_bytes(
                16, "big"
            ), cum_rare[end] > cum_rare[start]


def _extend_prefix_hash(prefix: int, digest: bytes) -> int:
    return (prefix * _BASE + int.from_bytes(digest, "big")) % _PRIME
