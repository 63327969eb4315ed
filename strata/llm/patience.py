"""Patience diff: align two sequences using elements that occur exactly once in each as anchors."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching elements, strictly increasing on both sides."""
    matches = []
    regions = [(0, len(left), 0, len(right))]
    while regions:
        left_start, left_end, right_start, right_end = regions.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start, right_start = left_start + 1, right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        candidates = _unique_in_both(
            left[left_start:left_end], right[right_start:right_end]
        )
        if anchors := [
            (left_start + i, right_start + j)
            for i, j in _longest_increasing_subsequence(candidates)
        ]:
            matches += anchors
            boundaries = [
                (left_start - 1, right_start - 1),
                *anchors,
                (left_end, right_end),
            ]
            regions += [
                (low[0] + 1, high[0], low[1] + 1, high[1])
                for low, high in pairwise(boundaries)
            ]
    return sorted(matches)


def align_with_moves(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[Match]:
    """Return a match for every element of ``left`` that also occurs in ``right``.

    Moved or repeated blocks do not fit a single alignment, so unmatched elements are realigned. Splitting them
    in half each time keeps the running time near linear, even when one side is the reverse of the other.
    """
    positions_by_element = defaultdict(list)
    for pos, element in enumerate(right):
        positions_by_element[element].append(pos)
    matches = dict(align(left, right))
    stack = [
        [pos for pos, element in enumerate(left) if element in positions_by_element]
    ]
    while stack:
        if unmatched := [pos for pos in stack.pop() if pos not in matches]:
            candidates = sorted(
                j
                for element in {left[i] for i in unmatched}
                for j in positions_by_element[element]
            )
            new_matches = align(
                [left[i] for i in unmatched], [right[j] for j in candidates]
            )
            matches.update((unmatched[i], candidates[j]) for i, j in new_matches)
            stack += [
                unmatched[: len(unmatched) // 2],
                unmatched[len(unmatched) // 2 :],
            ]
    return sorted(matches.items())


def candidate_positions(
    query: Sequence[Hashable],
    target_index: Mapping[Hashable, list[int]],
    target_length: int,
) -> list[int]:
    """Return the target positions that ``query`` covers when anchored at any of its matches in ``target_index``.

    These include every common block with an indexed element, and are found without scanning the target sequence.
    """
    starts = sorted(
        {
            j - i
            for i, element in enumerate(query)
            for j in target_index.get(element, ())
        }
    )
    windows = (
        range(max(start, 0), min(start + len(query), limit))
        for start, limit in pairwise([*starts, target_length])
    )
    return [pos for window in windows for pos in window]


def _unique_in_both(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Match elements that occur once on each side, falling back to last occurrences if all common elements repeat."""
    left_positions, right_positions = (
        {element: pos for pos, element in enumerate(side)} for side in (left, right)
    )
    counts = Counter([*left, *right])
    common = left_positions.keys() & right_positions.keys()
    unique = [element for element in common if counts[element] == 2]
    return sorted(
        (left_positions[element], right_positions[element])
        for element in unique or common
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence with increasing right indices, using patience sorting with back-pointers."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (predecessor := predecessors[subsequence[-1]]):
        subsequence.append(predecessor)
    return subsequence[::-1]
