"""Find maximal repeats among the pieces of one bucket using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest into a
tree. A single stack-based scan of the longest common prefix (LCP) array visits every interval. An
interval's prefix is right-maximal, and is a maximal repeat if the preceding bytes are not all equal
(Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from tunegrove.llm.kernels.words import common_prefix

# A piece's bytes and the offset of the bucket's shared anchor within them.
Piece = tuple[bytes, int]


class SuffixArray(NamedTuple):
    """Sorted suffixes ``(bytes, piece_idx, offset)`` and maximal repeats ``(length, start, end)``.

    ``suffixes[start:end]`` holds all occurrences of a repeat. Each repeat is listed before the
    shorter repeats whose intervals enclose its own.
    """

    suffixes: list[tuple[bytes, int, int]]
    repeats: list[tuple[int, int, int]]


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each node of the LCP interval tree, in post-order."""
    lcp = [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1]
    stack = [(-1, 0)]
    for idx, length in enumerate(lcp):
        start = idx
        while length < stack[-1][0]:
            interval_lcp, start = stack.pop()
            yield interval_lcp, start, idx + 1
        if length > stack[-1][0]:
            stack.append((length, start))


def find_maximal_repeats(
    pieces: Sequence[Piece], min_bytes: int
) -> Iterator[SuffixArray]:
    """Find repeats of at least ``min_bytes`` that cannot be extended within ``pieces``."""
    for suffixes in _iter_candidate_suffix_groups(pieces, min_bytes):
        suffixes.sort()
        preceding = [
            pieces[idx][0][offset - 1] if offset else -1 - idx
            for _, idx, offset in suffixes
        ]
        change_counts = list(
            accumulate((a != b for a, b in pairwise(preceding)), initial=0)
        )
        repeats = [
            (length, start, end)
            for length, start, end in iter_lcp_intervals(
                [suffix for suffix, _, _ in suffixes]
            )
            if length >= min_bytes and change_counts[start] != change_counts[end - 1]
        ]
        if repeats:
            yield SuffixArray(suffixes, repeats)


def _iter_candidate_suffix_groups(
    pieces: Sequence[Piece], min_bytes: int
) -> Iterator[list[tuple]]:
    """Yield the independent groups of suffixes that may contain a maximal repeat.

    All occurrences of a repeat start at the same distance before the anchor, and the repeat is
    maximal only if their left contexts diverge there. Those distances are the LCP values of the
    reversed left contexts, so all other suffixes can be skipped.
    """
    left_contexts = sorted(
        (text[:offset][::-1], idx) for idx, (text, offset) in enumerate(pieces)
    )
    for distance, start, end in iter_lcp_intervals(
        [context for context, _ in left_contexts]
    ):
        suffixes = []
        for _, idx in left_contexts[start:end]:
            text, anchor_offset = pieces[idx]
            if len(text) - anchor_offset + distance >= min_bytes:
                suffixes.append(
                    (text[anchor_offset - distance :], idx, anchor_offset - distance)
                )
        if len(suffixes) > 1:
            yield suffixes


def find_covered_spans(arrays: Iterator[SuffixArray]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(piece_idx, offset, length)`` for each contiguous byte span covered by repeats."""
    coverage_masks = {}
    for suffixes, repeats in arrays:
        max_lengths = [0] * len(suffixes)
        for length, first, end in reversed(repeats):
            max_lengths[first:end] = [length] * (end - first)
        for (_, idx, offset), length in zip(suffixes, max_lengths):
            coverage_masks[idx] = (
                coverage_masks.get(idx, 0) | ((1 << length) - 1) << offset
            )
    for idx, mask in coverage_masks.items():
        while end := mask.bit_length():
            start = (mask ^ ((1 << end) - 1)).bit_length()
            yield idx, start, end - start
            mask &= (1 << start) - 1
