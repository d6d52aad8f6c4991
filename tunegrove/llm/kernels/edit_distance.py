"""Edit-distance verification of candidate lines that share a segment."""

from collections.abc import Iterator, Sequence

import numpy as np

from tunegrove.llm.kernels.batches import Array, sizes_to_offsets
from tunegrove.llm.kernels.words import HASH_MULTIPLIER, common_prefix, mix64

# One edit removes at most two character bigrams and adds at most two.
PAIRS_PER_EDIT = 4


def banded_edit_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``.

    Only the ``2 * max_distance + 1`` diagonals around the main one are stored, as bit vectors of
    the deltas between adjacent cells, which shift down one row per column (Hyyrö, "A
    Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003).
    """
    pattern, text = sorted(_strip_common_affixes(left, right), key=len, reverse=True)
    distance = len(pattern) - len(text)
    if distance > max_distance:
        return None
    band_mask = (1 << 2 * max_distance + 1) - 1
    last_diagonal = 1 << max_distance + distance
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Map each character to the last row it appeared in and its match mask over the band at that row.
    char_masks = {}
    for row in range(len(text) + max_distance):
        if row < len(pattern):
            last_row, mask = char_masks.get(pattern[row], (row, 0))
            char_masks[pattern[row]] = row, (mask >> row - last_row) | (
                1 << 2 * max_distance
            )
        if row < max_distance:
            continue
        last_row, mask = char_masks.get(text[row - max_distance], (row, 0))
        matches = mask >> row - last_row
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if (
            not diagonal_zero & last_diagonal
            and (distance := distance + 1) > max_distance
        ):
            return None
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
    return distance


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which leaves the edit distance unchanged."""
    for _ in range(2):
        prefix_length = (
            common_prefix(left.encode("utf-32-be"), right.encode("utf-32-be")) // 4
        )
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def compute_bigram_parities(lines: Sequence[str]) -> Array:
    """Hash each non-empty line's bigrams into 64 buckets and return a bitmask of the odd counts."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    line_starts = sizes_to_offsets([len(line) for line in lines])[:-1]
    prev_code_points = np.roll(code_points, 1)
    prev_code_points[line_starts] = 0
    return np.bitwise_xor.reduceat(
        1 << (mix64(prev_code_points * HASH_MULTIPLIER + code_points) >> 58),
        line_starts,
    )


def find_similar_pairs(
    lines: Sequence[str],
    parities: Array,
    lengths: Array,
    max_distance: int,
    all_pairs: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(earlier, later, distance)`` for pairs of distinct lines within ``max_distance``.

    Unless ``all_pairs`` is set, yield at most one match for each later line.
    """
    for later in range(1, len(lines)):
        hamming_distances = np.bitwise_count(parities[:later] ^ parities[later])
        has_similar_length = np.abs(lengths[:later] - lengths[later]) <= max_distance
        (candidates,) = (
            has_similar_length & (hamming_distances <= PAIRS_PER_EDIT * max_distance)
        ).nonzero()
        for earlier in candidates[hamming_distances[candidates].argsort(kind="stable")]:
            if distance := banded_edit_distance(
                lines[earlier], lines[later], max_distance
            ):
                yield earlier, later, distance
                if not all_pairs:
                    break
