"""Split texts into overlapping pieces so that equal windows map to the same bucket.

Every window of ``min_bytes`` selects one substring, its *anchor*, based only on the window's
contents (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows that select the
same position form a *piece*. Each window therefore belongs to exactly one piece, and equal windows
belong to pieces with equal anchors, at the same offset from the anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunegrove.llm.kernels.batches import Array, find_run_bounds, get_text_buffers
from tunegrove.llm.kernels.words import PREFIX_BYTE_MASKS, HASH_MULTIPLIER, lanes, mix64

# Windows processed per chunk, sized so that their ranks fit in the CPU cache.
CHUNK_WINDOWS = 1 << 15


class AnchoredPieces(NamedTuple):
    """Per-piece arrays: text index, start and end in that text, anchor offset, and anchor hash."""

    owners: Array
    starts: Array
    ends: Array
    leads: Array
    anchors: Array


def split_at_anchors(
    texts: pa.Array, min_bytes: int, anchor_bytes: int
) -> AnchoredPieces:
    """Split ``texts`` into pieces, in order. Texts shorter than one window produce no pieces."""
    data, offsets = get_text_buffers(texts)
    ngrams = lanes(data)
    change_points, positions = _choose_anchors(ngrams, min_bytes, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.r_[change_points, offsets, window_ends])
    boundaries = boundaries[find_run_bounds(boundaries)[:-1]]
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    within_text = boundaries[:-1] < window_ends[text_indices]
    text_indices = text_indices[within_text]
    run_starts = boundaries[:-1][within_text]
    run_ends = boundaries[1:][within_text]
    anchor_positions = positions[
        np.searchsorted(change_points, run_starts, side="right") - 1
    ]
    hashes = np.zeros(len(anchor_positions), np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes = mix64(
            hashes
            + (
                ngrams[anchor_positions + offset]
                & PREFIX_BYTE_MASKS[min(8, anchor_bytes - offset)]
            )
        )
    starts = run_starts - offsets[text_indices]
    ends = run_ends + min_bytes - 1 - offsets[text_indices]
    return AnchoredPieces(
        text_indices, starts, ends, anchor_positions - run_starts, hashes.view(np.int64)
    )


def _choose_anchors(
    ngrams: Array, min_bytes: int, anchor_bytes: int
) -> tuple[Array, Array]:
    """Return the window indices where the anchor changes, and the new anchor position at each.

    Among the positions that leave room for an anchor, each window selects the one whose leading
    bytes have the lowest hash. Ties go to the leftmost position.
    """
    num_candidates = min_bytes - anchor_bytes + 1
    num_windows = len(ngrams) - min_bytes + 1
    change_points = [np.zeros(0, np.int64)]
    positions = [np.zeros(0, np.int64)]
    for start in range(0, num_windows, CHUNK_WINDOWS):
        end = min(start + CHUNK_WINDOWS, num_windows) + num_candidates - 1
        hashes = (
            ngrams[start:end] & PREFIX_BYTE_MASKS[min(8, anchor_bytes)]
        ) * HASH_MULTIPLIER
        ranks = (hashes & ~PREFIX_BYTE_MASKS[4]) | np.arange(
            start, end, dtype=np.uint64
        )
        span = 1
        while step := min(span, num_candidates - span):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            span = span + step
        run_starts = find_run_bounds(ranks)[:-1]
        change_points.append(start + run_starts)
        positions.append((ranks[run_starts] & PREFIX_BYTE_MASKS[4]).astype(np.int64))
    change_points = np.concatenate(change_points)
    positions = np.concatenate(positions)
    run_starts = find_run_bounds(positions)[:-1]
    return change_points[run_starts], positions[run_starts]
