"""Byte string hashing and comparison, and vectorized word splitting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunegrove.llm.kernels.batches import Array, sizes_to_offsets, get_text_buffers

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Masks that keep the first 0 to 8 bytes of a little-endian uint64.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: Array) -> Array:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lanes(data: Array) -> Array:
    """Return the 8-byte window at each offset of ``data`` as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def common_prefix(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


class Words(NamedTuple):
    """The words of a batch of texts, split on ASCII whitespace, with A-Z lowercased.

    The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.
    """

    lanes: Array
    starts: Array
    lengths: Array
    bounds: Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = get_text_buffers(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        is_upper = (data >= ord("A")) & (data <= ord("Z"))
        lowercased = data + is_upper * np.uint8(ord("a") - ord("A"))
        return cls(lanes(lowercased), starts, lengths, np.searchsorted(starts, offsets))

    def hashes(self) -> Array:
        """Return a 64-bit hash of all bytes of each word."""
        sums = (
            mix64(self._read(self.starts, self.lengths))
            + self.lengths.astype(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        first_idx = sizes_to_offsets(chunk_counts)[:-1]
        word_idx = np.repeat(long_words, chunk_counts)
        offsets = 8 * (
            1 + np.arange(len(word_idx)) - np.repeat(first_idx, chunk_counts)
        )
        chunks = self._read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        sums[long_words] += np.add.reduceat(
            mix64(mix64(chunks) + offsets.astype(np.uint64) * HASH_MULTIPLIER),
            first_idx,
        )
        return mix64(sums)

    def outlines(self) -> Array:
        """Return a hash of the first two and last two bytes of each word."""
        sizes = np.minimum(self.lengths, 2)
        suffixes = self._read(self.starts + self.lengths - sizes, sizes)
        return mix64(self._read(self.starts, sizes) | (suffixes << 16))

    def _read(self, starts: Array, sizes: Array) -> Array:
        return self.lanes[starts] & PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
