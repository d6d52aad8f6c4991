"""Word shingle sets, stored as sorted arrays of 64-bit hashes, and their signatures."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tunegrove.llm.kernels.batches import Array
from tunegrove.llm.kernels.words import HASH_MULTIPLIER, Words, mix64

# Minimum number of hash partitions per set: overall, and per shingle that is allowed to differ.
MIN_PARTS = 32
PARTS_PER_DIFFERENCE = 3


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[Array]:
    """Yield each text's distinct word n-gram hashes. A text that is too short forms one shingle."""
    words = Words.of(texts)
    hashes = words.hashes()
    shingles = _hash_shingles(hashes, shingle_size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            yield _hash_shingles(hashes[start:end], max(1, end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            is_first = np.ones(len(sorted_shingles), bool)
            np.not_equal(sorted_shingles[1:], sorted_shingles[:-1], out=is_first[1:])
            yield sorted_shingles[is_first]


def _hash_shingles(hashes: Array, shingle_size: int) -> Array:
    combined = np.zeros(max(0, len(hashes) - shingle_size + 1), np.uint64)
    for offset in range(shingle_size):
        combined = combined * HASH_MULTIPLIER + hashes[offset : offset + len(combined)]
    return mix64(combined)


def compute_signatures(shingles: Array, rarities: Array, threshold: Fraction) -> Array:
    """Return signatures such that sets with similarity >= ``threshold`` share at least one.

    Two sets are hash-partitioned using the partition count of the smaller one. Each differing
    shingle changes one partition (Deng, Li, Wen and Feng, "An Efficient Partition Based Method
    for Exact Set Similarity Joins", 2015). If both emit signatures for one more partition than can
    differ, rarest first, both include their rarest identical partition. Unrelated sets almost never
    have an identical partition.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def max_differences(size: int) -> int:
        return size * (denominator - numerator) // numerator

    def partition_bits(size: int) -> int:
        return math.ceil(
            math.log2(max(MIN_PARTS, PARTS_PER_DIFFERENCE * max_differences(size)))
        )

    signatures = []
    min_match_size = -(-len(shingles) * numerator // denominator)
    for bits in range(
        partition_bits(min_match_size), partition_bits(len(shingles)) + 1
    ):
        partition_ids = (shingles >> (64 - bits)).view(np.int64)
        hashes = np.arange(1 << bits, 2 << bits, dtype=np.uint64) * HASH_MULTIPLIER
        np.add.at(hashes, partition_ids, shingles)
        order = np.argsort(
            -np.bincount(partition_ids, rarities, len(hashes)), kind="stable"
        )
        signatures.append(hashes[order[: max_differences(len(shingles)) + 1]])
    return np.concatenate(signatures).view(np.int64)
