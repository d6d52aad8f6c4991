"""Pack documents into training sequences using the minimum bin slack heuristic.

Each bin gets the fullest combination of the remaining lengths, found by a bitset subset-sum search
(Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem", 1999).
Pieces of equal length are interchangeable, so the search needs only a length histogram with at most
``capacity`` entries, regardless of corpus size. The resulting plan maps rank ranges of each length
to sequence positions, and Spark ranks the pieces and joins them to it. The packing is therefore
global and independent of how the corpus is partitioned.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tunegrove.llm.bpe import select_encoder_input, encode_batches
from tunegrove.llm.corpus import Corpus, unique_column_name
from tunegrove.llm.kernels.batches import Batches, to_binary_column, sizes_to_offsets
from tunegrove.llm.kernels.word_trie import Vocabulary
from tunegrove.llm.steps import count_and_maybe_broadcast, stored
from tunegrove.operators.ordering import add_global_row_number
from tunegrove.session import create_small_table

MAX_SEQUENCE_LENGTH = 2_048
PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, packed_ids binary"
)
# Pieces ranked ``first`` to ``last`` are assigned to consecutive sequences, ``each`` per sequence.
SLOTS_SCHEMA = "length bigint, first bigint, last bigint, each bigint, sequence_id bigint, offset bigint"


class PackingPattern(NamedTuple):
    """A bin's piece counts by length, and the number of bins that use this pattern."""

    pieces: Counter
    bins: int


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append EOS, and return ``doc_id, piece, start, length, packed_ids``.

    Only documents over ``capacity`` tokens are split, and only the first piece may be partial.
    A null or empty text yields one piece containing just ``eos_token_id``. Duplicate rows and rows
    with a null id get their own pieces. ``packed_ids`` holds little-endian unsigned 32-bit
    integers. Other columns are dropped, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")

    def encode_and_split(batches: Batches) -> Batches:
        for doc_ids, token_ids, offsets in encode_batches(batches, vocabulary):
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(piece_counts)[doc_indices]
            )
            ends = doc_lengths[doc_indices] - capacity * (
                piece_counts[doc_indices] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            ids_with_eos = np.insert(token_ids.astype("<u4"), offsets[1:], eos_token_id)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "packed_ids": to_binary_column(
                        ids_with_eos, sizes_to_offsets(lengths)
                    ),
                }
            )

    return select_encoder_input(documents).mapInArrow(encode_and_split, PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have at least ``doc_id, piece, length``.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned in id order,
    and duplicate rows each get their own position. Lengths must be between 1 and ``capacity``.
    Existing columns with the output names are replaced, and empty input returns no rows.
    """
    key = unique_column_name(pieces, "piece_key")
    corpus = Corpus(_add_surrogate_key(pieces, key), key)
    lengths = corpus.rows.select(col(key).alias("row_id"), "doc_id", "piece", "length")
    return corpus.annotate(
        count_and_maybe_broadcast(_assign_sequence_offsets(lengths, capacity))
    )


@stored
def _add_surrogate_key(pieces: DataFrame, key: str) -> DataFrame:
    return pieces.withColumn(key, monotonically_increasing_id())


@stored
def _assign_sequence_offsets(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return ``row_id, sequence_id, offset``, sorting only lengths and keys, never token data."""
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not length_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    ranked, _ = add_global_row_number(
        pieces, ["length", "doc_id", "piece", "row_id"], "rank", first=0
    )
    slots = create_small_table(
        pieces.sparkSession,
        _generate_slots(length_counts, plan_bins(length_counts, capacity)),
        SLOTS_SCHEMA,
    )
    assigned = ranked.join(broadcast(slots), "length").where(
        "rank BETWEEN first AND last"
    )
    return assigned.selectExpr(
        "row_id",
        "sequence_id + (rank - first) div each AS sequence_id",
        "offset + (rank - first) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into training sequences: ``sequence_id, doc_ids, offsets, packed_ids``."""
    piece = struct("offset", "doc_id", "packed_ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return grouped.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.packed_ids, X'', (ids, more) -> concat(ids, more)) AS packed_ids",
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a bin-packing plan that covers every piece in ``length_counts``.

    Seeding each bin with the longest piece saves the short ones for filling gaps
    (Fleszar and Hindi, "New Heuristics for One-Dimensional Bin-Packing", 2002). If that misses the
    lower bound, the search is rerun without seeding and the plan with fewer bins is returned.
    """
    total_tokens = sum(length * count for length, count in length_counts.items())
    num_large_pieces = sum(
        count for length, count in length_counts.items() if 2 * length > capacity
    )
    plans = [list(_fill_bins(length_counts, capacity, longest_first=True))]
    if _count_bins(plans[0]) > max(-(-total_tokens // capacity), num_large_pieces):
        plans.append(list(_fill_bins(length_counts, capacity, longest_first=False)))
    return min(plans, key=_count_bins)


def _count_bins(plan: list[PackingPattern]) -> int:
    return sum(pattern.bins for pattern in plan)


def _fill_bins(
    length_counts: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[PackingPattern]:
    """Yield packing patterns. Each stays the best fit while its pieces last, so it is reused."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        seed_lengths = [longest] if longest_first else []
        remaining[longest] -= len(seed_lengths)
        pieces = Counter(
            seed_lengths + solve_subset_sum(remaining, capacity - sum(seed_lengths))
        )
        remaining[longest] += len(seed_lengths)
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pieces.items()
        )
        for length, per_bin in pieces.items():
            remaining[length] -= per_bin * num_bins
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(pieces, num_bins)


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the available lengths with the largest sum up to ``max_sum``, preferring earlier ones.

    Bit ``s`` of ``reachable`` is set if a subset of the pieces tried so far sums to ``s``.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in (length for length in length_counts if length <= max_sum):
        for _ in range(min(length_counts[length], max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    remaining_sum = reachable.bit_length() - 1
    selected = []
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> remaining_sum) & 1:
            selected.append(length)
            remaining_sum -= length
    return selected[::-1]


def _generate_slots(
    length_counts: Mapping[int, int], plan: list[PackingPattern]
) -> Iterator[tuple]:
    """Yield ``SLOTS_SCHEMA`` rows. The row count is bounded by capacity, not by the piece count.

    Each pattern leaves one of its lengths with fewer pieces than a bin can hold.
    """
    lengths = sorted(length_counts)
    next_rank = dict(
        zip(
            lengths,
            sizes_to_offsets([length_counts[length] for length in lengths]).tolist(),
        )
    )
    sequence_id = 0
    for pieces, num_bins in plan:
        offset = 0
        for length, per_bin in pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += per_bin * num_bins
            yield length, first_rank, next_rank[
                length
            ] - 1, per_bin, sequence_id, offset
            offset += per_bin * length
        sequence_id += num_bins
