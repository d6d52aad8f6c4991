"""Test that packing assigns each piece once, leaves no gaps and uses a near-minimal sequence count."""

import math
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    reference_token_ids,
    needs_tokenizer,
    make_edge_case_rows,
    read_stored_rows,
    get_cached_vocabulary,
)
from tests.support import assert_rows_equal
from tunegrove.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    solve_subset_sum,
    pack,
    plan_bins,
)
from tunegrove.llm.queries import packed_pieces
from tunegrove.session import create_small_table


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def get_validated_sequence_sizes(packed_rows) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


def best_fit_decreasing(lengths, capacity) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if remaining is not None:
            remaining_capacities.remove(remaining)
        remaining_capacities.append((remaining or capacity) - length)
    return len(remaining_capacities)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
@settings(deadline=None)
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    sums = (sum(subset) for size in range(10) for subset in combinations(lengths, size))
    assert sum(selected) == max(total for total in sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


def test_plan_outperforms_best_fit_and_stays_compact_at_scale():
    lengths = np.random.default_rng(0).integers(20, 51, 600).tolist()
    plan = plan_bins(Counter(lengths), 100)
    assert sum(pattern.bins for pattern in plan) < best_fit_decreasing(lengths, 100)
    scaled_counts = {
        length: count * 10**9 for length, count in Counter(lengths).items()
    }
    plan, packed_counts = plan_bins(scaled_counts, 100), Counter()
    for pieces, n_bins in plan:
        packed_counts += {
            length: count_per_bin * n_bins for length, count_per_bin in pieces.items()
        }
    assert packed_counts == scaled_counts and len(plan) < 100


@needs_tokenizer
def test_handles_edge_case_rows(odd):
    packed_df = pack(
        tokenize_into_pieces(odd, get_cached_vocabulary(), 64).selectExpr(
            "*", "1 offset", "2 piece_key"
        ),
        64,
    )
    columns = ["doc_id", "piece", "start", "length", "packed_ids"]
    assert_rows_equal(
        packed_df.select(columns), expected_pieces(make_edge_case_rows(), 64)
    )
    packed_rows = packed_df.collect()
    assert max(get_validated_sequence_sizes(packed_rows)) == 64
    sequences = {
        row.sequence_id: row.packed_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.packed_ids)


def test_rejects_piece_exceeding_capacity(spark):
    pieces_df = create_small_table(
        spark, [(1, 0, 11)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(pieces_df, 10)


@needs_tokenizer
def test_handles_empty_input(no_documents):
    assert pack(tokenize_into_pieces(no_documents, get_cached_vocabulary())).isEmpty()


@needs_tokenizer
def test_job_sequence_count_is_near_lower_bound(spark, small):
    packed_df = packed_pieces(spark, small)
    expected = [
        (*row[:4], crc32(row[4]))
        for row in expected_pieces(read_stored_rows(small), 2_048)
    ]
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sizes = get_validated_sequence_sizes(packed_df.collect())
    assert max(sizes) == 2_048
    assert len(sizes) <= math.ceil(sum(sizes) / 2_048) + 1
