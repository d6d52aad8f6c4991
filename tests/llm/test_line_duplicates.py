"""Test that line deduplication by edit-distance join matches an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_only_adds_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal
from tunegrove.llm import line_duplicates
from tunegrove.llm.kernels.edit_distance import banded_edit_distance
from tunegrove.llm.line_duplicates import (
    LineMatchSettings,
    remove_repeated_lines,
    find_similar_lines,
)
from tunegrove.llm.queries import deduplicated_lines


def reference_edit_distance(left: str, right: str, max_edits: int) -> int | None:
    if abs(len(left) - len(right)) > max_edits:
        return None
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        if min(row) > max_edits:
            return None
    return row[-1] if row[-1] <= max_edits else None


def add_typos(line: str, seed: int, max_edits: int) -> str:
    """Return ``line`` with up to ``max_edits`` random single-character edits."""
    rng = random.Random(seed)
    for _ in range(max_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", "a", "é"]) + line[pos + rng.randint(0, 1) :]
    return line


def reference_line_dedup(rows, match_settings=LineMatchSettings()):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = text.split("\n") if text else []
        kept_lines = []
        for line in lines:
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(seen_line), len(line)) >= match_settings.min_chars
            )
            distances = (
                reference_edit_distance(line, candidate, match_settings.max_edits)
                for candidate in candidates
            )
            if not line.strip(" \t\v\f\r") or not (line in seen or any(distances)):
                kept_lines.append(line)
            seen.add(line)
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def assert_matches_all_pairs(spark, lines, match_settings):
    first_indices = {
        line: lines.index(line)
        for line in lines
        if len(line) >= match_settings.min_chars
    }
    expected = [
        (first_indices[left], 0, first_indices[right], 0, distance)
        for left, right in combinations(first_indices, 2)
        if (distance := reference_edit_distance(left, right, match_settings.max_edits))
    ]
    assert_rows_equal(
        find_similar_lines(
            create_documents_df(spark, enumerate(lines)), match_settings
        ),
        expected,
    )


@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
@settings(deadline=None, max_examples=1_000)
def test_banded_edit_distance_matches_reference(left, right, limit):
    assert banded_edit_distance(left, right, limit) == reference_edit_distance(
        left, right, limit
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_finds_all_similar_pairs_across_line_lengths(spark, max_edits):
    lines = [
        add_typos(generate_text(n, 40)[:n], n * 9 + i, i % 4)
        for n in range(2, 100)
        for i in range(5)
    ]
    assert_matches_all_pairs(
        spark,
        [line.strip() for line in lines],
        LineMatchSettings(max_edits, min_chars=1),
    )


def test_large_buckets_are_split_and_tiled(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "BUCKET_LINES", 12)
    monkeypatch.setattr(line_duplicates, "REFINEMENTS", 2)
    templated = [
        f"You are visitor number {i * 37} of this little page" for i in range(80)
    ]
    variants = [add_typos(generate_text(0, 8), i, 1 + i % 2) for i in range(80)]
    assert_matches_all_pairs(spark, templated + variants, LineMatchSettings())


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    original_bounded_buckets = line_duplicates._bounded_buckets
    bucket_row_counts = []

    def spy_bounded_buckets(*args):
        bucket_row_counts.append(
            (buckets_df := original_bounded_buckets(*args)).count()
        )
        return buckets_df

    monkeypatch.setattr(line_duplicates, "_bounded_buckets", spy_bounded_buckets)
    rows = [
        (i, f"You are visitor number {i} of this little page") for i in range(4_000)
    ]
    deduped_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert_rows_equal(deduped_df.where("n_removed = 0").select("doc_id"), [(0,)])
    assert bucket_row_counts[0] < 50 * len(rows)


def test_handles_edge_case_rows(odd):
    deduped_df = remove_repeated_lines(odd)
    assert_only_adds_columns(deduped_df, odd, "n_lines", "n_removed")
    actual_df = deduped_df.select("doc_id", "n_lines", "n_removed", "text")
    assert_rows_equal(actual_df, reference_line_dedup(make_edge_case_rows()))


def test_handles_empty_input(no_documents):
    assert remove_repeated_lines(no_documents).isEmpty()


def test_job_matches_reference(spark, tiny):
    assert_rows_equal(
        deduplicated_lines(spark, tiny), reference_line_dedup(read_stored_rows(tiny))
    )
