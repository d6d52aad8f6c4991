"""Test suffix-array repeat detection over anchored chunks against brute-force window counting."""

from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_only_adds_columns,
    create_documents_df,
    make_edge_case_rows,
    get_parts_outside_spans,
    generate_text,
    reference_repeated_spans,
    replace_random_words,
    read_stored_rows,
)
from tests.support import assert_rows_equal
from tunegrove.llm import repeats
from tunegrove.llm.kernels.anchors import split_at_anchors
from tunegrove.llm.kernels.suffix_array import find_maximal_repeats
from tunegrove.llm.queries import repeated_passages
from tunegrove.llm.repeats import mark_repeats, remove_repeats, find_repeat_groups

SPANS_EXPR = "transform(spans, span -> array(span.start, span.end))"


def assert_marked_spans(df, rows, min_bytes):
    expected_spans = reference_repeated_spans([text for _, text in rows], min_bytes)
    marked_df = mark_repeats(df, min_bytes)
    assert_only_adds_columns(marked_df, df, "spans", "remainder")
    assert_rows_equal(
        marked_df.selectExpr("doc_id", SPANS_EXPR, "remainder"),
        [
            (i, spans, b"".join(get_parts_outside_spans(text, spans)))
            for (i, text), spans in zip(rows, expected_spans)
        ],
    )


@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 24),
    st.integers(1, 24),
)
@settings(deadline=None)
def test_each_window_is_in_one_chunk_and_equal_windows_share_an_anchor(
    texts, size_a, size_b
):
    window_size = max(size_a, size_b)
    anchor_bytes = min(size_a, size_b)
    positions, anchor_by_window = [], {}
    chunks = split_at_anchors(pa.array(texts, pa.string()), window_size, anchor_bytes)
    for doc_idx, start, end, anchor_offset, anchor in zip(*chunks):
        for offset in range(start, end - window_size + 1):
            positions.append((doc_idx, offset))
            window_anchor = start + anchor_offset - offset, anchor
            assert (
                anchor_by_window.setdefault(
                    texts[doc_idx][offset : offset + window_size], window_anchor
                )
                == window_anchor
            )
    assert positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)), max_size=7
    )
)
@settings(deadline=None)
def test_maximal_repeats_and_occurrences_match_brute_force(contexts):
    chunks = [(f"{left}#{right}".encode(), len(left)) for left, right in contexts]
    occurrences = {}
    for chunk_idx, (text, anchor_offset) in enumerate(chunks):
        for start in range(anchor_offset + 1):
            for end in range(max(anchor_offset + 1, start + 3), len(text) + 1):
                adjacent_bytes = (
                    text[:start][-1:] or chunk_idx,
                    text[end : end + 1] or chunk_idx,
                )
                occurrences.setdefault(text[start:end], {})[
                    chunk_idx, start
                ] = adjacent_bytes
    expected = [
        (len(repeat), sorted(positions))
        for repeat, positions in occurrences.items()
        if all(len(set(side)) > 1 for side in zip(*positions.values()))
    ]
    actual = [
        (length, sorted(suffix[1:] for suffix in suffixes[first:end]))
        for suffixes, intervals in find_maximal_repeats(chunks, 3)
        for length, first, end in intervals
    ]
    assert sorted(actual) == sorted(expected)


def test_marks_repeats_in_edge_case_rows(odd):
    assert_marked_spans(odd, make_edge_case_rows(), 200)


def test_oversized_buckets_are_reprocessed(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_PIECES", 4)
    passage = generate_text(0, 12)
    texts = [
        f"{generate_text(i, 3)} {replace_random_words(passage, i, i % 2)} {generate_text(i % 9, 3)}"
        for i in range(40)
    ]
    rows = list(enumerate([*texts, "z" * 90, passage[:29], passage[29:]]))
    assert_marked_spans(create_documents_df(spark, rows), rows, 30)


def test_groups_contain_all_occurrences_of_maximal_repeats(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 50)
    rows = [
        (1, f"a{passage}b"),
        (2, f"cc{passage}d{other_passage}"),
        (3, passage),
        (4, f"{other_passage}e"),
    ]
    size = len(passage.encode())
    other_size = len(other_passage.encode())
    groups_df = find_repeat_groups(create_documents_df(spark, rows))
    assert groups_df.select("group_id").distinct().count() == 2
    assert_rows_equal(
        groups_df.drop("group_id"),
        [(size, 3, 1, 1), (size, 3, 2, 2), (size, 3, 3, 0)]
        + [(other_size, 2, 2, size + 3), (other_size, 2, 4, 0)],
    )


def test_removal_leaves_no_partial_utf8_characters(spark):
    df = create_documents_df(
        spark, [(1, "x 0123456789é y"), (2, "z:0123456789è"), (3, None)]
    )
    cleaned_df = remove_repeats(df, min_bytes=8)
    assert cleaned_df.dtypes == df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(1, "x  y"), (2, "z:"), (3, None)]
    )


def test_empty_input(no_documents):
    assert mark_repeats(no_documents).isEmpty()


def test_repeated_passages_job_matches_reference(spark, tiny):
    rows = read_stored_rows(tiny)
    expected = []
    for (doc_id, text), spans in zip(
        rows, reference_repeated_spans([text for _, text in rows], 200)
    ):
        size = len(text.encode())
        remainder = b"".join(get_parts_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(remainder),
                len(spans),
                sha256(remainder).hexdigest(),
            )
        )
    assert_rows_equal(repeated_passages(spark, tiny), expected)
