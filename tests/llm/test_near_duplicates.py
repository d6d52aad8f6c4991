"""Test that the metric-space similarity join matches an all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    assert_only_adds_columns,
    reference_components,
    create_documents_df,
    reference_similar_pairs,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    reference_shingles,
)
from tests.support import assert_rows_equal
from tunegrove.llm import near_duplicates
from tunegrove.llm.kernels.metric_join import SetSpace
from tunegrove.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    mark_near_duplicates,
    similarity_join,
)
from tunegrove.operators.ordering import max_group_size


def expected_components(rows, similarity):
    shingle_sets = [reference_shingles(text, similarity.width) for _, text in rows]
    components = reference_components(
        len(rows), reference_similar_pairs(shingle_sets, str(similarity.threshold))
    )
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        ids = {rows[i][0] for i in component} - {None}
        yield doc_id, len(shingles), min(ids, default=None)


@pytest.fixture
def clusters(monkeypatch):
    """Return one dense and three small clusters, forced into a region too large for a single task."""

    def assign_single_region(profiles_df):
        distinct_df = profiles_df.where("row_id = class_id")
        return distinct_df.selectExpr("0L AS region", "row_id", "1L AS weight")

    monkeypatch.setattr(near_duplicates, "_first_regions", assign_single_region)
    monkeypatch.setattr(near_duplicates, "REGION_SHINGLES", 30)
    base_texts = [generate_text(0, 80)] * 50 + [
        generate_text(1 + i % 3, 80) for i in range(36)
    ]
    return [
        (i, replace_random_words(text, i, 1 + i % 3))
        for i, text in enumerate(base_texts)
    ]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.9", "1"])
def test_region_join_matches_reference(threshold):
    rng = np.random.default_rng(1)
    starts = np.r_[rng.integers(60, size=120), rng.integers(4, size=80) * 100]
    sets = [frozenset(range(start, start + rng.integers(36, 42))) for start in starts]
    elements = np.array(
        [element for element_set in sets for element in element_set], np.uint64
    )
    space = SetSpace(
        elements,
        np.array([len(element_set) for element_set in sets]),
        Fraction(threshold),
    )
    all_indices = np.arange(len(sets))
    expected = reference_similar_pairs(sets, threshold)
    assert (
        sorted({tuple(sorted(pair)) for pair in space.links(all_indices)}) == expected
    )
    spanning_edges = list(space.links(all_indices, all_indices.copy()))
    assert len(spanning_edges) < len(sets)
    assert reference_components(len(sets), spanning_edges) == reference_components(
        len(sets), expected
    )


def test_handles_edge_case_rows(odd):
    marked_df = mark_near_duplicates(odd)
    assert_only_adds_columns(marked_df, odd, "n_shingles", "component_id")
    actual_df = marked_df.select("doc_id", "n_shingles", "component_id")
    assert_rows_equal(
        actual_df, expected_components(make_edge_case_rows(), SimilaritySettings())
    )


def test_deduplicates_transitive_matches_at_exact_threshold(spark):
    rows = [(i, " ".join(map(str, range(i, i + 9)))) for i in [*range(12), 13]]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(
        docs_df, SimilaritySettings(width=1, threshold=0.8)
    )
    assert deduped_df.schema == docs_df.schema
    assert_rows_equal(deduped_df.select("doc_id"), [(0,), (13,)])


def test_large_regions_preserve_connected_components(spark, clusters):
    similarity = SimilaritySettings(width=3, threshold=0.8)
    marked_df = mark_near_duplicates(create_documents_df(spark, clusters), similarity)
    actual_df = marked_df.select("doc_id", "n_shingles", "component_id")
    assert_rows_equal(actual_df, expected_components(clusters, similarity))


def test_large_regions_preserve_all_similar_pairs(spark, clusters):
    shingle_sets = [reference_shingles(text, 3) for _, text in clusters]
    duplicate_row = (len(clusters), clusters[0][1])
    members_df, edges_df = similarity_join(
        create_documents_df(spark, [*clusters, duplicate_row]),
        SimilaritySettings(3, 0.8),
    )
    assert_rows_equal(
        members_df.where("doc_id != class_id"),
        [(duplicate_row[0], len(shingle_sets[0]), 0)],
    )
    assert_rows_equal(edges_df, reference_similar_pairs(shingle_sets, "0.8"))


def test_shared_passage_does_not_skew_regions(spark):
    passage = generate_text(0, 60)
    rows = [(i, f"{passage} {generate_text(i, 40)}") for i in range(1, 200)]
    texts_df = create_documents_df(spark, rows).selectExpr("doc_id AS row_id", "text")
    profiles_df = near_duplicates._build_profiles(texts_df, SimilaritySettings())
    assert max_group_size(near_duplicates._first_regions(profiles_df), "region") < 10


def test_handles_empty_input(no_documents):
    assert mark_near_duplicates(no_documents).isEmpty()
