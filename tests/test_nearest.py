"""Test that pruned top-k search matches brute-force scoring of every pair."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, brute_force_top_k
from tunegrove.operators import directions, kernels, nearest
from tunegrove.operators.cells import (
    Cells,
    CellIndex,
    fit_centroids,
    find_nearest_centroids,
)
from tunegrove.operators.factors import FactorModel
from tunegrove.session import create_small_table


def random_vectors(rng, count, dim, spread=0.3):
    """Return random vectors keyed by shuffled ids. About a third are duplicates; some are zero."""
    vectors = rng.normal(size=(count, dim))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(sigma=spread, size=(count, 1))
    vectors[rng.random(count) < 1 / 3] = vectors[0]
    vectors[rng.random(count) < 0.03] = 0
    return dict(zip((rng.permutation(count) * 3 - 50).tolist(), vectors))


def create_vectors_df(spark, vectors, id_col="id"):
    rows = [(vector_id, vector.tolist()) for vector_id, vector in vectors.items()]
    return create_small_table(spark, rows, f"{id_col} bigint, features array<double>")


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.sampled_from([1, 4, 60, 1500]),
    size=st.integers(1, 12),
    k=st.integers(1, 7),
    spread=st.sampled_from([0.0, 0.3, 15.0]),
    barred_share=st.sampled_from([0.0, 0.02, 0.7, 1.0]),
)
def test_in_memory_top_k_matches_brute_force(
    seed, count, size, k, spread, barred_share
):
    rng = np.random.default_rng(seed)
    candidates = random_vectors(rng, count, size, spread)
    queries = np.array(
        [*random_vectors(rng, 12, size, spread).values(), np.zeros(size)]
    )
    ids = np.array(list(candidates))
    excluded_rows, excluded_cols = np.nonzero(
        rng.random((len(queries), count)) < barred_share
    )
    index = kernels.Shelf.of(ids, np.array(list(candidates.values())))
    match_ids, scores = index.best(
        queries,
        np.full(len(queries), -np.inf),
        excluded_rows,
        ids[excluded_cols],
        k,
        None,
    )
    assert [
        (row, rank + 1, match_ids[row, rank], scores[row, rank])
        for row, rank in zip(*np.nonzero(scores > -np.inf))
    ] == list(
        brute_force_top_k(
            dict(enumerate(queries)),
            candidates,
            k,
            set(zip(excluded_rows, ids[excluded_cols])),
        )
    )


@pytest.fixture(params=["head only", "head and tail"])
def layout(request, monkeypatch):
    if request.param == "head and tail":
        overrides = {
            "HEAD_ROWS": 20,
            "SMALLEST_IDS": 6,
            "PACK_ROWS": 30,
            "VISITOR_ROWS": 50,
        }
        for name, value in (overrides | {"WHOLE_HEAD_VALUES": 0}).items():
            monkeypatch.setattr(nearest, name, value)


def test_search_skips_excluded_pairs(spark, layout):
    rng = np.random.default_rng(6)
    queries, candidates = random_vectors(rng, 150, 4), random_vectors(rng, 700, 4)
    queries |= {9000: np.zeros(4), 9001: np.ones(4), 9002: np.ones(4)}
    excluded = {
        (query, match)
        for query, _, match, _ in brute_force_top_k(queries, candidates, 9)
    }
    excluded |= {(9001, match) for match in candidates} | {
        (9002, m) for m in list(candidates)[2:]
    }
    excluded_df = create_small_table(
        spark, [*excluded, *excluded, (9000, 10**9)], "query bigint, match bigint"
    )
    actual = nearest.TopKSearch(5, 4).run(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, candidates),
        excluded_df,
    )
    assert_rows_equal(actual, brute_force_top_k(queries, candidates, 5, excluded))


@pytest.mark.parametrize(
    "cell_rows, rack_rows", [(16, 10_000), (16, 90), (2, 90), (700, 90)]
)
def test_cosine_neighbors_match_brute_force(spark, monkeypatch, cell_rows, rack_rows):
    overrides = {"CELL_ROWS": cell_rows, "RACK_ROWS": rack_rows, "VISITOR_ROWS": 300}
    for name, value in overrides.items():
        monkeypatch.setattr(directions, name, value)
    all_vectors = random_vectors(np.random.default_rng(7), 800, 5, spread=0)
    vectors = {key: vector for key, vector in all_vectors.items() if vector.any()}
    actual = directions.find_cosine_neighbors(
        create_vectors_df(spark, vectors), k=3, size=5, decimals=9
    )
    assert_rows_equal(
        actual,
        brute_force_top_k(vectors, vectors, 3, {(key, key) for key in vectors}, 9),
    )


def test_fraction_of_pairs_scored_decreases_with_catalogue_size():
    def compute_scored_fraction(count):
        vectors = np.random.default_rng(count).normal(size=(count, 10))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        centroids = fit_centroids(vectors[: count // 16], count // 256)
        cell_ids, cosines = find_nearest_centroids(vectors, centroids)
        cell_stats = [
            (c, (cell_ids == c).sum(), cosines[cell_ids == c].min())
            for c in np.unique(cell_ids)
        ]
        index = CellIndex(
            Cells.measured(centroids, cell_stats, count),
            np.arange(count),
            vectors,
            cell_ids,
        )
        index.best(
            np.arange(500), vectors[:500], cell_ids[:500], np.full(500, -np.inf), 5, 9
        )
        return index.scored / (500 * count)

    assert compute_scored_fraction(100_000) < compute_scored_fraction(10_000) / 2


def test_search_handles_all_negative_scores(spark, layout):
    vectors = random_vectors(np.random.default_rng(8), 200, 3)
    candidates = {key: np.abs(vector) + 0.1 for key, vector in vectors.items()}
    queries = {key: -vector for key, vector in candidates.items()}
    actual = nearest.TopKSearch(4, 3).run(
        create_vectors_df(spark, queries), create_vectors_df(spark, candidates)
    )
    assert_rows_equal(actual, brute_force_top_k(queries, candidates, 4))


@pytest.mark.parametrize("spread, most_kept", [(0.3, 0.25), (0.0, 1.0)])
def test_candidate_pruning_preserves_recall_regardless_of_vector_norms(
    spark, spread, most_kept
):
    rng = np.random.default_rng(9)
    users, artists = (random_vectors(rng, 3000, 6, spread) for _ in range(2))
    model = FactorModel(
        create_vectors_df(spark, users, "user_id"),
        create_vectors_df(spark, artists, "artist_id"),
        6,
    )
    pruned_model = model.shortlisted(k=5, recall=0.98)
    kth_scores = {
        user: score
        for user, rank, _, score in brute_force_top_k(users, artists, 5)
        if rank == 5
    }
    rows = pruned_model.top_artists(5).collect()
    assert len(rows) == 5 * len(users)
    assert np.mean([row.score >= kth_scores[row.user_id] for row in rows]) > 0.95
    assert pruned_model.artists.select(
        "features"
    ).distinct().count() <= most_kept * len(artists)


def test_high_score_threshold_prunes_shards_without_losing_matches():
    vectors = np.random.default_rng(5).normal(size=(3_000, 10))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = fit_centroids(vectors, 24)
    cell_ids, cosines = find_nearest_centroids(vectors, centroids)
    cell_stats = [
        (c, (cell_ids == c).sum(), cosines[cell_ids == c].min())
        for c in np.unique(cell_ids)
    ]
    cells = Cells.measured(centroids, cell_stats, 500)
    shard_ids = cells.rack_of(cell_ids, np.arange(len(cell_ids)))
    for threshold in (0.7, 0.9, 0.999):
        probe_mask = np.zeros((len(vectors), cells.rack_count), bool)
        for pairs in cells.racks_in_reach(vectors, np.full(len(vectors), threshold)):
            probe_mask[pairs] = True
        queries, matches = np.nonzero(vectors @ vectors.T >= threshold)
        assert probe_mask[queries, shard_ids[matches]].all()
    assert probe_mask.sum(axis=1).mean() < 2
