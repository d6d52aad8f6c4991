"""Test ALS models against a direct NumPy solution of the normal equations."""

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_one_side_is_solved,
    assert_rows_equal,
    brute_force_top_k,
    get_final_adaptive_plan,
    collect_sorted_rows,
    select,
    solve_reference_factors,
)
from tunegrove.operators import als
from tunegrove.operators.least_squares import LeastSquares
from tunegrove.plans.music.serving import factor_top_artists
from tunegrove.session import create_small_table
from tunegrove.sources.scratch import IterationStateStore
from tunegrove.streaming.music import stream_recommendations

PLAYS_SCHEMA = "user_id bigint, artist_id bigint, play_count int"


def load_report_rows(folder):
    return select(folder, "SELECT user_id, artist_id, play_count FROM reports")


def to_vector_dict(rows):
    return {key: np.array(vector) for key, vector in rows}


def expected_fold_in(folder):
    """Return the expected fold-in user factors, stored artist factors and plays of those artists.

    Only users with a positive play count for an artist in the stored model get factors.
    """
    artist_factors = to_vector_dict(select(folder, "FROM artist_factors"))
    plays = [play for play in load_report_rows(folder) if play[1] in artist_factors]
    eligible_users = {user for user, _, count in plays if count > 0}
    user_factors = {
        user: x
        for user, x in solve_reference_factors(plays, artist_factors).items()
        if user in eligible_users
    }
    return user_factors, artist_factors, plays


def test_streaming_recommendations_match_batch_reference(spark, folder):
    user_factors, artist_factors, _ = expected_fold_in(folder)
    expected = brute_force_top_k(user_factors, artist_factors, 5, decimals=9)
    assert_rows_equal(stream_recommendations(spark, folder), expected, tolerance=2e-9)


def assert_small_fit_is_solved(spark, plays, solver):
    trainer = als.AlsTrainer(create_small_table(spark, plays, PLAYS_SCHEMA), solver)
    model = trainer.fit(replace(als.TUNED_SETTINGS, iterations=2))
    user_factors = to_vector_dict(collect_sorted_rows(model.users))
    artist_factors = to_vector_dict(collect_sorted_rows(model.artists))
    assert_one_side_is_solved(plays, user_factors, artist_factors)
    assert user_factors[plays[0][0]] @ artist_factors[1] > 0.5


def test_64_bit_ids_are_accepted_by_sums_solver_and_rejected_by_mllib(spark):
    plays = [(2**40, 1, 3), (2**40, -(2**50), 1), (5, 1, 2)]
    assert_small_fit_is_solved(spark, plays, als.SUMS)
    with pytest.raises(ValueError, match="beyond 32 bits"):
        als.AlsTrainer(create_small_table(spark, plays, PLAYS_SCHEMA), als.MLLIB)


def test_singular_matrix_is_logged_and_training_continues(spark, caplog):
    assert_small_fit_is_solved(spark, [(1, 1, 3), (1, 2, 0), (2, 1, -1)], als.MLLIB)
    assert "singular matrix" in caplog.text


def test_blocks_are_balanced_under_skew_and_iterations_shuffle_only_messages(
    spark, monkeypatch
):
    plays = [(0, n, 1) for n in range(1_000)] + [
        (1 + n // 5, n % 1_000, 1) for n in range(2_000)
    ]
    original_alternate = als._alternate
    original_store = IterationStateStore.store
    block_sizes = []
    plans = []

    def record_block_sizes(user_blocks, artist_blocks, *args):
        block_sizes.extend(
            [len(block.packet) for block in blocks.collect()]
            for blocks in (user_blocks, artist_blocks)
        )
        return original_alternate(user_blocks, artist_blocks, *args)

    monkeypatch.setattr(als, "task_count", lambda *_, **__: 8)
    monkeypatch.setattr(als, "_alternate", record_block_sizes)
    monkeypatch.setattr(als, "ITERATIONS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(
        IterationStateStore,
        "store",
        lambda self, messages_df: plans.append(get_final_adaptive_plan(messages_df))
        or original_store(self, messages_df),
    )
    als.AlsTrainer(create_small_table(spark, plays, PLAYS_SCHEMA), als.SUMS).fit(
        replace(als.QUICK_SETTINGS, iterations=2)
    )
    assert all(max(sizes) < 1.5 * np.mean(sizes) for sizes in block_sizes)
    no_shuffle_pattern = (
        r"CoGroupsInArrow.*\n.*Sort.*\n(.*Project.*\n)?.*TableCacheQueryStage"
    )
    assert re.search(no_shuffle_pattern, plans[0])


@pytest.mark.parametrize("solver", [als.MLLIB, als.SUMS])
def test_fit_cleans_up_cached_rdds_and_checkpoints(spark, tiny, solver):
    def get_persisted_resources():
        checkpoints = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob(
            "rdd-*"
        )
        return {*spark.sparkContext._jsc.getPersistentRDDs(), *checkpoints}

    trainer = als.AlsTrainer(
        create_small_table(spark, load_report_rows(tiny), PLAYS_SCHEMA), solver
    )
    resources_before = get_persisted_resources()
    model = trainer.fit(als.QUICK_SETTINGS)
    assert get_persisted_resources() <= resources_before
    assert model.top_artists(2).count() == 2 * len(
        {play[0] for play in load_report_rows(tiny)}
    )


def test_blocks_sharing_messages_match_reference_and_clean_up_shuffle_files(
    spark, monkeypatch
):
    plays = [(0, n, 1 + n % 3) for n in range(120)]
    plays += [(1 + n % 170, n * n % 131, n % 7 - 1) for n in range(900)]
    rng = np.random.default_rng(1)
    artist_factors = {artist: rng.normal(size=10) for _, artist, _ in plays}
    initial_factors = [
        (artist, vector.tolist()) for artist, vector in artist_factors.items()
    ]
    initial_factors = create_small_table(
        spark, initial_factors, "artist_id bigint, features array<double>"
    )
    for _ in range(4):
        user_factors = solve_reference_factors(plays, artist_factors)
        artist_factors = solve_reference_factors(
            [(artist, user, count) for user, artist, count in plays], user_factors
        )

    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = list(disk_manager.localDirsString())
    original_store = IterationStateStore.store
    shuffle_snapshots = []

    def store_and_record_shuffle_files(self, messages_df):
        stored_df = original_store(self, messages_df)
        shuffle_snapshots.append(
            {
                file
                for local_dir in local_dirs
                for file in Path(local_dir).glob("*/shuffle_*.data")
            }
        )
        return stored_df

    monkeypatch.setattr(als, "task_count", lambda *_, **__: 6)
    monkeypatch.setattr(als, "SHARED_MAIL_PAIRS", 0)
    monkeypatch.setattr(als, "ITERATIONS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(IterationStateStore, "store", store_and_record_shuffle_files)
    model = als.train_warm_start(
        create_small_table(spark, plays, PLAYS_SCHEMA),
        initial_factors,
        replace(als.TUNED_SETTINGS, iterations=4),
    )
    for factors_df, expected_factors in (
        (model.users, user_factors),
        (model.artists, artist_factors),
    ):
        assert_rows_equal(
            factors_df,
            [(key, x.tolist()) for key, x in expected_factors.items()],
            tolerance=1e-8,
        )
    second_iteration_files = shuffle_snapshots[1] - shuffle_snapshots[0]
    assert len({file.name.split("_")[1] for file in second_iteration_files}) == 2
    assert not second_iteration_files & shuffle_snapshots[2]


def test_compact_solver_approximates_exact_model(spark):
    plays_df = create_small_table(
        spark, [(n % 70, n * n % 131, n % 7 - 1) for n in range(900)], PLAYS_SCHEMA
    )
    exact_model, compact_model = (
        als.AlsTrainer(plays_df, solver).fit(SHORT_RUN_SETTINGS)
        for solver in (als.SUMS, als.COMPACT)
    )
    assert_rows_equal(
        compact_model.artists, collect_sorted_rows(exact_model.artists), tolerance=1e-4
    )


SHORT_RUN_SETTINGS = replace(als.TUNED_SETTINGS, iterations=2)


def test_only_hot_keys_are_preaggregated_before_shuffle(spark):
    plays = [(0, 2, [1.0, 2.0])] * 50 + [(1, 2, [1.0, 2.0]), (2, -1, [3.0, 1.0])]
    plays_df = create_small_table(
        spark, plays, "user_id bigint, play_count int, features array<float>"
    )
    least_squares = LeastSquares(2, 1.0, 1.0)
    single_play_sums = [1.0, 1.0, 3.0, 6.0, 2.0, 4.0, 8.0]
    preaggregated_df = least_squares._fold_frequent(plays_df, "user_id").selectExpr(
        "user_id", "sums IS NULL"
    )
    assert_rows_equal(preaggregated_df, [(0, False), (1, True), (2, True)])
    expected = [
        (0, [50 * x for x in single_play_sums]),
        (1, single_play_sums),
        (2, [1.0, 0.0, 0.0, 0.0, 9.0, 3.0, 1.0]),
    ]
    assert_rows_equal(least_squares.total_sums(plays_df, "user_id"), expected)
