"""Test that random splits and negative samples are unbiased, complete and reproducible."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import assert_rows_equal, collect_sorted_rows, select
from tunegrove.operators import ordering
from tunegrove.operators.sampling import ArtistPool, is_held_out, sample_negatives
from tunegrove.plans.cover.evaluation import random_guess_baseline
from tunegrove.plans.cover.preparation import plot_holdout_split
from tunegrove.plans.music.evaluation import negative_sample, play_holdout_split
from tunegrove.session import create_small_table

PAIRS_SCHEMA = "user_id bigint, artist_id bigint"


def is_within_sampling_error(count, total_rows, expected_fraction):
    return (
        abs(count - total_rows * expected_fraction) <= 1.5 * math.sqrt(total_rows) + 3
    )


def create_artist_pool(spark, size):
    return ArtistPool.of(spark.range(size).select((col("id") * 10).alias("artist_id")))


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    held_out = collect_sorted_rows(spark.range(5000).where(is_held_out("id", 1)))
    assert_rows_equal(
        spark.range(5000).repartition(7).where(is_held_out("id", 1)), held_out
    )
    assert (
        collect_sorted_rows(spark.range(5000).where(is_held_out("id", 2))) != held_out
    )


def test_play_split_contains_each_event_once(spark, folder):
    split_df = play_holdout_split(spark, folder)
    expected_sql = "SELECT DISTINCT * EXCLUDE (played_at) FROM plays SEMI JOIN reports USING (play_id)"
    assert_rows_equal(split_df.drop("split"), select(folder, expected_sql))
    counts = split_df.rollup("user_id").agg(
        expr("count_if(split = 'holdout')"), F.count("*")
    )
    assert all(
        is_within_sampling_error(held_out, total, 0.1)
        for _, held_out, total in counts.collect()
    )


def test_plot_split_has_expected_proportions(spark, folder):
    split_df = plot_holdout_split(spark, folder)
    plots = select(
        folder, "SELECT DISTINCT plot_id, label FROM plot_values WHERE is_training_plot"
    )
    assert_rows_equal(split_df.drop("split"), plots)
    counts = Counter(row.split for row in split_df.collect())
    for name, fraction in {"fit": 0.81, "validation": 0.09, "test": 0.1}.items():
        assert is_within_sampling_error(counts[name], len(plots), fraction)


def test_random_baseline_counts_and_proportions_are_consistent(spark, folder):
    class_stats = random_guess_baseline(spark, folder).collect()
    assert sorted((row.label, row.total_rows) for row in class_stats) == select(
        folder, "SELECT numbers[55], count(*) FROM cover_rows GROUP BY ALL"
    )
    train_total, test_total = (
        sum(row[column] for row in class_stats)
        for column in ("train_rows", "test_rows")
    )
    expected = sum(row.train_share * row.test_share for row in class_stats)
    for row in class_stats:
        assert row.train_rows + row.test_rows == row.total_rows
        assert is_within_sampling_error(row.test_rows, row.total_rows, 0.1)
        assert (row.train_share, row.test_share) == (
            row.train_rows / train_total,
            row.test_rows / test_total,
        )
        assert row.expected_accuracy == pytest.approx(expected)


def test_each_user_gets_expected_number_of_negatives(spark, folder):
    pool = {artist for (artist,) in select(folder, "FROM artist_pool")}
    positives = defaultdict(set)
    draws = defaultdict(list)
    for user, artist in select(folder, "SELECT user_id, artist_id FROM reports"):
        positives[user].add(artist)
    for user, draw_no, artist in collect_sorted_rows(negative_sample(spark, folder)):
        assert artist in pool and artist not in positives[user]
        draws[user].append(draw_no)
    for user, played_ids in positives.items():
        assert draws[user] == list(
            range(1, min(len(played_ids), len(pool) - len(played_ids)) + 1)
        )


def test_negatives_are_uniform_over_unplayed_artists(spark):
    played_ids = [0, 10, 20, 70, 110]
    positives = create_small_table(
        spark, [(user, a) for user in range(2000) for a in played_ids], PAIRS_SCHEMA
    )
    negatives = sample_negatives(positives, create_artist_pool(spark, 12)).collect()
    sample_counts = Counter(row.artist_id for row in negatives)
    assert set(sample_counts) == set(range(0, 120, 10)) - set(played_ids)
    assert all(
        is_within_sampling_error(count, 10_000, 1 / 7)
        for count in sample_counts.values()
    )


def test_negatives_for_users_who_played_all_or_nearly_all_artists(spark):
    rows = [(1, a) for a in range(0, 60, 10)] + [(2, a) for a in (0, 10, 20, 40, 50)]
    positives = create_small_table(spark, rows, PAIRS_SCHEMA)
    pool = create_artist_pool(spark, 6)
    assert_rows_equal(
        sample_negatives(positives, pool), [(2, draw_no, 30) for draw_no in range(1, 6)]
    )
    assert_rows_equal(
        sample_negatives(positives, pool, limited_tries=True), [(2, 1, 30)]
    )


def test_slicing_skewed_users_does_not_change_negatives(spark, tiny, monkeypatch):
    expected = collect_sorted_rows(negative_sample(spark, tiny))
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 24)
    assert_rows_equal(negative_sample(spark, tiny), expected)
