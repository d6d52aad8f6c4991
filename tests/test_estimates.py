"""Test that approximate jobs stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from tests.support import collect_sorted_rows, select
from tunegrove.plans.cover.preparation import approx_measure_bins
from tunegrove.plans.music.listening_stats import (
    PERMILLES,
    approx_artist_listeners,
    approx_play_count_quantiles,
)
from tunegrove.plans.music.serving import approx_top_artists


def assert_within_rank_error(value, sorted_values, quantile, rank_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_listener_counts_are_within_tolerance(spark, folder):
    exact_rows = select(
        folder,
        """SELECT artist_id, count(*), count(DISTINCT user_id) FILTER (play_id IS NULL),
                  count(DISTINCT user_id) FILTER (play_id IS NOT NULL), count(DISTINCT user_id)
           FROM (FROM history UNION ALL BY NAME FROM reports) GROUP BY artist_id""",
    )
    approx_rows = collect_sorted_rows(approx_artist_listeners(spark, folder))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, exact in zip(approx_row[2:], exact_row[2:]):
            assert abs(estimate - exact) <= 0.05 * exact + 2 and (estimate == 0) == (
                exact == 0
            )


def test_play_count_quantiles_are_within_rank_error(spark, folder):
    counts_by_level = dict(
        select(
            folder,
            """SELECT level, list(CAST(plays AS BIGINT) ORDER BY plays) FROM (
                   SELECT 'line' AS level, play_count AS plays FROM history
                   UNION ALL SELECT 'user', sum(play_count) FROM history GROUP BY user_id
                   UNION ALL SELECT 'artist', score FROM popularity
               ) GROUP BY level""",
        )
    )
    rows = collect_sorted_rows(approx_play_count_quantiles(spark, folder))
    assert [row[:3] for row in rows] == [
        (level, permille, len(values))
        for level, values in counts_by_level.items()
        for permille in PERMILLES
    ]
    for level, permille, _, play_count in rows:
        assert_within_rank_error(
            play_count, counts_by_level[level], permille / 1000, 0.0005
        )


def test_feature_bin_boundaries_are_within_rank_error(spark, folder):
    values_by_feature = dict(
        select(
            folder,
            """SELECT column_name, list(number ORDER BY number) FROM plot_values
               WHERE field_no < 10 AND number IS NOT NULL GROUP BY column_name""",
        )
    )
    rows = collect_sorted_rows(approx_measure_bins(spark, folder))
    assert [row[:3] for row in rows] == [
        (name, cut_no, len(values))
        for name, values in values_by_feature.items()
        for cut_no in range(1, 32)
    ]
    for name, cut_no, _, value in rows:
        assert_within_rank_error(value, values_by_feature[name], cut_no / 32, 0.001)


def test_approx_top_artists_meets_recall_threshold(spark, folder):
    exact_rows = select(folder, "FROM model_top")
    cutoff_scores = {user: score for user, rank, _, score in exact_rows if rank == 5}
    rows = collect_sorted_rows(approx_top_artists(spark, folder))
    assert [row[:2] for row in rows] == [row[:2] for row in exact_rows]
    assert len({(user, artist) for user, _, artist, _ in rows}) == len(rows)
    assert sum(
        score >= cutoff_scores[user] - 1e-12 for user, _, _, score in rows
    ) >= 0.9 * len(rows)
