"""Test AUC and classification metrics against hand-computed values, MLlib and brute force."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from tests.support import assert_rows_equal, select
from tunegrove.operators import class_metrics
from tunegrove.plans.cover.inputs import LandCoverInputs
from tunegrove.plans.music.evaluation import factor_model_auc, popularity_auc
from tunegrove.session import create_small_table

# Exact mean AUC, using every possible negative once, and the tolerance for sampling error.
EXACT_AUC_SQL = """
WITH used AS ({reports}), pool AS ({pool}),
scored AS (
    SELECT user_id, artist_id, {score} AS score, count(play_id) AS reports
    FROM (SELECT DISTINCT user_id FROM used) CROSS JOIN pool
    LEFT JOIN {scores}
    LEFT JOIN used USING (user_id, artist_id)
    GROUP BY ALL
),
users AS (
    SELECT user_id, count(DISTINCT p.artist_id) AS artists,
           sum(p.reports) / count(DISTINCT n.artist_id) AS positives,
           coalesce(sum(p.reports) FILTER (p.score > n.score), 0) / sum(p.reports) AS auc
    FROM scored p JOIN scored n USING (user_id)
    WHERE p.reports > 0 AND n.reports = 0
    GROUP BY user_id
)
SELECT count(*) AS users, coalesce(sum(positives), 0) AS positives, avg(auc) AS auc,
       2 * sqrt(sum(1 / artists)) / count(*) AS error
FROM users
"""


def assert_close_to_exact_auc(row, folder, **sql_fragments):
    [(users, positives, exact_auc, tolerance)] = select(
        folder, EXACT_AUC_SQL.format(**sql_fragments)
    )
    assert (row.users, row.positives) == (users, positives)
    assert row.mean_auc == (pytest.approx(exact_auc, abs=tolerance) if users else None)


@pytest.mark.parametrize("folder", ["tiny", "awkward", "empty"], indirect=True)
def test_sampled_popularity_auc_is_close_to_exact(spark, folder):
    assert_close_to_exact_auc(
        popularity_auc(spark, folder).first(),
        folder,
        reports="FROM reports",
        pool="FROM artist_pool",
        scores="popularity USING (artist_id)",
        score="score",
    )


@pytest.mark.parametrize("folder", ["tiny", "awkward", "empty"], indirect=True)
def test_sampled_model_auc_is_close_to_exact(spark, folder):
    rows_by_strategy = {
        row.cold_start: row for row in factor_model_auc(spark, folder).collect()
    }
    semi_join = "SEMI JOIN model_scores USING (user_id, artist_id)"
    for cold_start, reports_sql in {
        "keep": "FROM reports",
        "drop": f"FROM reports {semi_join}",
    }.items():
        assert_close_to_exact_auc(
            rows_by_strategy[cold_start],
            folder,
            reports=reports_sql,
            pool="SELECT DISTINCT artist_id FROM used",
            scores="model_scores USING (user_id, artist_id)",
            score="coalesce(score, CAST('NaN' AS DOUBLE))",
        )


def test_classification_metrics_match_expected_values(spark):
    rows = [(1, 1)] * 3 + [(1, 2), (2, 2), (2, 4), (3, 1), (3, 1), (None, 1), (1, None)]
    counts = class_metrics.confusion_counts(
        create_small_table(spark, rows, "label int, prediction int")
    )
    assert_rows_equal(counts, [(1, 1, 3), (1, 2, 1), (2, 2, 1), (2, 4, 1), (3, 1, 2)])
    assert_rows_equal(class_metrics.overall_scores(counts), [(8, 0.5, 11 / 24)])
    matrix = class_metrics.confusion_matrix(counts, [1, 2, 3])
    assert_rows_equal(matrix, [(1, 3, 1, 0), (2, 0, 1, 0), (3, 2, 0, 0)])


def test_random_baseline_joins_priors_by_class(spark):
    train_df = create_small_table(spark, [(1,), (2,), (2,), (3,)], "label int")
    test_df = create_small_table(
        spark, [(1, 1, 1), (3, 1, 1)], "label int, prediction int, checks long"
    )
    priors = class_metrics.class_shares(class_metrics.class_counts(train_df))
    assert_rows_equal(
        class_metrics.accuracy_vs_random_baseline(test_df, priors), [(0.5, 0.25)]
    )


def test_classification_metrics_match_mllib(spark, tiny):
    predictions = LandCoverInputs(spark, tiny).checks.dropna()
    predictions = predictions.selectExpr("double(label)", "double(prediction)")
    actual = class_metrics.overall_scores(
        class_metrics.confusion_counts(predictions)
    ).first()
    for metric, value in {
        "accuracy": actual.accuracy,
        "f1": actual.weighted_f1,
    }.items():
        evaluator = MulticlassClassificationEvaluator(metricName=metric)
        assert value == pytest.approx(evaluator.evaluate(predictions))


def test_calibration_curve_matches_expected_values(spark):
    rows = [(1, 1, [0.0, 1.0]), (0, 1, [0.2, 0.8]), (0, 0, [0.6, 0.4]), (1, None, None)]
    predictions = create_small_table(
        spark, rows, "label int, prediction int, probability array<double>"
    )
    assert_rows_equal(
        class_metrics.calibration_curve(predictions, 4),
        [(0.5, 1, 0.6, 1), (0.75, 2, 0.9, 0.5)],
    )
