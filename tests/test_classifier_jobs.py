"""Test decision tree and random forest jobs using recomputed statistics and holdout accuracy."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    select,
    write_text_files,
)
from tunegrove.operators import features, trees
from tunegrove.plans.cover import plot_models, preparation, training
from tunegrove.plans.cover.inputs import LandCoverInputs, decoded
from tunegrove.session import create_small_table
from tunegrove.sources.schemas import DECODED_FEATURES, TEXT_FILES, WIDE_FEATURES

TREE_PARAM_GRID = list(product(("gini", "entropy"), (1, 20), (40, 300), (0.0, 0.05)))


def read_job_output(spark, folder, name):
    return spark.read.parquet(str(folder / f"{name}.parquet"))


def get_validated_best_trial(trials):
    """Return the best trial after checking the ranks and that no other has a test accuracy."""
    best_trial, *other_trials = ranked = sorted(
        trials, key=lambda t: (-t.validation_accuracy, t.trial_no)
    )
    assert [trial.rank for trial in ranked] == list(range(1, len(trials) + 1))
    assert all(trial.test_accuracy is None for trial in other_trials)
    return best_trial


def test_decode_one_hot_returns_expected_indices(spark):
    rows = [(1, 0, 0, 1), (2, 0, 1, 1), (3, 0, 0, 0), (4, None, 2, 1)]
    df = create_small_table(spark, rows, "id int, a int, b int, c int")
    decoded_df = features.decode_one_hot(df, {"code": ["a", "b", "c"]})
    assert_rows_equal(decoded_df, [(1, 2.0), (2, 1.0), (3, -1.0), (4, 2.0)])


def test_strict_feature_jobs_fail_on_invalid_plots(spark, awkward):
    with pytest.raises(features.InvalidFeaturesError, match="null feature"):
        preparation.feature_vectors(spark, awkward, strict=True)
    with pytest.raises(features.InvalidFeaturesError, match="unseen category"):
        preparation.category_index_apply(spark, awkward, strict=True)


def test_category_indexing_matches_vector_indexer(spark, awkward):
    inputs = LandCoverInputs(spark, awkward)
    assembler = features.build_vector_assembler(DECODED_FEATURES)
    labelled_df = assembler.transform(decoded(inputs.labelled))
    indexer_model = (
        features.build_vector_indexer().setHandleInvalid("keep").fit(labelled_df)
    )
    plots_df = assembler.transform(
        decoded(inputs.plots).dropna(subset=DECODED_FEATURES)
    )
    expected_df = indexer_model.transform(plots_df).select(
        "plot_id", vector_to_array(indexer_model.getOutputCol())
    )
    indexed_df = preparation.category_index_apply(spark, awkward)
    assert_rows_equal(
        indexed_df.drop("unseen_values"), collect_sorted_rows(expected_df)
    )


def test_tree_handles_max_bins_categories_and_unseen_values(spark):
    df = spark.range(400).selectExpr(
        "id", "id % 40 AS kind", "1 + id % 40 DIV 20 AS label"
    )
    examples = trees.Examples(
        df, 400, "id", ["kind"], "label", range(1, 8), categorical=True
    )
    model = trees.fit_model(examples, trees.TreeSettings(max_depth=1, max_bins=40))
    assert len(model.stages[1].categoryMaps[0]) == 40
    assert trees.predict(model, df).where("label != prediction").isEmpty()
    [unseen_row] = trees.predict(
        model, create_small_table(spark, [(99,)], "kind long")
    ).collect()
    assert unseen_row.prediction in (1, 2) and len(unseen_row.probability) == 8


def test_training_on_empty_input_raises(spark, empty):
    with pytest.raises(ValueError, match="no rows to train on"):
        plot_models.tree_nodes(spark, empty)


@pytest.mark.parametrize("folder", ["small", "awkward"], indirect=True)
def test_tree_nodes_match_recomputed_statistics(spark, folder):
    nodes = {
        node.node_id: node for node in plot_models.tree_nodes(spark, folder).collect()
    }
    valid_filter = "list_count(features) = 54 AND label BETWEEN 1 AND 7"
    plots = np.array(
        select(folder, f"SELECT features || [label] FROM plots WHERE {valid_filter}")
    )[:, 0]

    def check_subtree_and_count_correct(node_id, rows):
        node = nodes.pop(node_id)
        counts = np.bincount(rows[:, -1].astype(int), minlength=8)
        assert node.depth == node_id.bit_length() - 1 <= 5
        assert (node.plots, node.class_counts) == (len(rows), counts[1:].tolist())
        assert node.prediction == counts.argmax()
        assert node.impurity == pytest.approx(1 - ((counts / len(rows)) ** 2).sum())
        if node.feature is None:
            assert node.threshold is None and node.gain is None
            return counts.max()
        children = nodes[2 * node_id], nodes[2 * node_id + 1]
        weighted_child_impurity = (
            sum(child.impurity * child.plots for child in children) / node.plots
        )
        assert 0 < node.gain == pytest.approx(node.impurity - weighted_child_impurity)
        left_mask = rows[:, WIDE_FEATURES.index(node.feature)] <= node.threshold
        return check_subtree_and_count_correct(
            2 * node_id, rows[left_mask]
        ) + check_subtree_and_count_correct(2 * node_id + 1, rows[~left_mask])

    assert check_subtree_and_count_correct(1, plots) / len(plots) > 0.75
    assert not nodes


@pytest.mark.parametrize("folder", ["small", "awkward"], indirect=True)
def test_simple_tree_probabilities_match_leaf_class_frequencies(
    spark, folder, tmp_path
):
    rows = collect_sorted_rows(
        training.simple_tree_training(spark, folder, output=str(tmp_path))
    )
    expected_labels = select(folder, "SELECT line_no, numbers[55] FROM cover_rows")
    assert [row[:2] for row in rows] == expected_labels
    labels_by_leaf = defaultdict(list)
    confusion_counts = Counter()
    for _, label, split, prediction, probability in rows:
        assert prediction == np.argmax(probability)
        if split == "train":
            labels_by_leaf[tuple(probability)].append(int(label))
            confusion_counts[label, prediction] += 1
    assert len(labels_by_leaf) <= 32
    for probability, labels in labels_by_leaf.items():
        assert probability == pytest.approx(
            np.bincount(labels, minlength=8) / len(labels)
        )

    num_correct = sum(
        n for (label, prediction), n in confusion_counts.items() if label == prediction
    )
    scores = read_job_output(spark, tmp_path, "simple_tree_scores").first()
    assert (
        0.75 < scores.accuracy == num_correct / confusion_counts.total()
        and 0 < scores.weighted_f1 <= 1
    )
    counts_df = read_job_output(spark, tmp_path, "simple_tree_confusion_counts")
    assert_rows_equal(counts_df, [(*pair, n) for pair, n in confusion_counts.items()])
    assert (
        len(read_job_output(spark, tmp_path, "simple_tree_confusion_matrix").columns)
        == 8
    )
    assert (
        read_job_output(spark, tmp_path, "simple_tree_importances").first().feature
        == "elevation"
    )
    assert (
        read_job_output(spark, tmp_path, "simple_tree_nodes").first().rows
        == confusion_counts.total()
    )


def test_tree_grid_search_selects_and_saves_deep_tree(spark, small, tmp_path):
    trials = sorted(
        training.tree_grid_search(spark, small, output=str(tmp_path)).collect()
    )
    best_trial = get_validated_best_trial(trials)
    assert [trial[1:5] for trial in trials] == TREE_PARAM_GRID
    assert (
        best_trial.max_depth == 20
        and 0.7 < best_trial.test_accuracy
        and 0.7 < best_trial.train_accuracy
    )
    assert all(
        trial.validation_accuracy < 0.8 for trial in trials if trial.max_depth == 1
    )
    tree = PipelineModel.load(str(tmp_path / "tuned_tree_model")).stages[-1]
    assert (tree.getImpurity(), tree.getMaxDepth(), tree.getMaxBins()) == best_trial[
        1:4
    ]


def test_categorical_search_saves_model_with_category_maps(spark, small, tmp_path):
    trials = sorted(
        training.categorical_tree_search(spark, small, output=str(tmp_path)).collect()
    )
    best_trial = get_validated_best_trial(trials)
    assert [trial[1:5] for trial in trials] == TREE_PARAM_GRID
    assert best_trial.max_depth == 20 and best_trial.test_accuracy > 0.7
    model = PipelineModel.load(str(tmp_path / "categorical_tree_model"))
    assert DECODED_FEATURES.index("wilderness") in model.stages[1].categoryMaps
    plots_df = decoded(LandCoverInputs(spark, small).training_plots)
    expected_df = model.transform(plots_df).select("plot_id", "prediction")
    assert_rows_equal(
        trees.predict(model, plots_df).select("plot_id", "prediction"),
        collect_sorted_rows(expected_df),
    )
    unseen_df = create_small_table(
        spark, [[77] * 12], ", ".join(f"{name} int" for name in DECODED_FEATURES)
    )
    assert trees.predict(model, unseen_df).first().prediction in range(1, 8)


def test_forest_search_reports_importances_and_test_predictions(spark, small, tmp_path):
    trials = sorted(
        training.forest_grid_search(spark, small, output=str(tmp_path)).collect()
    )
    assert [trial[1:3] for trial in trials] == list(product((0.0, 0.05), (1, 10)))
    labels = dict(select(small, "SELECT line_no, numbers[55] FROM cover_rows"))
    test_predictions = read_job_output(
        spark, tmp_path, "forest_test_predictions"
    ).collect()
    accuracy = np.mean(
        [labels[row.line_no] == row.prediction for row in test_predictions]
    )
    assert (
        0.7 < get_validated_best_trial(trials).test_accuracy == pytest.approx(accuracy)
    )
    importances = [
        row.importance
        for row in read_job_output(spark, tmp_path, "forest_importances").collect()
    ]
    assert len(importances) == 12 and importances == sorted(importances, reverse=True)


def test_classifier_runs_end_to_end_from_csv(spark, small, tmp_path):
    csv_path = f"{write_text_files(small, tmp_path / 'in')}/{TEXT_FILES['cover_lines']}"
    stages = training.classifier_run(spark, csv_path, output=str(tmp_path)).collect()
    [(total_rows,)] = select(small, "SELECT count(*) FROM cover_rows")
    assert [stage[:4] for stage in stages] == [
        ("simple_tree", 54, "train", total_rows),
        ("random_guess", 0, "test", total_rows),
        ("tuned_tree", 54, "test", total_rows),
        ("categorical_tree", 12, "test", total_rows),
        ("forest", 12, "test", total_rows),
    ]
    test_df = read_job_output(spark, tmp_path, "simple_tree_predictions").where(
        "split = 'test'"
    )
    test_line_numbers = collect_sorted_rows(test_df.select("line_no"))
    for stage in stages:
        assert stage.test_rows == len(test_line_numbers)
        assert (
            stage.accuracy < 0.45
            if stage.stage == "random_guess"
            else stage.accuracy > 0.7
        )
    for stage in stages[2:]:
        predictions_df = read_job_output(
            spark, tmp_path, f"{stage.stage}_test_predictions"
        )
        assert_rows_equal(predictions_df.select("line_no"), test_line_numbers)
        trials = read_job_output(spark, tmp_path, f"{stage.stage}_trials").collect()
        assert get_validated_best_trial(trials).test_accuracy == stage.accuracy


def test_elevation_is_most_important_feature_in_both_models(spark, small):
    rows = plot_models.feature_importances(spark, small).collect()
    for model, feature_names in {
        "tree": WIDE_FEATURES,
        "forest": DECODED_FEATURES,
    }.items():
        ranked = sorted(
            (row for row in rows if row.model == model), key=lambda row: row.rank
        )
        assert sorted(row.feature for row in ranked) == sorted(feature_names)
        assert ranked == sorted(
            ranked, key=lambda row: (row.importance, row.feature), reverse=True
        )
        assert ranked[0].feature == "elevation"
        assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_cross_validation_returns_out_of_fold_predictions(spark, small, tmp_path):
    rows = collect_sorted_rows(
        plot_models.tree_cross_validation(spark, small, output=str(tmp_path))
    )
    plots = select(
        small, "SELECT DISTINCT plot_id, label FROM plot_values WHERE is_training_plot"
    )
    assert [row[:2] for row in rows] == plots
    fold_accuracies = [
        np.mean(
            [
                label == prediction
                for _, label, fold, prediction in rows
                if fold == holdout_fold
            ]
        )
        for holdout_fold in range(5)
    ]
    # The upper bound catches data leakage: a deep tree is nearly perfect on its training rows.
    assert 0.72 < np.mean(fold_accuracies) < 0.95
    assert_rows_equal(
        read_job_output(spark, tmp_path, "fold_accuracy").select(
            "fold", "accuracy", "mean_accuracy"
        ),
        [
            (fold, accuracy, np.mean(fold_accuracies))
            for fold, accuracy in enumerate(fold_accuracies)
        ],
    )


@pytest.mark.parametrize("folder", ["small", "awkward"], indirect=True)
def test_saved_forest_predicts_all_plots_with_complete_numeric_features(spark, folder):
    rows = collect_sorted_rows(plot_models.forest_predict_plots(spark, folder))
    plots = select(
        folder, "SELECT plot_id, list_count(features[1:10]) = 10, label FROM plots"
    )
    assert [(plot_id, prediction is not None) for plot_id, prediction, _ in rows] == [
        p[:2] for p in plots
    ]
    is_correct = []
    for (_, prediction, probability), (_, is_complete, label) in zip(rows, plots):
        if is_complete:
            assert len(probability) == 8 and probability[0] == 0
            assert sum(probability) == pytest.approx(1) and prediction == np.argmax(
                probability
            )
            is_correct += [] if label is None else [label == prediction]
        else:
            assert probability is None
    assert np.mean(is_correct) > 0.75


def test_calibration_bins_cover_all_training_plots(spark, small):
    bins = plot_models.tree_calibration(spark, small).collect()
    num_plots = len(
        select(small, "SELECT DISTINCT plot_id FROM plot_values WHERE is_training_plot")
    )
    assert sum(row.checks for row in bins) == num_plots
    assert all(
        0 <= row.mean_confidence - row.min_confidence + 1e-9 <= 0.11 for row in bins
    )
    total_calibration_error = sum(
        row.checks * abs(row.mean_confidence - row.accuracy) for row in bins
    )
    assert total_calibration_error < num_plots / 10


def test_retrained_forest_is_promoted_only_if_holdout_accuracy_improves(
    spark, tiny, tmp_path
):
    rows = plot_models.classifier_retrain_and_promote(
        spark, tiny, output=str(tmp_path)
    ).collect()
    complete_plots_query = (
        "SELECT plot_id, label FROM plots WHERE list_count(features[:10]) = 10"
    )
    labels = dict(select(tiny, complete_plots_query))
    assert sorted(row.plot_id for row in rows) == sorted(labels)

    def count_correct(forest, split):
        split_rows = [row for row in rows if row.split == split]
        return sum(
            row[f"{forest}_prediction"] == labels[row.plot_id] for row in split_rows
        )

    assert count_correct("retrained", "train") > count_correct("current", "train")
    best_forest = max(
        ["current", "retrained"], key=lambda forest: count_correct(forest, "holdout")
    )
    for row in rows:
        assert (row.promoted, row.prediction) == (
            best_forest,
            row[f"{best_forest}_prediction"],
        )
    for report in spark.read.parquet(
        str(tmp_path / "holdout_accuracy.parquet")
    ).collect():
        assert (
            report.correct == count_correct(report.forest, "holdout")
            and 0.6 < report.accuracy < 0.97
        )
