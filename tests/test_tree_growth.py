"""Tests for subtree-based tree training, checked against MLlib and recomputed results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel, classification
from pyspark.ml.feature import VectorIndexer

from tests.support import assert_rows_equal, collect_sorted_rows
from tunegrove.operators import tree_growth, tree_splits, trees
from tunegrove.plans.cover import plot_models, training
from tunegrove.plans.cover.plot_models import classifier_retrain_and_promote
from tunegrove.session import create_small_table

FEATURES = ["height", "slope", "shaded", "area", "soil", "flat"]
ROWS = 4_000


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(7)
    values = rng.integers(0, [900, 70, 2, 4, 15, 1], (ROWS, len(FEATURES)))
    height, slope, shaded, area, soil, _ = values.T
    signal = height / 300 + slope / 50 + shaded + (area % 3 == 0) + soil % 4 / 2
    labels = (signal + rng.normal(0, 0.6, ROWS)).clip(1, 7).astype(int)
    schema = ", ".join(f"{name} int" for name in ["id", *FEATURES, "label"])
    df = create_small_table(
        spark, np.column_stack([range(ROWS), values, labels]).tolist(), schema
    )
    return trees.Examples(df, ROWS, "id", FEATURES, "label", range(1, 8))


def patch_subtree_threshold(monkeypatch, subtree_rows=1_200):
    monkeypatch.setattr(trees, "MLLIB_ROWS", 0)
    monkeypatch.setattr(tree_growth, "SUBTREE_ROWS", subtree_rows)


def record_calls(monkeypatch, target, name):
    method, calls = getattr(target, name), []
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args[1:]) or method(*args)
    )
    return calls


@pytest.mark.parametrize(
    "categorical, settings",
    [
        (False, trees.SIMPLE_TREE),
        (True, trees.TreeSettings("entropy", max_depth=4, max_bins=300)),
        (
            True,
            trees.TreeSettings("gini", max_depth=4, max_bins=40, min_info_gain=0.02),
        ),
    ],
)
def test_subtree_training_matches_mllib(
    spark, examples, monkeypatch, categorical, settings
):
    examples = replace(examples, categorical=categorical)
    expected = trees.fit_model(examples, settings)
    patch_subtree_threshold(monkeypatch)
    actual = trees.fit_model(examples, settings)
    assert actual.stages[-1].numNodes > 7
    for to_df in (
        lambda model: trees.node_table(spark, model, examples.classes).drop("impurity"),
        lambda model: trees.node_table(spark, model, examples.classes).where(
            "gain > 0"
        ),
        lambda model: trees.predict(model, examples.rows),
        lambda model: trees.get_feature_importances(spark, model),
    ):
        assert_rows_equal(
            to_df(actual), collect_sorted_rows(to_df(expected)), tolerance=1e-9
        )


def test_deep_forest_trains_in_few_passes_and_is_independent_of_subtree_size(
    examples, monkeypatch
):
    examples = replace(examples, categorical=True)
    settings = replace(trees.FOREST, num_trees=3)
    split_calls = record_calls(monkeypatch, tree_growth._Crown, "_split")
    forests = []
    for subtree_rows in (1_500, 2 * ROWS):
        patch_subtree_threshold(monkeypatch, subtree_rows)
        forest = trees.fit_model(examples, settings).stages[-1]
        forests.append([tree.toDebugString.partition("\n")[2] for tree in forest.trees])
    assert forests[0] == forests[1] and len(set(forests[0])) == 3
    assert len(split_calls) < 12 < min(tree.depth for tree in forest.trees)


def test_saved_large_forest_preserves_categories(examples, monkeypatch, tmp_path):
    patch_subtree_threshold(monkeypatch, ROWS)
    forest = trees.fit_model(replace(examples, categorical=True), trees.FOREST)
    forest.save(str(tmp_path / "forest"))
    loaded = PipelineModel.load(str(tmp_path / "forest"))
    assert (loaded.stages[-1].getNumTrees, loaded.stages[-1].getImpurity()) == (
        10,
        "entropy",
    )
    predictions_df = trees.predict(loaded, examples.rows)
    assert_rows_equal(
        predictions_df, collect_sorted_rows(trees.predict(forest, examples.rows))
    )
    assert predictions_df.where("label = prediction").count() > 0.9 * ROWS
    unseen_category_df = trees.predict(loaded, examples.rows.replace(3, 99, "soil"))
    assert unseen_category_df.where("prediction BETWEEN 1 AND 7").count() == ROWS


def test_promoted_large_forest_predicts_from_saved_model(spark, tiny, monkeypatch):
    patch_subtree_threshold(monkeypatch, ROWS)
    fit_calls = record_calls(monkeypatch, tree_growth.Grower, "fit")
    rows = classifier_retrain_and_promote(spark, tiny).collect()
    assert len(fit_calls) == 2 and len({row.prediction for row in rows}) > 2
    assert all(row.prediction == row[f"{row.promoted}_prediction"] for row in rows)


@pytest.mark.parametrize("min_info_gain", [0.05, 5.0])
def test_large_single_tree_forest_uses_all_rows_and_features(
    examples, monkeypatch, min_info_gain
):
    settings = replace(
        trees.FOREST, num_trees=1, max_depth=4, min_info_gain=min_info_gain
    )
    expected = collect_sorted_rows(
        trees.predict(trees.fit_model(examples, settings), examples.rows)
    )
    patch_subtree_threshold(monkeypatch, ROWS)
    assert_rows_equal(
        trees.predict(trees.fit_model(examples, settings), examples.rows), expected
    )


def test_large_fit_does_not_leak_cached_rdds(spark, examples, monkeypatch):
    patch_subtree_threshold(monkeypatch, ROWS)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert trees.fit_model(examples, trees.SIMPLE_TREE).stages[-1].depth == 5
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_large_fit_requires_one_bin_per_category(spark, monkeypatch):
    patch_subtree_threshold(monkeypatch)
    df = spark.range(400).selectExpr(
        "id", "id % 40 AS kind", "1 + id % 40 DIV 20 AS label"
    )
    dataset = trees.Examples(
        df, 400, "id", ["kind"], "label", range(1, 8), categorical=True
    )
    model = trees.fit_model(dataset, trees.TreeSettings(max_depth=1, max_bins=40))
    assert trees.predict(model, df).where("label != prediction").isEmpty()
    with pytest.raises(ValueError, match="one for each category"):
        trees.fit_model(dataset, trees.TreeSettings(max_bins=39))


@pytest.fixture
def no_node_objects(monkeypatch):
    """Treat every table as large, and fail if a saved tree is loaded as an MLlib model."""
    patch_subtree_threshold(monkeypatch, ROWS)
    for model_class in (
        PipelineModel,
        classification.DecisionTreeClassificationModel,
        classification.RandomForestClassificationModel,
    ):
        monkeypatch.setattr(
            model_class,
            "load",
            lambda path: pytest.fail(f"{path} was loaded as objects"),
        )


@pytest.mark.parametrize("is_large", [False, True])
def test_node_table_predictions_match_mllib(
    spark, examples, monkeypatch, tmp_path, is_large
):
    if is_large:
        patch_subtree_threshold(monkeypatch, ROWS)
    path = str(tmp_path / "forest")
    settings = replace(trees.FOREST, num_trees=3, max_depth=9)
    trees.fit_model(replace(examples, categorical=True), settings).save(path)
    df = examples.rows.replace(3, 99, ["soil", "area"]).replace(5, None, "slope")
    expected = sorted(trees.predict(PipelineModel.load(path), df).collect())
    assert (
        sorted(trees.predict(trees.load_model(spark, path), df).collect()) == expected
    )


def test_plot_predictions_use_saved_node_table(spark, awkward, no_node_objects):
    rows = plot_models.forest_predict_plots(spark, awkward).collect()
    assert {row.prediction is None for row in rows} == {False, True}
    assert all(
        sum(row.probability) == pytest.approx(1) for row in rows if row.prediction
    )


def test_forest_comparison_uses_no_joins(spark, awkward, monkeypatch, no_node_objects):
    join_calls = record_calls(monkeypatch, type(spark.range(0)), "join")
    settings = replace(trees.FOREST, num_trees=2, max_depth=4)
    rows = classifier_retrain_and_promote(spark, awkward, settings=settings).collect()
    assert rows and all(
        row.prediction == row[f"{row.promoted}_prediction"] for row in rows
    )
    assert not join_calls


def test_feature_importances_from_node_table_match_mllib(
    spark, examples, monkeypatch, no_node_objects, tmp_path
):
    forest = trees.fit_model(examples, replace(trees.FOREST, num_trees=3, max_depth=6))
    actual_df = trees.get_feature_importances(spark, forest)
    forest.save(str(tmp_path / "forest"))
    monkeypatch.undo()
    expected_df = trees.get_feature_importances(
        spark, PipelineModel.load(str(tmp_path / "forest"))
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df), tolerance=1e-12)


def test_large_classifier_run_keeps_models_as_node_tables(
    spark, awkward, no_node_objects, tmp_path
):
    tree_settings = replace(trees.DEEP_TREE, max_depth=3)
    forest_settings = replace(trees.FOREST, num_trees=2)
    stages_df = training.classifier_run(
        spark,
        awkward,
        output=str(tmp_path),
        tree_trials=[tree_settings],
        forest_trials=[forest_settings],
    )
    assert stages_df.where("accuracy BETWEEN 0 AND 1").count() == 5
    assert len(list(tmp_path.glob("*_model"))) == 3


def test_large_table_category_maps_are_exact_with_bounded_indexer_input(
    spark, monkeypatch
):
    feature_exprs = {
        "forty": "id % 40 - 7",
        "more": "if(id = 5, 40, id % 40)",
        "rare": "int(id = 9)",
    }
    columns = [f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    df = spark.range(12_000).selectExpr("id", "1 AS label", *columns)
    dataset = trees.Examples(
        df, 12_000, "id", list(feature_exprs), "label", range(1, 8), categorical=True
    )
    with trees.training_set(dataset) as prepared:
        expected = prepared.stages[1].categoryMaps
    patch_subtree_threshold(monkeypatch)
    fit_calls = record_calls(monkeypatch, VectorIndexer, "fit")
    with trees.training_set(dataset) as prepared:
        assert prepared.stages[1].categoryMaps == expected and set(expected) == {0, 2}
        assert fit_calls[0][0].count() <= 41 * dataset.tasks(1)


@pytest.mark.parametrize("num_trees", [None, 2])
def test_pruned_model_matches_directly_fitted_model(examples, monkeypatch, num_trees):
    patch_subtree_threshold(monkeypatch, ROWS)
    full_settings = replace(trees.DEEP_TREE, num_trees=num_trees)
    pruned_settings = replace(full_settings, max_depth=7, min_info_gain=0.05)
    with trees.training_set(replace(examples, categorical=True)) as prepared:
        pruned = prepared.cut(prepared.fit(full_settings), pruned_settings).stages[-1]
        fitted = prepared.fit(pruned_settings).stages[-1]
    actual_df, expected_df = (
        m.saved_nodes.select("*", "split.*").drop("split") for m in (pruned, fitted)
    )
    assert_rows_equal(actual_df, collect_sorted_rows(expected_df), tolerance=1e-12)
    assert pruned.saved_nodes.count() > 7 and (
        pruned.getMaxDepth(),
        pruned.getMinInfoGain(),
    ) == (7, 0.05)


def test_histograms_merge_adjacent_bins_with_only_the_majority_class():
    splitter = tree_splits.Splitter(
        {0: np.arange(9.0)}, {}, 2, "gini", 5, 10, 0.0, 1, 0
    )
    bins = np.arange(10, dtype=np.uint8)
    rows = tree_splits.Rows(
        bins[None], (bins == 6).astype(np.uint8), np.ones(10, np.uint8)
    )
    level_args = np.zeros(10, np.intp), np.ones((1, 1), bool), np.array([[9.0, 1.0]])
    [(_, cells, class_counts)] = splitter._histograms(rows, *level_args)
    assert cells.tolist() == [5, 6, 9] and class_counts.tolist() == [
        [6, 0, 3],
        [0, 1, 0],
    ]
