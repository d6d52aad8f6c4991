"""Test row numbering, top-k selection and running sums against plain Python results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_rows_equal, get_final_adaptive_plan, settings
from tunegrove.operators import ordering
from tunegrove.session import create_small_table


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(2).sample(range(10**6), 5000)
    df = create_small_table(
        spark, [(value,) for value in values], "value bigint"
    ).repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = ordering.add_global_row_number(
            df, [desc("value")], "place"
        )
    assert row_count == 5000 and len(numbered_df.inputFiles()) == 8
    assert_rows_equal(
        numbered_df.select("place", "value"), enumerate(sorted(values)[::-1], start=1)
    )


def test_top_k_rows_breaks_ties_by_smaller_id(spark):
    df = create_small_table(
        spark, [(4, 1.0), (3, 0.0), (2, 1.0), (1, -0.0)], "id int, score double"
    )
    expected = [(1, 2, 1.0), (2, 4, 1.0), (3, 1, 0.0)]
    assert_rows_equal(ordering.top_k_rows(df, "score", "id", 3), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", col("id") % 2)
    plan = get_final_adaptive_plan(ordering.top_k_per_group(df, "group", "id", "id", 3))
    assert "Partial" in plan.partition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("window_rows", [ordering.WINDOW_ROWS, 40])
def test_running_sums_handle_skew_and_null_or_non_finite_keys(
    spark, monkeypatch, window_rows
):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", window_rows)
    rng, rows, expected = random.Random(3), [], []
    for group, size in [
        (1, 900),
        (None, 300),
        *((group, group % 7) for group in range(2, 60)),
    ]:
        keys = [
            None,
            float("-inf"),
            *sorted(rng.random() for _ in range(size)),
            float("nan"),
        ]
        amounts = [rng.randrange(-3, 9) for _ in keys]
        for i, (key, amount) in enumerate(zip(keys, amounts)):
            rows.append((group, key, amount))
            expected.append((group, key, amount, sum(amounts[:i]), sum(amounts)))
    rng.shuffle(rows)
    df = create_small_table(spark, rows, "group int, key double, n bigint")
    assert_rows_equal(ordering.running_sums(df, ["n"], ["group"], ["key"]), expected)


def test_slicing_splits_skewed_group_and_affects_few_others(spark, monkeypatch):
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 800)
    # The skewed group's sort keys are concentrated in a very narrow range.
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) g", "1 + id / 1e12 k"
    )
    sliced_rows = (
        ordering.slice_large_groups(df, 60_000, ["g"], ["k"])
        .where("_is_large")
        .collect()
    )
    skewed_slice_sizes = Counter(row["_slice"] for row in sliced_rows if row.g == -1)
    assert (
        skewed_slice_sizes.total() == 20_000
        and max(skewed_slice_sizes.values()) < 2 * 800
    )
    assert len({row.g for row in sliced_rows}) < 20
