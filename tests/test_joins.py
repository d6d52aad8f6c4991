"""Test the join and small-table helpers."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_final_adaptive_plan, settings
from tunegrove.operators.joins import (
    exclude_ids,
    filter_by_ids,
    lookup,
    combine_summaries,
    with_totals,
)
from tunegrove.session import create_small_table

# Disable automatic broadcasts and lower the skew thresholds so test-sized data triggers skew joins.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, how, key_type):
    facts_df = spark.range(90_000).selectExpr(
        f"{key_type}(if(id % 3 = 0, 7, id)) key", "hash(id) n"
    )
    keys_df = spark.range(5_000).selectExpr(f"{key_type}(id DIV 2) AS key")
    joined_df = lookup(facts_df, keys_df.groupBy("key").count(), "key", how)
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_final_adaptive_plan(joined_df.groupBy("key").max())


def test_id_filters_do_not_duplicate_rows(spark):
    df = create_small_table(spark, [(1,), (1,), (2,), (None,)], "id bigint")
    ids_df = create_small_table(spark, [(1,), (1,), (9,), (None,)], "id bigint")
    assert_rows_equal(filter_by_ids(df, "id", ids_df), [(1,), (1,)])
    assert_rows_equal(filter_by_ids(df, "id", [1, 9]), [(1,), (1,)])
    assert_rows_equal(exclude_ids(df, "id", ids_df), [(2,), (None,)])


def test_summaries_combine_without_a_join(spark):
    summary_df = create_small_table(spark, [(1,)], "a int")
    empty_df = create_small_table(spark, [], "b int")
    assert_rows_equal(combine_summaries(summary_df, empty_df), [(1, None)])
    assert_rows_equal(
        with_totals(spark.range(1, 3), total=F.sum("id")), [(1, 3), (2, 3)]
    )
