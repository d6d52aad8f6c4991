"""Test that plans for large inputs are balanced, avoid Cartesian products and preserve results."""

import re
import threading

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_final_adaptive_plan
from tunegrove import session
from tunegrove.operators import ordering
from tunegrove.session import run_concurrently
from tunegrove.streaming.runner import StreamJob

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_small_actions_run_concurrently_and_large_actions_sequentially(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait] * 2)) == [0, 1]
    assert (
        len(set(run_concurrently(spark, [threading.get_ident] * 4, tasks_each=10**6)))
        == 1
    )


def test_stateful_stream_batches_use_adaptive_execution(spark, tiny):
    job = StreamJob(spark, tiny, None, "probe")
    plans = []
    deduplicated_plays = job.arrivals("plays").dropDuplicates(["play_id"])
    job.drain_stateful(
        deduplicated_plays,
        lambda batch, _: plans.append(get_final_adaptive_plan(batch.distinct())),
    )
    assert plans and all("AQEShuffleRead" in plan for plan in plans)


def test_window_repartitioning_scales_with_row_count_and_skips_skewed_input(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    df = spark.range(6_000).selectExpr("id % 2000 AS user_id")
    repartitioned_df, max_group_rows = ordering.repartition_for_window(
        df, "user_id", like=df, times=2
    )
    with_partition_id = repartitioned_df.withColumn("task", spark_partition_id())
    assert (
        max_group_rows == 6 and ordering.max_group_size(with_partition_id, "task") < 500
    )
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 5)
    assert ordering.repartition_for_window(df, "user_id", like=df, times=2)[0] is df
