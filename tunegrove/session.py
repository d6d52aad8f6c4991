"""Spark session helpers for concurrency, partitioning, configuration and cleanup."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Maximum number of concurrent actions, and their combined task budget per core.
CONCURRENT_ACTIONS = 8
TASKS_PER_CORE = 2
# Maximum rows per task for sorts and aggregations.
TASK_ROWS = 1_000_000


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], tasks_each: int = 1
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Small iterative fits leave executors idle between short stages, so overlapping them improves
    utilization. If ``tasks_each`` already saturates the cluster, actions run sequentially to avoid
    cache contention. Each action inherits the caller's job group.
    """
    capacity = TASKS_PER_CORE * spark.sparkContext.defaultParallelism // tasks_each
    with ThreadPoolExecutor(max(1, min(capacity, CONCURRENT_ACTIONS))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def task_count(
    spark: SparkSession, rows: int, fewest_rows: int, most_rows: int, actions: int = 1
) -> int:
    """Return a task count: one per core, adjusted for ``fewest_rows`` to ``most_rows`` per task.

    ``actions`` is the number of actions that will share the cores via ``run_concurrently``.
    """
    cores = spark.sparkContext.defaultParallelism
    fair_share = min(cores, TASKS_PER_CORE * cores // min(actions, CONCURRENT_ACTIONS))
    return max(
        1, min(fair_share, math.ceil(rows / fewest_rows)), math.ceil(rows / most_rows)
    )


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a stored table before expensive work if it has at most one partition per two cores."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores) if 2 * frame.rdd.getNumPartitions() <= cores else frame
    )


def deal(frame: DataFrame, rows: int, key: str) -> DataFrame:
    """Hash-partition a narrow table on a non-skewed ``key``, sized by the row count ``rows``.

    By default Spark sizes tasks by compressed bytes, and narrow rows are far larger in memory.
    """
    return frame.repartition(
        task_count(frame.sparkSession, rows, 50_000, TASK_ROWS), key
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as metrics, preserving order."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(1)


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def cut_plan(frame: DataFrame) -> DataFrame:
    """Truncate the logical plan without persisting data. Lost partitions can be recomputed."""
    spark, jdf = frame.sparkSession, frame._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def store_and_release(
    frame: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store ``frame``, then delete its upstream shuffle files, stopping at cached tables.

    The files would otherwise remain until driver garbage collection triggers cleanup.
    """
    stored = store(frame := cut_plan(frame))
    release_shuffles(frame)
    return stored


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def release_shuffles(frame: DataFrame) -> None:
    """Delete the upstream shuffle files of a DataFrame returned by ``cut_plan``.

    Spark's own ``cleanShuffleDependencies`` traverses every lineage path, which takes exponential
    time for a chain of shuffles that are each read several times.
    """
    stack, visited = [frame._jdf.rdd()], set()
    if (cleaner := stack[0].context().cleaner()).isEmpty():
        return
    while stack:
        for dependency in _seq_to_list(stack.pop().dependencies()):
            if (rdd_id := (parent := dependency.rdd()).id()) in visited:
                continue
            visited.add(rdd_id)
            if "ShuffleDependency" in dependency.toString():
                cleaner.get().doCleanupShuffle(dependency.shuffleId(), True)
            if not parent.getStorageLevel().isValid():
                stack.append(parent)


def release_lineage(*results: DataFrame) -> None:
    """Unpersist cached RDDs and delete checkpoints in the lineage of an MLlib fit's results.

    MLlib has no API for this. The results cannot be read afterwards, so materialize them first.
    """
    plans = [result._jdf.queryExecution().analyzed() for result in results]
    stack = [
        leaf.rdd() for plan in plans for leaf in _seq_to_list(plan.collectLeaves())
    ]
    visited = set()
    while stack:
        rdd = stack.pop()
        if (rdd_id := rdd.id()) in visited:
            continue
        visited.add(rdd_id)
        if rdd.getStorageLevel().isValid():
            rdd.unpersist(False)
        if rdd.isCheckpointed() and rdd.context().cleaner().isDefined():
            rdd.context().cleaner().get().doCleanCheckpoint(rdd_id)
        stack += [dependency.rdd() for dependency in _seq_to_list(rdd.dependencies())]
