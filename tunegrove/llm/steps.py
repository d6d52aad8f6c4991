"""Spark steps that several operators share."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from tunegrove.llm.kernels.batches import Batches
from tunegrove.session import default_settings
from tunegrove.sources.scratch import scratch_path, scratch_scope, write_table

# Delete shuffle files when their query ends, and cap Arrow batch size since texts can be long.
WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Broadcast threshold for results joined back to the texts. An entry is two or three integers.
BROADCAST_ENTRIES = 1_000_000
# Arrays that are summed across tasks are shuffled in chunks of this many values.
VALUES_PER_CHUNK = 4_096
ARRAY_CHUNKS_SCHEMA = "first bigint, values binary"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Apply ``WORKSPACE_SETTINGS`` as defaults and delete the context's scratch tables on exit.

    This limits a multi-pass operator's disk usage to that of its largest pass.
    """
    with default_settings(spark, WORKSPACE_SETTINGS), scratch_scope(spark):
        yield


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run ``step`` in its own workspace and write only its result to the shared scratch folder."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession)
        with workspace(df.sparkSession):
            return write_table(step(df, *args, **kwargs), path)

    return wrapper


def count_and_maybe_broadcast(
    df: DataFrame, entries_per_row: Column | int = 1
) -> DataFrame:
    """Count the entries of a narrow ``df`` and add a broadcast hint if within the threshold.

    Broadcasting avoids shuffling the wide side of the join. Above the threshold, it is shuffled.
    """
    entry_count = df.agg(F.sum(lit(entries_per_row))).first()[0] or 0
    return broadcast(df) if entry_count <= BROADCAST_ENTRIES else df


def to_array_chunks(values: np.ndarray) -> pa.RecordBatch:
    """Split one task's array into rows of ``ARRAY_CHUNKS_SCHEMA``."""
    offsets = range(0, len(values), VALUES_PER_CHUNK)
    chunks = [
        values[offset : offset + VALUES_PER_CHUNK].tobytes() for offset in offsets
    ]
    return pa.record_batch({"first": list(offsets), "values": chunks})


def sum_arrays(chunks: DataFrame, size: int, dtype: type) -> np.ndarray:
    """Sum the tasks' chunked arrays element-wise on the executors and collect only the total."""

    def sum_chunks(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for offset, values in zip(batch["first"].to_pylist(), batch["values"]):
                chunk = np.frombuffer(values.as_buffer(), dtype).astype(np.float64)
                totals[offset] = totals.get(offset, 0) + chunk
        for offset, total in totals.items():
            yield pa.record_batch({"first": [offset], "values": [total.tobytes()]})

    result = np.zeros(size)
    for offset, values in (
        chunks.repartition("first")
        .mapInArrow(sum_chunks, ARRAY_CHUNKS_SCHEMA)
        .collect()
    ):
        result[offset : offset + VALUES_PER_CHUNK] = np.frombuffer(values)
    return result


def get_tile_ids(group: str, block: Column, partners: Column) -> Column:
    """Return the ids of the tiles that pair a group's ``block`` with blocks 0 to ``partners`` - 1.

    This is the fallback for a group that is too large for one task and cannot be split otherwise.
    A tile holds two blocks, so every pair of rows shares a tile and no task gets more than a tile.
    """
    other_blocks = when(partners > 0, sequence(lit(0), partners - 1))
    return transform(
        other_blocks,
        lambda other: xxhash64(group, least(block, other), greatest(block, other)),
    )
