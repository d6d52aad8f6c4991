"""Helpers for processing a task's Arrow batches with bounded memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Array = np.ndarray
Batches = Iterator[pa.RecordBatch]


def find_run_bounds(keys: Array) -> Array:
    """Return the start index of each run of equal ``keys``, followed by the end of the last run."""
    return np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1], len(keys) > 0])


def sizes_to_offsets(sizes: Array) -> Array:
    """Convert item ``sizes`` to cumulative offsets, starting at 0 and ending at the total size."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def split_ranges_by_bytes(
    texts: pa.Array, target_bytes: int
) -> Iterator[tuple[int, int]]:
    """Return row ranges with at most ``target_bytes`` of text each, excluding their last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return pairwise(
        find_run_bounds(sizes_to_offsets(sizes)[:-1] // target_bytes).tolist()
    )


def rebatch_by_text_bytes(batches: Batches, target_bytes: int = 1 << 20) -> Batches:
    """Split each batch into batches with about ``target_bytes`` of ``text``."""
    # Workers are reused, and Arrow would otherwise retain the peak memory of earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for start, end in split_ranges_by_bytes(batch["text"], target_bytes):
            yield batch[start:end]


def get_text_buffers(texts: pa.Array) -> tuple[Array, Array]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: Array, offsets: Array) -> pa.Array:
    """Build a zero-copy binary column from the slices of ``values`` delimited by ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch rows sorted by ``key`` without splitting groups; yield batches with group offsets."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *group_starts, _ = find_run_bounds(batch[key].to_numpy()).tolist()
        if group_starts[-1]:
            yield batch[: group_starts[-1]], group_starts
        pending = [batch[group_starts[-1] :]]
    for batch in pending:
        yield batch, [0, len(batch)]


def to_bigint_batch(rows: list[tuple], *column_names: str) -> pa.RecordBatch:
    """Convert tuples of integers to a record batch of ``bigint`` columns."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return pa.record_batch(list(columns), names=column_names)
