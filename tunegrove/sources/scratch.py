"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss and gives the optimizer
accurate size statistics, so downstream joins broadcast it only if it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tunegrove.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_application_folders: dict[tuple[str, str], "_OwnFolder"] = {}
_scoped_folder: ContextVar["_OwnFolder | None"] = ContextVar(
    "scoped_folder", default=None
)


class _OwnFolder:
    """A uniquely named temporary directory that can be deleted without affecting other data."""

    def __init__(self, parent: Location):
        self.location = parent / f"tunegrove-{uuid.uuid4().hex}"
        self._system, self._path = self.location.hadoop
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext for MLlib if unset.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = _OwnFolder(Location(spark, Path(tempfile.gettempdir()).as_uri()))
            temp_dir.remove_at_exit()
            checkpoint_dir = temp_dir.location.path
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _current_folder(spark: SparkSession) -> Location:
    if scoped := _scoped_folder.get():
        return scoped.location
    checkpoint_dir = checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _setup_lock:
        if key not in _application_folders:
            _application_folders[key] = _OwnFolder(Location(spark, checkpoint_dir))
            _application_folders[key].remove_at_exit()
    return _application_folders[key].location


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the application or enclosing scope exits."""
    return (_current_folder(spark) / uuid.uuid4().hex).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running streams."""
    folder = _OwnFolder(_current_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table and return a DataFrame backed by the written files."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back to avoid recomputation."""
    return write_table(frame, scratch_path(frame.sparkSession))


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows. The count reads only the Parquet footers."""
    table = materialize(frame)
    return table, table.count()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``frame`` and compute the given global aggregates."""
    table = materialize(frame)
    return (
        table,
        table.agg(*(expr.alias(name) for name, expr in metrics.items())).first(),
    )


class IterationStateStore:
    """Scratch storage for iteration state. Each state is deleted once the next is written."""

    def __init__(self, spark: SparkSession):
        self._parent = _current_folder(spark)
        self._folder = None

    def store(self, frame: DataFrame) -> DataFrame:
        previous, self._folder = self._folder, _OwnFolder(self._parent)
        table = write_table(frame, (self._folder.location / "state").path)
        if previous:
            previous.remove()
        return table
