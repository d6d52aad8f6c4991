"""Read inputs as file streams and write streams to tables with exactly-once semantics."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tunegrove.session import default_settings
from tunegrove.sources import schemas
from tunegrove.sources.files import Location
from tunegrove.sources.folders import InputFolder, OutputFolder
from tunegrove.sources.scratch import scratch_path, scratch_scope
from tunegrove.sources.text import with_splits
from tunegrove.sources.versions import KEEP_VERSIONS, VersionedTable
from tunegrove.streaming.tables import LiveTables

# Target number of micro-batches for a backlog, subject to the per-batch file limit.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000

# Keep state on disk and checkpoint only each batch's changes, unless the session overrides this.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class InputChangedError(RuntimeError):
    """Raised when a source file has changed since the stream ingested it."""


def read_file_stream(source: Location, reader: DataStreamReader) -> DataFrame:
    """Create a file stream from a directory or a single file."""
    files = [name for name in source.names() if not name.startswith(("_", "."))]
    files_per_batch = min(
        MAX_FILES_PER_BATCH, max(1, math.ceil(len(files) / BACKLOG_BATCHES))
    )
    # By default, Spark skips files more than a week older than the newest one.
    reader = reader.options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
    parent, _, name = source.path.rpartition("/")
    return reader.load(source.path if source.is_folder() else f"{parent}/{{{name}}}")


class StreamJob:
    """Runs a streaming job and manages its tables and ``state`` directory under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None,
        name: str,
        keep_versions: int = KEEP_VERSIONS,
    ):
        self.spark = spark
        self.inputs = InputFolder(spark, folder)
        self.output = OutputFolder(spark, output).location
        self.tables = LiveTables(spark, self.output.path, keep_versions)
        self.state = self.output / "state" / name

    def arrivals(self, table: str, override_df: DataFrame | None = None) -> DataFrame:
        """Return ``override_df`` if provided; otherwise stream ``table`` with its declared schema.

        Raw text is read as lines and passed through ``with_splits``. New rows must arrive as new
        files in a directory. A single-file source is ingested once, and a later run raises
        ``InputChangedError`` if it has changed.
        """
        if override_df is not None:
            return override_df
        text_source = self.inputs.text_location(table)
        source = text_source or self.inputs.table_location(table)
        if not source.is_folder():
            self._pin(source)
        if text_source:
            return with_splits(
                read_file_stream(text_source, self.spark.readStream.format("text"))
            )
        return read_file_stream(
            source,
            self.spark.readStream.format("parquet").schema(
                schemas.TABLE_SCHEMAS[table]
            ),
        )

    def opening(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return a bootstrap stream that emits ``build_df()`` in the job's first batch only.

        The snapshot is computed and saved only on the first run. Incomplete writes are ignored.
        """
        snapshot_dir = self.state / name
        if not (snapshot_dir / "_done").names():
            snapshot_id = uuid.uuid4().hex
            build_df().write.parquet((snapshot_dir / snapshot_id).path)
            (snapshot_dir / "_done" / snapshot_id).touch()
        path = (snapshot_dir / (snapshot_dir / "_done").names()[0]).path
        return self.spark.readStream.schema(
            self.spark.read.parquet(path).schema
        ).parquet(path)

    def _pin(self, file: Location) -> None:
        marker_dir = self.state / "taken"
        fingerprint = file.stamp()
        if not marker_dir.names():
            (marker_dir / fingerprint).touch()
        elif marker_dir.names() != [fingerprint]:
            raise InputChangedError(
                f"{file.path} has changed; deliver new rows as files in a folder"
            )

    def append(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append a stream to the plain Parquet table ``name``, and return that table."""
        path = (self.output / name).path
        self._run(stream_df.writeStream.format("parquet").option("path", path), name)
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def drain(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``batch_fn(batch_df, version)`` for each micro-batch, with versions starting at 1.

        For aggregations, a batch contains only the updated rows. After an interruption, the last
        batch is replayed with the same version, which ``VersionedTable`` skips if committed. If no
        data has ever arrived, an empty batch is passed as version 0 so the job creates its tables.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_fn(batch_df, batch_id + 1)

        self._run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            "batches",
        )
        if not (self.state / "progress/batches/commits").names():
            batch_fn(self.spark.createDataFrame([], stream_df.schema), 0)

    def drain_stateful(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Run ``drain`` on a stateful stream, staging each batch to Parquet first.

        Staging updates the state exactly once, however often ``batch_fn`` reads the batch. It also
        moves downstream processing to the job's own session, where skew join optimization applies.
        """

        def stage_and_process(batch_df: DataFrame, version: int) -> None:
            path = scratch_path(self.spark)
            batch_df.write.parquet(path)
            batch_fn(self.spark.read.schema(batch_df.schema).parquet(path), version)

        self.drain(stream_df, stage_and_process)

    def upsert(self, stream_df: DataFrame, table: VersionedTable) -> None:
        """Merge a stateful stream into ``table``, writing each batch only once.

        A batch that is already committed is still evaluated so that the state store is updated.
        """

        def merge_batch(batch_df: DataFrame, version: int) -> None:
            if table.version() < version:
                table.merge(batch_df, version)
            else:
                batch_df.write.format("noop").mode("append").save()

        self.drain(stream_df, merge_batch)

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", (self.state / "progress" / name).path
        )
        with default_settings(self.spark, STATE_STORE_CONFIG):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
