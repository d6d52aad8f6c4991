"""Input and output folders for jobs."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tunegrove.session import run_concurrently
from tunegrove.sources import schemas
from tunegrove.sources.files import Location
from tunegrove.sources.scratch import scratch_path, write_table
from tunegrove.sources.text import read_lines


class InputFolder:
    """A folder of ``NAME.parquet`` tables and raw text files, as named in ``schemas``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def table_location(self, name: str) -> Location:
        return self.location / f"{name}.parquet"

    def text_location(self, name: str) -> Location | None:
        """Return the raw text file or folder of part files that overrides a table, if any."""
        location = (
            self.location / schemas.TEXT_FILES[name]
            if name in schemas.TEXT_FILES
            else None
        )
        return location if location and location.exists() else None

    def has(self, name: str) -> bool:
        return bool(self.text_location(name)) or self.table_location(name).exists()

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table with an explicit schema to avoid a schema inference job."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.table_location(name).path
        )

    def lines(self, name: str) -> DataFrame:
        """Read ``line_no, line`` from the raw text file, falling back to its Parquet archive."""
        location = self.text_location(name)
        return read_lines(self.spark, location.path) if location else self.table(name)


class OutputFolder:
    """The destination for a job's tables and models. Defaults to a scratch path.

    Existing outputs are never overwritten: writing to an existing name fails.
    """

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark = spark
        self.location = Location(spark, path or scratch_path(spark))

    def table(self, name: str, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as Parquet and return a DataFrame backed by the written files."""
        return write_table(frame, (self.location / f"{name}.parquet").path)

    def tables(self, **frames: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        writes = [partial(self.table, name, frame) for name, frame in frames.items()]
        return dict(zip(frames, run_concurrently(self.spark, writes)))

    def model(self, name: str, model: PipelineModel) -> str:
        """Save a fitted model and return the path for ``PipelineModel.load``."""
        path = (self.location / name).path
        model.save(path)
        return path
