"""Output tables of the streaming jobs and their merge strategies."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, try_divide

from tunegrove.sources.files import Location
from tunegrove.sources.versions import KEEP_VERSIONS, VersionedTable


def keep_latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return all rows with the highest ``version`` for each key."""
    max_version = F.max("version").over(Window.partitionBy(*keys))
    return (
        rows.withColumn("latest", max_version).where("version = latest").drop("latest")
    )


def latest_row(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row per key without a sort. Keys must be unique within each version."""
    agg_exprs = [
        max_by(name, "version").alias(name) for name in rows.columns if name not in keys
    ]
    # Keys are unique within a file, so partial aggregation before the shuffle would not help.
    return rows.repartition(*keys).groupBy(*keys).agg(*agg_exprs).select(rows.columns)


def add_checks(rows: DataFrame) -> DataFrame:
    """Sum ``checks``, ``correct`` and ``skipped`` per model and compute ``accuracy``."""
    agg_exprs = [F.sum(name).alias(name) for name in ("checks", "correct", "skipped")]
    totals_df = rows.groupBy("model_id").agg(*agg_exprs)
    return totals_df.withColumn("accuracy", try_divide("correct", "checks"))


class UpsertSink(VersionedTable):
    """A sink that upserts the rows of an update-mode stream by ``keys``."""

    def __init__(
        self, location: Location, keys: list[str], keep_versions: int = KEEP_VERSIONS
    ):
        super().__init__(location, partial(latest_row, keys=keys), keep_versions)

    def read(self, where: Column | None = None, as_of: float = math.inf) -> DataFrame:
        return super().read(where, as_of).drop("version")

    def merge(self, changes_df: DataFrame, version: int) -> None:
        super().merge(changes_df.withColumn("version", lit(version)), version)

    def _combine_change(self, changes_df: DataFrame) -> DataFrame:
        """Skip deduplication, since keys are already unique within a batch."""
        return changes_df


class LiveTables:
    """The versioned tables under ``output``. Each is safe to read while its job is running."""

    def __init__(
        self, spark: SparkSession, output: str, keep_versions: int = KEEP_VERSIONS
    ):
        def make_table(
            name: str, combine_fn: Callable | None = None, **kwargs
        ) -> VersionedTable:
            location = Location(spark, output) / name
            return VersionedTable(
                location, combine_fn and partial(combine_fn, **kwargs), keep_versions
            )

        def make_upsert_sink(name: str, *keys: str) -> UpsertSink:
            return UpsertSink(Location(spark, output) / name, list(keys), keep_versions)

        self.play_counts = make_table("play_counts")
        self.play_quarantine = make_table("play_quarantine")
        self.play_totals = make_upsert_sink("play_totals", "user_id", "artist_id")
        self.artist_totals = make_upsert_sink("artist_totals", "artist_id")
        self.daily_totals = make_table(
            "daily_totals", keep_latest, keys=["play_date", "artist_id"]
        )
        self.daily_chart = make_table("daily_chart", keep_latest, keys=["play_date"])
        self.report_scores = make_table("report_scores")
        self.recommendations = make_table(
            "recommendations", keep_latest, keys=["user_id"]
        )
        self.model_accuracy = make_table("model_accuracy", add_checks)
