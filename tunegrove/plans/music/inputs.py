"""Listening datasets that the music jobs load from an input folder."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from tunegrove.operators import listening_lines
from tunegrove.operators.aliases import build_alias_map, canonicalize
from tunegrove.operators.factors import FactorModel, get_vector_size
from tunegrove.operators.joins import union_all
from tunegrove.operators.popularity import Popularity
from tunegrove.session import deal
from tunegrove.sources.folders import InputFolder

# Default user for single-user jobs, and default number of recommendations per user.
EXAMPLE_USER = 2093760
TOP_K = 5


def filter_complete_reports(plays: DataFrame) -> DataFrame:
    """Return the play feed rows with a non-null user, artist and play count."""
    return plays.where(
        "user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL"
    )


def deduplicate_reports(plays: DataFrame) -> DataFrame:
    """Return complete reports deduplicated by ``play_id``. Also supports streaming DataFrames."""
    return filter_complete_reports(plays).dropDuplicates(["play_id"])


class ListeningInputs:
    """Lazily loaded input datasets. With ``strict``, files are validated on first use."""

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.folder = InputFolder(spark, folder)
        self.strict = strict
        self._lines = cache(self.folder.lines)

    def _checked_lines(
        self, name: str, find_errors: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        lines = self._lines(name)
        if self.strict:
            listening_lines.raise_on_fatal_errors(find_errors(lines), name)
        return lines

    @cached_property
    def catalogue(self) -> DataFrame:
        """Valid artist records, without alias resolution."""
        return listening_lines.parse_artists(self._lines("artist_lines"))

    @cached_property
    def alias_links(self) -> DataFrame:
        """Valid alias records, including those overridden by a later line."""
        lines = self._checked_lines("alias_lines", listening_lines.alias_faults)
        return listening_lines.parse_aliases(lines)

    @cached_property
    def aliases(self) -> DataFrame:
        """The effective alias mapping for each ``bad_id``."""
        return build_alias_map(self.alias_links)

    @cached_property
    def id_pairs(self) -> DataFrame:
        """Id pairs from play lines that start with two ids, ignoring any trailing fields."""
        lines = self._checked_lines("play_lines", listening_lines.id_pair_faults)
        return listening_lines.parse_id_pairs(lines)

    @cached_property
    def raw_history(self) -> DataFrame:
        """Valid play records with raw artist ids, including duplicates."""
        lines = self._checked_lines("play_lines", listening_lines.play_faults)
        return listening_lines.parse_plays(lines)

    @cached_property
    def history(self) -> DataFrame:
        """Valid play records with canonical artist ids, including duplicates."""
        return canonicalize(self.raw_history, self.aliases)

    @cached_property
    def popularity(self) -> Popularity:
        """Historical plays per artist, pre-aggregated so the alias join has one row per id."""
        raw_totals = Popularity.of(self.raw_history).totals.withColumnRenamed(
            "score", "play_count"
        )
        return Popularity.of(canonicalize(raw_totals, self.aliases))

    @cached_property
    def feed(self) -> DataFrame:
        """Raw play reports received after the period covered by the history."""
        return self.folder.table("plays")

    @cached_property
    def reports(self) -> DataFrame:
        """Complete, deduplicated feed reports with canonical artist ids."""
        repartitioned = deal(self.feed, self.feed.count(), "play_id")
        return canonicalize(deduplicate_reports(repartitioned), self.aliases)

    @cached_property
    def reported_pairs(self) -> DataFrame:
        """Distinct user-artist pairs in ``reports``. These need no deduplication by ``play_id``."""
        pairs = filter_complete_reports(self.feed).select("user_id", "artist_id")
        return canonicalize(pairs, self.aliases).distinct()

    def artists_in(self, *raw_tables: DataFrame) -> DataFrame:
        """Return the distinct canonical artist ids from tables that contain raw artist ids."""
        raw_ids = union_all(
            table.select("artist_id") for table in raw_tables
        ).distinct()
        return canonicalize(raw_ids, self.aliases).distinct()

    @cached_property
    def stored_model(self) -> FactorModel:
        """A previously trained model, loaded from its user and artist factors."""
        artist_factors = self.folder.table("artist_factors")
        return FactorModel(
            self.folder.table("user_factors"),
            artist_factors,
            get_vector_size(artist_factors),
        )
