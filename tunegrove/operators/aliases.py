"""Alias resolution for misspelt artist ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, when

from tunegrove.operators.joins import lookup, stream_lookup


def build_alias_map(parsed_aliases: DataFrame) -> DataFrame:
    """Return ``bad_id, good_id, line_no``, deduplicated by ``bad_id`` keeping the last line."""
    return parsed_aliases.groupBy("bad_id").agg(
        max_by("good_id", "line_no").alias("good_id"), F.max("line_no").alias("line_no")
    )


def canonicalize(
    df: DataFrame, aliases: DataFrame, column: str = "artist_id"
) -> DataFrame:
    """Replace each aliased id in ``column`` with its target.

    Aliases are not resolved transitively, and rows that map to the same id are not merged.
    """
    targets = aliases.select(
        col("bad_id").alias(column), col("good_id").alias("_target")
    )
    join = stream_lookup if df.isStreaming else lookup
    corrected = join(df, targets, column).withColumn(
        column, coalesce("_target", column)
    )
    return corrected.drop("_target")


def moved_plays(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count remapped plays and user collisions per target artist, given uncorrected ``plays``.

    A collision is a user with rows for the artist under two or more original ids.
    """
    canonical_plays = canonicalize(
        plays.withColumn("source_id", col("artist_id")), aliases
    )
    targets = aliases.where("bad_id != good_id").select(
        col("good_id").alias("artist_id")
    )
    source_user_totals = (
        lookup(canonical_plays, targets.distinct(), "artist_id", "left_semi")
        .groupBy("artist_id", "source_id", "user_id")
        .agg(count("*").alias("rows"), F.sum("play_count").alias("plays"))
    )
    # Aggregate by original id and by user in a single pass.
    subtotals = source_user_totals.groupingSets(
        [["artist_id", "source_id"], ["artist_id", "user_id"]],
        "artist_id",
        "source_id",
        "user_id",
    ).agg(
        count("*").alias("spellings"),
        F.sum("rows").alias("rows"),
        F.sum("plays").alias("plays"),
    )
    is_source_total = col("source_id").isNotNull()
    is_remapped = col("source_id") != col("artist_id")
    summary = subtotals.groupBy("artist_id").agg(
        count_if(is_remapped).alias("source_ids"),
        F.sum(when(is_remapped, col("rows"))).alias("moved_rows"),
        F.sum(when(is_remapped, col("plays"))).alias("moved_plays"),
        F.sum(when(is_source_total, col("plays"))).alias("total_plays"),
        count_if(~is_source_total & (col("spellings") > 1)).alias("colliding_users"),
    )
    return summary.where(col("source_ids") > 0)
