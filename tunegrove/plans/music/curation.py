"""Jobs for auditing and maintaining artist aliases and the artist catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lower,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from tunegrove.operators.aliases import moved_plays
from tunegrove.operators.catalogue import attach_all_names, latest_names
from tunegrove.operators.graphs import connected_components, resolve_pointer_chains
from tunegrove.operators.joins import exclude_ids, filter_by_ids, lookup
from tunegrove.operators.popularity import Popularity
from tunegrove.plans.music.inputs import ListeningInputs
from tunegrove.sources.scratch import materialize


def alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Attach catalogue names to both ids of each alias to help identify incorrect mappings."""
    inputs = ListeningInputs(spark, folder)
    aliases = inputs.aliases.select("bad_id", "good_id")
    return attach_all_names(
        aliases, inputs.catalogue, bad_names="bad_id", good_names="good_id"
    )


def alias_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plays remapped to each artist and the listeners who get duplicate rows."""
    inputs = ListeningInputs(spark, folder)
    return moved_plays(inputs.raw_history, inputs.aliases)


def alias_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve aliases transitively and flag cycles, showing where one hop is not enough."""
    return resolve_pointer_chains(
        ListeningInputs(spark, folder).aliases, "bad_id", "good_id"
    )


def alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components over all aliases, even overridden ones, labelled by minimum id."""
    edges = ListeningInputs(spark, folder).alias_links
    return connected_components(edges, "bad_id", "good_id").withColumnRenamed(
        "id", "artist_id"
    )


def played_artist_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the catalogue to the canonical artists referenced by any row of the play feed."""
    inputs = ListeningInputs(spark, folder)
    return filter_by_ids(inputs.catalogue, "artist_id", inputs.artists_in(inputs.feed))


def unnamed_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return listener and play counts for played artists that have no catalogue name.

    ``reason`` is 'missing' if the id has no catalogue row, and 'empty_name' if all of its names
    are blank.
    """
    inputs = ListeningInputs(spark, folder)
    name_flags = inputs.catalogue.groupBy("artist_id").agg(
        bool_or(col("name") != "").alias("named")
    )
    reason = when(col("named").isNull(), "missing").otherwise("empty_name")
    return (
        lookup(inputs.history, name_flags, "artist_id")
        .where("named IS NOT TRUE")
        .groupBy("artist_id", reason.alias("reason"))
        .agg(
            count_distinct("user_id").alias("listeners"),
            F.sum("play_count").alias("total_plays"),
        )
    )


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest aliases between ids whose names differ only in case, spacing or punctuation.

    Each id that is not already remapped is matched on its normalized latest name and mapped to the
    most-played match. Aliases are single-hop, so existing aliases to that id are redirected too.
    ``moved_plays`` counts the plays recorded under ``bad_id``, which the suggestion would remap.
    """
    inputs = ListeningInputs(spark, folder)
    existing_aliases = inputs.aliases.where("bad_id != good_id")
    names = materialize(latest_names(inputs.catalogue))
    normalized_name = regexp_replace(lower("name"), r"[\p{P}\p{Z}\p{Cc}]", "")
    artists = materialize(
        exclude_ids(
            names, "artist_id", existing_aliases.selectExpr("bad_id AS artist_id")
        )
        .join(inputs.popularity.totals, "artist_id", "left")
        .withColumns({"plays": zeroifnull("score"), "spelling": normalized_name})
        .where("spelling != ''")
    )
    top_artist = F.min(struct(-col("plays"), "artist_id", "name"))
    targets = artists.groupBy("spelling").agg(
        top_artist.alias("leader"), count("*").alias("ids")
    )
    new_aliases = materialize(
        lookup(artists, targets.where("ids > 1"), "spelling", "inner")
        .where("artist_id != leader.artist_id")
        .selectExpr(
            "artist_id", "leader.artist_id AS target", "leader.name AS good_name"
        )
    )
    old_targets = new_aliases.withColumnRenamed("artist_id", "good_id")
    redirected = lookup(existing_aliases, old_targets, "good_id", "inner")
    return (
        new_aliases.unionByName(
            redirected.selectExpr("bad_id AS artist_id", "target", "good_name")
        )
        .join(names, "artist_id", "left")
        .join(Popularity.of(inputs.raw_history).totals, "artist_id", "left")
        .selectExpr(
            "artist_id AS bad_id",
            "target AS good_id",
            "name AS bad_name",
            "good_name",
            "zeroifnull(score) AS moved_plays",
        )
    )
