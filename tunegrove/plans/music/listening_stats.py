"""Jobs that compute listening statistics for users and artists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
)

from tunegrove.functions.shares import safe_ratio
from tunegrove.operators.catalogue import attach_latest_name
from tunegrove.operators.joins import lookup, union_all, with_totals
from tunegrove.operators.ordering import add_global_row_number, top_k_per_group
from tunegrove.operators.profiling import approx_quantiles
from tunegrove.plans.music.inputs import TOP_K, ListeningInputs
from tunegrove.session import create_small_table

# HyperLogLog sketches with 2^13 registers estimate listeners with a standard error of about 1%.
SKETCH_BITS = 13
PERMILLES = (250, 500, 750, 900, 990, 999)


def artist_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate historical play, row and listener counts per artist, and rank by total plays."""
    artist_stats = (
        ListeningInputs(spark, folder)
        .history.groupBy("artist_id")
        .agg(
            F.sum("play_count").alias("total_plays"),
            count("*").alias("play_rows"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    ranked, _ = add_global_row_number(
        artist_stats, [desc("total_plays"), "artist_id"], "rank"
    )
    return ranked


def user_favourite_artists(
    spark: SparkSession, folder: str, *, k: int = TOP_K
) -> DataFrame:
    """Return each user's most-played artists with names, for comparison with recommendations."""
    inputs = ListeningInputs(spark, folder)
    totals = inputs.history.groupBy("user_id", "artist_id").agg(
        F.sum("play_count").alias("total_plays")
    )
    favourites = top_k_per_group(totals, "user_id", "total_plays", "artist_id", k)
    with_names = attach_latest_name(favourites, inputs.catalogue)
    return with_names.select("user_id", "rank", "artist_id", "name", "total_plays")


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of the play feed a model trained on the history could not score.

    Always returns four rows, one per combination of ``user_known`` and ``artist_known``.
    """
    inputs = ListeningInputs(spark, folder)
    ids_by_flag = {
        "user_known": inputs.raw_history.select("user_id").distinct(),
        "artist_known": inputs.artists_in(inputs.raw_history),
    }
    reports = inputs.reports
    for flag, known_ids in ids_by_flag.items():
        flagged = lookup(
            reports, known_ids.withColumn(flag, lit(True)), known_ids.columns[0]
        )
        reports = flagged.fillna({flag: False})
    counts = reports.groupBy(*ids_by_flag).agg(
        count("*").alias("reports"),
        count_distinct("user_id").alias("users"),
        count_distinct("artist_id").alias("artists"),
        F.sum("play_count").alias("total_plays"),
    )
    segments = create_small_table(
        spark,
        [(user, artist) for user in (True, False) for artist in (True, False)],
        "user_known boolean, artist_known boolean",
    )
    summary = with_totals(
        segments.join(counts, list(ids_by_flag), "left").fillna(0), all=F.sum("reports")
    )
    return summary.withColumn("share", safe_ratio("reports", "all")).drop("all")


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each artist's distinct listeners in the history, the feed and their union.

    HyperLogLog sketches limit memory to a few kilobytes per task, even for the most popular artist.
    """
    inputs = ListeningInputs(spark, folder)
    history = inputs.history.select("artist_id", col("user_id").alias("history"))
    feed = inputs.reports.select("artist_id", col("user_id").alias("feed"))
    sketches = (
        history.unionByName(feed, allowMissingColumns=True)
        .groupBy("artist_id")
        .agg(
            count("*").alias("play_rows"),
            hll_sketch_agg("history", SKETCH_BITS).alias("history"),
            hll_sketch_agg("feed", SKETCH_BITS).alias("feed"),
        )
    )
    return sketches.select(
        "artist_id",
        "play_rows",
        hll_sketch_estimate("history").alias("history_listeners"),
        hll_sketch_estimate("feed").alias("feed_listeners"),
        hll_sketch_estimate(hll_union("history", "feed")).alias("all_listeners"),
    )


def approx_play_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate play count quantiles at line, user and artist level to help tune ``alpha``."""
    inputs = ListeningInputs(spark, folder)
    history = inputs.raw_history
    plays_by_level = {
        "line": history.select(col("play_count").cast("bigint").alias("line")),
        "user": history.groupBy("user_id").agg(F.sum("play_count").alias("user")),
        "artist": inputs.popularity.totals.withColumnRenamed("score", "artist"),
    }
    probs = [permille / 1000 for permille in PERMILLES]
    quantiles = union_all(
        approx_quantiles(plays, [level], probs, 0.0005)
        for level, plays in plays_by_level.items()
    )
    return quantiles.select(
        col("column").alias("level"),
        get(lit(list(PERMILLES)), "share_no").alias("permille"),
        "n",
        col("value").alias("plays"),
    )
