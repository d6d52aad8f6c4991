"""Jobs that analyse top-k recommendations: ranking quality, exposure and explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, zeroifnull

from tunegrove.functions.bands import power_of_ten_band
from tunegrove.functions.shares import safe_ratio
from tunegrove.operators.factors import find_most_similar_played
from tunegrove.operators.joins import with_totals
from tunegrove.operators.list_metrics import ranking_metrics_at_k
from tunegrove.plans.music.inputs import TOP_K, ListeningInputs
from tunegrove.sources.folders import InputFolder
from tunegrove.sources.scratch import materialize


def ranking_quality(spark: SparkSession, folder: str, *, k: int = TOP_K) -> DataFrame:
    """Compute hits, reciprocal rank and NDCG over each user's top ``k`` logged artists.

    Unscored rows are dropped. Each user-artist pair takes its maximum score and is relevant if any
    of its rows is positive. Users without a relevant artist are omitted.
    """
    scored_pairs = (
        InputFolder(spark, folder)
        .table("scored_pairs")
        .dropna(subset=["score"])
        .groupBy("user_id", "artist_id")
        .agg(F.max("score").alias("score"), bool_or("is_positive").alias("is_relevant"))
    )
    return ranking_metrics_at_k(materialize(scored_pairs), k)


def recommendation_exposure(
    spark: SparkSession, folder: str, *, k: int = TOP_K
) -> DataFrame:
    """Measure the stored model's popularity bias and artist coverage.

    The model's artists are bucketed by historical plays, in powers of ten. ``slots`` counts how
    often a bucket's artists appear across all users' recommendations.
    """
    inputs = ListeningInputs(spark, folder)
    model = inputs.stored_model
    slot_counts = (
        model.top_artists(k).groupBy("artist_id").agg(count("*").alias("slots"))
    )
    buckets = (
        model.artists.join(inputs.popularity.totals, "artist_id", "left")
        .join(slot_counts, "artist_id", "left")
        .groupBy(power_of_ten_band(col("score")).alias("min_plays"))
        .agg(
            count("*").alias("artists"),
            count("slots").alias("artists_shown"),
            zeroifnull(F.sum("slots")).alias("slots"),
        )
    )
    shares = with_totals(buckets, all=F.sum("slots")).withColumn(
        "slot_share", safe_ratio("slots", "all")
    )
    return shares.drop("all")


def recommendation_reasons(
    spark: SparkSession, folder: str, *, k: int = TOP_K
) -> DataFrame:
    """Recommend unplayed artists, explaining each with the most similar artist the user played.

    The reason is null if the user's history has no artist for which similarity can be computed.
    """
    inputs = ListeningInputs(spark, folder)
    model = inputs.stored_model
    history = materialize(inputs.history.select("user_id", "artist_id").distinct())
    recs = materialize(model.top_artists(k, heard=history))
    reasons = find_most_similar_played(recs, history, model.artists)
    return recs.join(reasons, ["user_id", "rank"], "left")
