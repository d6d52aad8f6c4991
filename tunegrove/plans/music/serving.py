"""Jobs that generate scores and recommendations from a stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.operators.catalogue import attach_latest_name
from tunegrove.operators.factors import find_nearest_artists
from tunegrove.operators.joins import exclude_ids, lookup, union_all
from tunegrove.plans.music.inputs import EXAMPLE_USER, TOP_K, ListeningInputs
from tunegrove.sources.folders import InputFolder, OutputFolder
from tunegrove.sources.versions import VersionedTable


def factor_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct user-artist pair in the feed, using NaN if either vector is missing."""
    inputs = ListeningInputs(spark, folder)
    return inputs.stored_model.score(inputs.reported_pairs)


def candidate_items(
    spark: SparkSession, folder: str, *, user_id: int = EXAMPLE_USER
) -> DataFrame:
    """Score every artist in the stored model for one user, for downstream ranking."""
    return ListeningInputs(spark, folder).stored_model.candidates(user_id)


def named_top_artists_for_user(
    spark: SparkSession, folder: str, *, user_id: int = EXAMPLE_USER, k: int = TOP_K
) -> DataFrame:
    """Return catalogue rows for a user's top ``k`` artists. Unmatched artists leave rank gaps."""
    inputs = ListeningInputs(spark, folder)
    top_artists = inputs.stored_model.top_for_user(user_id, k)
    with_names = lookup(inputs.catalogue, top_artists, "artist_id", "inner")
    return with_names.select("line_no", "rank", "artist_id", "name", "score")


def factor_top_artists(
    spark: SparkSession, folder: str, *, k: int = TOP_K
) -> DataFrame:
    """Return the exact top ``k`` artists for each user in the model, including played artists."""
    return ListeningInputs(spark, folder).stored_model.top_artists(k)


def recommend_unheard(spark: SparkSession, folder: str, *, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` artists for each user in the model, excluding those in their history."""
    inputs = ListeningInputs(spark, folder)
    return inputs.stored_model.top_artists(k, heard=inputs.history)


def approx_top_artists(
    spark: SparkSession,
    folder: str,
    *,
    k: int = TOP_K,
    recall: float = 0.98,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Approximate each user's top ``k`` artists from a candidate set, for very large catalogues.

    ``recall`` is the approximate fraction of rows in their user's true top ``k``. Scores are exact.
    """
    return (
        ListeningInputs(spark, folder)
        .stored_model.shortlisted(k, recall, seed)
        .top_artists(k)
    )


def similar_artists(spark: SparkSession, folder: str, *, k: int = TOP_K) -> DataFrame:
    """Find each artist's ``k`` nearest neighbours by cosine similarity of their factor vectors."""
    return find_nearest_artists(InputFolder(spark, folder).table("artist_factors"), k)


def recommendation_table_publish(
    spark: SparkSession, folder: str, *, output: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Publish recommendations with artist names for every user in the feed.

    Cold-start users fall back to the most-played artists. Each run with the same ``output`` adds a
    version of the ``published`` table. Readers see the previous version until it is complete.
    """
    inputs = ListeningInputs(spark, folder)
    model = inputs.stored_model
    active_users = inputs.feed.select("user_id").dropna().distinct()
    cold_start_users = exclude_ids(active_users, "user_id", model.users)
    recs_by_source = {
        "model": model.for_users(active_users).top_artists(k),
        "popular": inputs.popularity.recommend(cold_start_users, k),
    }
    all_recs = union_all(
        recs.withColumn("source", lit(source))
        for source, recs in recs_by_source.items()
    )
    with_names = attach_latest_name(all_recs, inputs.catalogue)
    table = VersionedTable(OutputFolder(spark, output).location / "published")
    table.replace(
        with_names.select("user_id", "rank", "source", "artist_id", "name", "score")
    )
    return table.read()
