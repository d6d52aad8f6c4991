"""Scores, recommendations and neighbours from a model's user and artist vectors."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from tunegrove.functions.chance import DEFAULT_SEED, uniform
from tunegrove.functions.vectors import dot, norm
from tunegrove.operators.directions import find_cosine_neighbors
from tunegrove.operators.joins import filter_by_ids, lookup
from tunegrove.operators.nearest import TopKSearch
from tunegrove.operators.ordering import top_k_rows
from tunegrove.sources.scratch import materialize

# Similarities are compared at this precision, so that parallel vectors tie.
SIMILARITY_DECIMALS = 9
# Maximum number of users sampled to estimate how much of the catalogue approximate search needs.
PANEL_USERS = 1_000


def get_vector_size(vectors: DataFrame) -> int:
    """Return the dimension of ``features``, or an arbitrary 1 if the DataFrame is empty."""
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 1


@dataclass(frozen=True)
class FactorModel:
    """Tables of ``user_id, features`` and ``artist_id, features`` with ``size`` factors each.

    A score is the dot product of two vectors in double precision. It is neither a play count nor
    a probability. Ties are broken by the smaller artist id.
    """

    users: DataFrame
    artists: DataFrame
    size: int

    def for_users(self, user_ids: DataFrame) -> "FactorModel":
        """Return the model restricted to the users in ``user_ids``."""
        return replace(
            self, users=materialize(filter_by_ids(self.users, "user_id", user_ids))
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score`` to rows of ``user_id, artist_id``; NaN where either has no vector."""
        users = self.users.select("user_id", col("features").alias("_user"))
        artists = self.artists.select("artist_id", col("features").alias("_artist"))
        # Join artists first: the first vector may be shuffled, and repeated artist vectors
        # compress better.
        joined = lookup(lookup(pairs, artists, "artist_id"), users, "user_id")
        score = coalesce(dot("_user", "_artist", self.size), lit(float("nan")))
        return joined.withColumn("score", score).drop("_user", "_artist")

    def candidates(self, user_id: int) -> DataFrame:
        """Return ``user_id, artist_id, score`` for every artist; empty if the user is unknown."""
        user = self.users.where(col("user_id") == user_id).first()
        vector = lit(user.features if user else None).cast("array<double>")
        artists = self.artists.withColumn("_user", vector).where(
            col("_user").isNotNull()
        )
        return artists.select(
            lit(user_id).cast("bigint").alias("user_id"),
            "artist_id",
            dot("_user", "features", self.size).alias("score"),
        )

    def top_for_user(self, user_id: int, k: int) -> DataFrame:
        """Return ``rank, user_id, artist_id, score`` for one user's top ``k`` artists."""
        return top_k_rows(self.candidates(user_id), "score", "artist_id", k)

    def top_artists(
        self, k: int, heard: DataFrame | None = None, decimals: int | None = None
    ) -> DataFrame:
        """Return ``user_id, rank, artist_id, score`` for every user's top ``k`` artists.

        User-artist pairs in ``heard`` are excluded. If ``decimals`` is set, scores are rounded
        before ranking.
        """
        matches = TopKSearch(k, self.size, decimals).run(
            self.users.select("user_id", "features"),
            self.artists.select("artist_id", "features"),
            None if heard is None else heard.select("user_id", "artist_id"),
        )
        return matches.toDF("user_id", "rank", "artist_id", "score")

    def shortlisted(
        self, k: int, recall: float, seed: int = DEFAULT_SEED
    ) -> "FactorModel":
        """Return the model pruned to the artists needed for a top-``k`` recall of about ``recall``.

        Low-norm vectors rarely score highest. The norm threshold is estimated from an exact search
        for a random sample of users, so it adapts to the model.
        """
        vector_norm = norm("features", self.size)
        shuffled_users = self.users.where(vector_norm > 0).orderBy(
            uniform(seed, "panel", "user_id")
        )
        sample = (
            shuffled_users.limit(PANEL_USERS).select("user_id", "features").toArrow()
        )
        matches = TopKSearch(k, self.size).scan(
            sample, self.artists.select("artist_id", "features")
        )
        matched_artists = self.artists.join(
            broadcast(matches), col("artist_id") == col("match_id")
        )
        norms_by_user = (
            matched_artists.groupBy("query_id")
            .agg(collect_list(vector_norm).alias("lengths"))
            .collect()
        )
        if not norms_by_user:
            return self
        norms = sorted(value for user in norms_by_user for value in user.lengths)
        # A threshold at the smallest norm in any one user's top k is guaranteed to keep k artists.
        max_threshold = max(min(user.lengths) for user in norms_by_user)
        threshold = min(norms[int((1 - recall) * (len(norms) - 1))], max_threshold)
        return replace(
            self, artists=materialize(self.artists.where(vector_norm >= threshold))
        )


def _normalize_vectors(artists: DataFrame, size: int) -> DataFrame:
    """Return unit vectors as ``artist_id, direction``, dropping zero vectors."""
    nonzero = artists.withColumn("length", norm("features", size)).where(
        col("length") > 0
    )
    components_sql = ", ".join(f"features[{i}] / length" for i in range(size))
    return nonzero.selectExpr("artist_id", f"array({components_sql}) AS direction")


def find_nearest_artists(artists: DataFrame, k: int) -> DataFrame:
    """Return ``artist_id, rank, similar_id, similarity`` for the top ``k`` cosine neighbours."""
    size = get_vector_size(artists)
    matches = find_cosine_neighbors(
        _normalize_vectors(artists, size), k, size, SIMILARITY_DECIMALS
    )
    return matches.toDF("artist_id", "rank", "similar_id", "similarity")


def find_most_similar_played(
    recommendations: DataFrame, plays: DataFrame, artists: DataFrame
) -> DataFrame:
    """For each recommendation, find the most similar artist that the user has played.

    Returns ``user_id, rank, played_id, similarity``. Each user's short recommendation list is
    joined onto their plays, which avoids grouping the plays by user.
    """
    size = get_vector_size(artists)
    unit_vectors = _normalize_vectors(artists, size)
    entry = struct("rank", col("direction").alias("listed"))
    entries_by_user = (
        lookup(recommendations, unit_vectors, "artist_id", "inner")
        .groupBy("user_id")
        .agg(collect_list(entry).alias("entries"))
    )
    played = lookup(
        plays.select("user_id", "artist_id"), unit_vectors, "artist_id", "inner"
    )
    pairs = lookup(played, entries_by_user, "user_id", "inner").select(
        "*", inline("entries")
    )
    neg_similarity = -F.round(dot("direction", "listed", size), SIMILARITY_DECIMALS)
    # This aggregate sorts its input, so the vectors are dropped first.
    pairs = pairs.select("user_id", "rank", neg_similarity.alias("unlike"), "artist_id")
    closest = F.min(struct("unlike", "artist_id"))
    return pairs.groupBy("user_id", "rank").agg(
        closest.artist_id.alias("played_id"), (-closest.unlike).alias("similarity")
    )
