"""Popularity baseline that gives an artist the same score for every user."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, struct

from tunegrove.operators.joins import lookup
from tunegrove.operators.ordering import top_k_rows


@dataclass(frozen=True)
class Popularity:
    """Artist popularity as ``artist_id, score``, scored by total plays rather than listeners."""

    totals: DataFrame

    @classmethod
    def of(cls, plays: DataFrame) -> "Popularity":
        return cls(plays.groupBy("artist_id").agg(F.sum("play_count").alias("score")))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, which is null for an artist that was never played."""
        return lookup(pairs, self.totals, "artist_id")

    def recommend(self, users: DataFrame, k: int) -> DataFrame:
        """Recommend the global top ``k`` artists to each user: ``user_id, rank, artist_id, score``."""
        top_artists = top_k_rows(self.totals, "score", "artist_id", k).agg(
            collect_list(struct("*"))
        )
        recommendations = users.select("user_id", top_artists.scalar().alias("chart"))
        return recommendations.select("user_id", inline("chart"))
