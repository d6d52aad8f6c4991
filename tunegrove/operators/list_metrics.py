"""Top-k metrics for recommendation lists. Unlike AUC, they reward only the highest ranks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    zeroifnull,
)

from tunegrove.operators.joins import lookup, union_all
from tunegrove.operators.ordering import top_k_per_group
from tunegrove.session import create_small_table


def count_relevant(relevant_pairs: DataFrame) -> DataFrame:
    """Count relevant pairs per user as ``user_id, relevant``. The pairs must be distinct."""
    return relevant_pairs.groupBy("user_id").agg(count("*").alias("relevant"))


def hit_rates(
    lists_by_scorer: Mapping[str, DataFrame],
    relevant_pairs: DataFrame,
    relevant_counts: DataFrame,
    k: int,
) -> DataFrame:
    """Compute hits, mean precision and recall at ``k``, and distinct artists shown per ``scorer``.

    ``relevant_pairs`` holds the distinct pairs that count as hits, and ``relevant_counts`` is the
    result of ``count_relevant`` for them.
    """
    recommendations = union_all(
        df.select(lit(scorer).alias("scorer"), "user_id", "artist_id")
        for scorer, df in lists_by_scorer.items()
    )
    recall_weights = lookup(relevant_pairs, relevant_counts, "user_id").withColumn(
        "recall", 1 / col("relevant")
    )
    scorers = create_small_table(
        relevant_counts.sparkSession,
        [(scorer,) for scorer in lists_by_scorer],
        "scorer string",
    )
    user_count = lit(relevant_counts.count()).cast("bigint")
    return (
        recommendations.join(recall_weights, ["user_id", "artist_id"], "left")
        .unionByName(scorers, allowMissingColumns=True)
        .groupBy("scorer")
        .agg(
            user_count.alias("users"),
            count("recall").alias("hits"),
            try_divide(count("recall"), k * user_count).alias("mean_precision"),
            try_divide(zeroifnull(F.sum("recall")), user_count).alias("mean_recall"),
            count_distinct("artist_id").alias("artists_shown"),
        )
    )


def _discount(rank: Column) -> Column:
    return 1 / log2(rank + 1)


def ranking_metrics_at_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``user_id, relevant, hits, reciprocal_rank, ndcg`` per user with a relevant artist.

    ``candidates`` has distinct ``user_id, artist_id`` pairs with a ``score`` and ``is_relevant``.
    """
    hits = (
        top_k_per_group(candidates, "user_id", "score", "artist_id", k)
        .where("is_relevant")
        .groupBy("user_id")
        .agg(
            count("*").alias("hits"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
            F.sum(_discount(col("rank"))).alias("gain"),
        )
    )
    ideal_ranks = sequence(lit(1), least("relevant", lit(k)))
    ideal_dcg = aggregate(
        ideal_ranks, lit(0.0), lambda acc, rank: acc + _discount(rank)
    )
    user_metrics = count_relevant(candidates.where("is_relevant")).join(
        hits, "user_id", "left"
    )
    return (
        user_metrics.fillna(0).withColumn("ndcg", col("gain") / ideal_dcg).drop("gain")
    )
