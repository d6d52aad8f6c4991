"""Reproducible random splits and negative sampling of unplayed artists."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, when

from tunegrove.functions.chance import DEFAULT_SEED, seeded_randint, uniform
from tunegrove.operators.joins import lookup, union_all
from tunegrove.operators.ordering import (
    repartition_for_window,
    add_global_row_number,
    running_sums,
)

HOLDOUT_FRACTION = 0.1


def is_held_out(
    key: str, seed: int = DEFAULT_SEED, fraction: float = HOLDOUT_FRACTION
) -> Column:
    """Flag a random ``fraction`` of the values of ``key`` as the holdout set."""
    return uniform(seed, "holdout", key) < fraction


def is_validation(
    key: str, seed: int = DEFAULT_SEED, fraction: float = HOLDOUT_FRACTION
) -> Column:
    """Flag a validation split of the training rows, sampled independently of ``is_held_out``."""
    return uniform(seed, "validation", key) < fraction


def random_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each value of ``key`` a uniformly random fold in ``[0, num_folds)``."""
    return seeded_randint(num_folds, seed, "fold", key).cast("int")


@dataclass(frozen=True)
class ArtistPool:
    """Artists to sample from: ``artist_id`` and a zero-based ``artist_index`` in id order."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, *dfs: DataFrame) -> "ArtistPool":
        """Build a pool from the distinct artists in ``dfs``."""
        artists = union_all(df.select("artist_id") for df in dfs).distinct()
        return cls(
            *add_global_row_number(artists, ["artist_id"], "artist_index", first=0)
        )


def sample_negatives(
    positives: DataFrame,
    pool: ArtistPool,
    seed: int = DEFAULT_SEED,
    limited_tries: bool = False,
) -> DataFrame:
    """Sample one unplayed artist per distinct positive pair, as ``user_id, draw_no, artist_id``.

    Sampling is uniform and with replacement. Instead of rejection sampling, each draw picks an
    index among the user's unplayed artists, and sorting draws and positives together gives the
    number of positives before that index. The cost is therefore linear in the number of positives,
    even for a user who has played nearly every artist.

    With ``limited_tries``, a user's negatives are capped at their number of unplayed artists: the
    expected yield of rejection sampling with one attempt per artist in the pool.
    """
    indexed_positives = lookup(positives, pool.table, "artist_id", "inner").select(
        "user_id", "artist_index", lit(1).alias("own")
    )
    indexed_positives, max_group_rows = repartition_for_window(
        indexed_positives, "user_id", like=positives, times=2
    )
    ranked = running_sums(
        indexed_positives, ["own"], ["user_id"], ["artist_index"], max_group_rows // 2
    )

    num_unplayed = pool.size - col("own_total")
    draw_no = col("own_before") + 1
    positive_slot = col("artist_index") - col("own_before")
    sampled_slot = seeded_randint(num_unplayed, seed, "negative", "user_id", draw_no)
    should_sample = draw_no <= num_unplayed if limited_tries else num_unplayed > 0
    slots = when(should_sample, array(positive_slot, sampled_slot)).otherwise(
        array(positive_slot)
    )
    exploded_slots = ranked.select(
        "user_id", draw_no.alias("draw_no"), posexplode(slots).alias("drawn", "slot")
    ).withColumn("own", 1 - col("drawn"))

    with_offsets = running_sums(
        exploded_slots,
        ["own"],
        ["user_id"],
        ["slot", "drawn", "draw_no"],
        max_group_rows,
    )
    negatives = with_offsets.where(col("drawn") == 1).select(
        "user_id", "draw_no", (col("slot") + col("own_before")).alias("artist_index")
    )
    return lookup(negatives, pool.table, "artist_index", "inner").drop("artist_index")
