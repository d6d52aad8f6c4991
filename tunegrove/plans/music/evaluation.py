"""Jobs that prepare evaluation data and evaluate recommenders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, isnan, lit, when

from tunegrove.functions.bands import power_of_ten_band
from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.operators import auc
from tunegrove.operators.joins import filter_by_ids, union_all
from tunegrove.operators.list_metrics import hit_rates, count_relevant
from tunegrove.operators.ordering import max_group_size
from tunegrove.operators.popularity import Popularity
from tunegrove.operators.sampling import ArtistPool, is_held_out, sample_negatives
from tunegrove.plans.music.inputs import (
    TOP_K,
    ListeningInputs,
    filter_complete_reports,
    deduplicate_reports,
)
from tunegrove.session import run_concurrently, create_small_table
from tunegrove.sources.folders import InputFolder
from tunegrove.sources.scratch import materialize


def _full_artist_pool(inputs: ListeningInputs) -> ArtistPool:
    reports = filter_complete_reports(inputs.feed)
    return ArtistPool.of(inputs.artists_in(inputs.raw_history, reports))


def _evaluation_log(spark: SparkSession, folder: str) -> DataFrame:
    return auc.label_weights(InputFolder(spark, folder).table("scored_pairs"))


def _logged_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    scored_pairs = _evaluation_log(spark, folder)
    return auc.pair_tallies(
        scored_pairs, most_rows=max_group_size(scored_pairs, "user_id")
    )


def artist_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Build the negative sampling pool: all history and feed artists, indexed from 0."""
    return _full_artist_pool(ListeningInputs(spark, folder)).table


def play_holdout_split(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a random 10% of the play reports. The split is deterministic for a given seed."""
    split = when(is_held_out("play_id", seed), "holdout").otherwise("train")
    reports = deduplicate_reports(ListeningInputs(spark, folder).feed)
    return reports.select(
        "play_id", "user_id", "artist_id", "play_count", split.alias("split")
    )


def negative_sample(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one random negative artist per reported artist for each user in the feed.

    Users who have reported over half of all artists are capped at the number of remaining artists.
    """
    inputs = ListeningInputs(spark, folder)
    pool = _full_artist_pool(inputs)
    return sample_negatives(
        materialize(inputs.reported_pairs), pool, seed, limited_tries=True
    )


def popularity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each play report by its artist's total historical plays, or null if there are none."""
    inputs = ListeningInputs(spark, folder)
    reports = inputs.reports.select("play_id", "user_id", "artist_id")
    return inputs.popularity.score(reports)


def user_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-user pair counts and AUC from a log of scored positive and negative artists."""
    return auc.auc_per_user(_logged_pair_counts(spark, folder))


def score_pair_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each user's AUC by score, counting the negatives ranked below a positive."""
    return auc.score_tallies(_evaluation_log(spark, folder))


def mean_user_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean per-user AUC with unscored rows included ('keep') and excluded ('drop')."""
    both_strategies = lit(["keep", "drop"])
    keep_only = lit(["keep"])
    is_scored = col("score").isNotNull() & ~isnan("score")
    pair_counts = _logged_pair_counts(spark, folder).withColumn(
        "cold_start", explode(when(is_scored, both_strategies).otherwise(keep_only))
    )
    per_user_auc = auc.auc_per_user(pair_counts, by=["cold_start"]).select(
        "cold_start", "auc"
    )
    placeholder_rows = create_small_table(
        spark, [("keep",), ("drop",)], "cold_start string"
    )
    return (
        per_user_auc.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("cold_start")
        .agg(count("auc").alias("users"), avg("auc").alias("mean_auc"))
    )


def auc_by_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean per-user AUC by user history size, bucketed in powers of ten."""
    activity = ListeningInputs(spark, folder).raw_history.groupBy("user_id").count()
    return (
        user_auc(spark, folder)
        .join(activity, "user_id", "left")
        .groupBy(power_of_ten_band(col("count")).alias("min_lines"))
        .agg(count("*").alias("users"), avg("auc").alias("mean_auc"))
    )


def _baseline_and_positives(
    spark: SparkSession, folder: str
) -> tuple[Popularity, DataFrame]:
    """Materialize the history's popularity baseline and the feed's positive pairs for reuse."""
    inputs = ListeningInputs(spark, folder)
    tables = [inputs.popularity.totals, auc.positive_pairs(inputs.reports)]
    totals, positives = run_concurrently(
        spark, [partial(materialize, table) for table in tables]
    )
    return Popularity(totals), positives


def popularity_auc(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the popularity baseline's mean per-user AUC on the feed using negative sampling."""
    baseline, positives = _baseline_and_positives(spark, folder)
    pool = ArtistPool.of(baseline.totals, positives)
    labelled = auc.with_sampled_negatives(positives, pool, seed)
    return auc.mean_auc(labelled, baseline.score, pool)


def popularity_auc_all_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the popularity baseline's per-user AUC with all unreported artists as negatives."""
    baseline, positives = _baseline_and_positives(spark, folder)
    artists = baseline.totals.select("artist_id").union(positives.select("artist_id"))
    return auc.auc_against_all_artists(
        positives, baseline.totals, artists.distinct().count()
    )


def factor_model_auc(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the stored model's mean per-user AUC on the feed using negative sampling.

    The 'keep' cold-start strategy uses all reports and scores unknown users or artists as NaN.
    'drop' uses only the reports whose user and artist both have a factor vector.
    """
    inputs = ListeningInputs(spark, folder)
    model = inputs.stored_model
    all_pairs = materialize(auc.positive_pairs(inputs.reports))
    known_pairs = filter_by_ids(
        filter_by_ids(all_pairs, "user_id", model.users), "artist_id", model.artists
    )

    def evaluate(cold_start: str, positives: DataFrame) -> DataFrame:
        pool = ArtistPool.of(positives)
        labelled = auc.with_sampled_negatives(positives, pool, seed)
        summary = auc.mean_auc(labelled, model.score, pool)
        return summary.select(lit(cold_start).alias("cold_start"), "*")

    evaluations = [
        partial(evaluate, "keep", all_pairs),
        partial(evaluate, "drop", known_pairs),
    ]
    return union_all(run_concurrently(spark, evaluations))


def top_five_hit_rates(
    spark: SparkSession, folder: str, *, k: int = TOP_K
) -> DataFrame:
    """Compare the top-k hit rates of the stored model and the popularity baseline on the feed.

    Both are evaluated on users who have a factor vector and at least one report.
    """
    inputs = ListeningInputs(spark, folder)
    model = inputs.stored_model
    relevant_pairs = materialize(
        filter_by_ids(inputs.reported_pairs, "user_id", model.users)
    )
    users = materialize(count_relevant(relevant_pairs))
    recs_by_model = {
        "factors": model.for_users(users).top_artists(k),
        "popularity": inputs.popularity.recommend(users, k),
    }
    return hit_rates(recs_by_model, relevant_pairs, users, k)
