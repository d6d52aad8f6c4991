"""Streaming jobs for the music recommender.

Play reports can be redelivered at any time and must be counted however late they arrive, so no
watermark is set. Spark's state store holds the seen IDs and running sums, and each batch looks up
only its own keys. Aliases and stored factor vectors are prepared once per run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tunegrove.functions.bands import utc_date
from tunegrove.operators import als
from tunegrove.operators.aliases import canonicalize
from tunegrove.operators.factors import get_vector_size
from tunegrove.operators.joins import stream_lookup
from tunegrove.operators.least_squares import LeastSquares
from tunegrove.operators.listening_lines import parse_plays, play_faults
from tunegrove.operators.nearest import TopKSearch
from tunegrove.plans.music.inputs import TOP_K, ListeningInputs, deduplicate_reports
from tunegrove.sources.scratch import materialize
from tunegrove.sources.text import number_lines
from tunegrove.sources.versions import KEEP_VERSIONS, VersionedTable
from tunegrove.streaming.charts import update_charts
from tunegrove.streaming.runner import StreamJob

# Compare streaming scores at this precision so that summation order cannot affect the ranking.
SCORE_DECIMALS = 9


def _play_totals(plays_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate running totals by ``keys``. Rows with no ``play_id`` add plays but not reports."""
    return plays_df.groupBy(*keys).agg(
        F.sum("play_count").alias("total_plays"),
        count("play_id").alias("reports"),
        F.max("played_at").alias("last_played_at"),
    )


def stream_play_counts(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Parse incoming play lines and append to ``play_counts`` and ``play_quarantine``.

    Returns one row per line, with ``status`` set to 'loaded' or 'quarantined'. Raw text lines are
    numbered consecutively across batches, and the numbers are stable when a batch is replayed.
    """
    job = StreamJob(spark, folder, output, "play_counts", keep_versions)
    aliases_df = materialize(ListeningInputs(spark, folder).aliases)
    counts_table = job.tables.play_counts
    quarantine_table = job.tables.play_quarantine
    offsets_table = VersionedTable(
        job.state / "lines", lambda df: df.agg(F.max("last").alias("last"))
    )

    def process_batch(lines_df: DataFrame, version: int) -> None:
        if "line_no" not in lines_df.columns:
            last_line_no = (
                offsets_table.read(as_of=version - 1).first()[0]
                if version > 1
                else None
            )
            lines_df = materialize(
                number_lines(lines_df, first=(last_line_no or 0) + 1)
            )
            offsets_table.merge(lines_df.selectExpr("line_no AS last"), version)
        counts_table.merge(canonicalize(parse_plays(lines_df), aliases_df), version)
        quarantine_table.merge(play_faults(lines_df), version)

    job.drain(job.arrivals("play_lines", arrivals), process_batch)
    loaded_df = counts_table.read().withColumn("status", lit("loaded"))
    quarantined_df = quarantine_table.read().select(
        "line_no", lit("quarantined").alias("status")
    )
    return quarantined_df.unionByName(loaded_df, allowMissingColumns=True)


def play_totals_upsert(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Upsert total plays per user and artist from the stream, bootstrapping from the history.

    Existing pairs are updated and new ones inserted. Replaying a batch is idempotent.
    """
    job = StreamJob(spark, folder, output, "play_totals", keep_versions)
    inputs = ListeningInputs(spark, folder)
    totals_table = job.tables.play_totals
    history_df = job.opening(
        "history", lambda: inputs.history.select(*als.ID_COLUMNS, "play_count")
    )
    reports_df = canonicalize(
        deduplicate_reports(job.arrivals("plays", arrivals)), inputs.aliases
    )
    plays_df = reports_df.unionByName(history_df, allowMissingColumns=True)
    job.upsert(_play_totals(plays_df, *als.ID_COLUMNS), totals_table)
    return totals_table.read()


def stream_artist_popularity(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Update each artist's report count, total plays and last play time from the stream."""
    job = StreamJob(spark, folder, output, "artist_popularity", keep_versions)
    aliases_df = ListeningInputs(spark, folder).aliases
    totals_table = job.tables.artist_totals
    reports_df = canonicalize(
        deduplicate_reports(job.arrivals("plays", arrivals)), aliases_df
    )
    job.upsert(_play_totals(reports_df, "artist_id"), totals_table)
    return totals_table.read().select(
        "artist_id", "reports", "total_plays", "last_played_at"
    )


def stream_daily_chart(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    k: int = TOP_K,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Update the ``k`` most-played artists per UTC day, correcting past days for late reports."""
    job = StreamJob(spark, folder, output, "daily_chart", keep_versions)
    aliases_df = ListeningInputs(spark, folder).aliases
    chart_table = job.tables.daily_chart
    reports_df = deduplicate_reports(
        job.arrivals("plays", arrivals).where("played_at IS NOT NULL")
    )
    totals_df = (
        canonicalize(reports_df, aliases_df)
        .groupBy(utc_date(col("played_at")).alias("play_date"), "artist_id")
        .agg(F.sum("play_count").alias("total_plays"))
    )
    job.drain_stateful(
        totals_df, lambda df, version: update_charts(job, df, k, version)
    )
    return chart_table.read().drop("version")


def stream_factor_scores(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Score incoming reports with the stored model and append to ``report_scores``."""
    job = StreamJob(spark, folder, output, "factor_scores", keep_versions)
    inputs = ListeningInputs(spark, folder)
    scores_table = job.tables.report_scores
    model = inputs.stored_model
    aliases_df = materialize(inputs.aliases)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        scores_table.merge(model.score(canonicalize(batch_df, aliases_df)), version)

    reports_df = deduplicate_reports(job.arrivals("plays", arrivals))
    job.drain_stateful(reports_df.select("play_id", *als.ID_COLUMNS), process_batch)
    return scores_table.read()


def stream_recommendations(
    spark: SparkSession,
    folder: str,
    arrivals: DataFrame | None = None,
    *,
    output: str | None = None,
    k: int = TOP_K,
    reg_param: float = als.TUNED_SETTINGS.reg_param,
    alpha: float = als.TUNED_SETTINGS.alpha,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Update each user's top ``k`` recommendations from new plays, holding artist factors fixed.

    Per-user state is one fixed-size row with the running sums of the least-squares equations. Each
    batch adds to those sums, then re-solves and re-ranks only the affected users.
    """
    job = StreamJob(spark, folder, output, "recommendations", keep_versions)
    inputs = ListeningInputs(spark, folder)
    recs_table = job.tables.recommendations
    factors_df = inputs.folder.table("artist_factors")
    solver = LeastSquares(get_vector_size(factors_df), reg_param, alpha)
    gram = solver.gram(factors_df)
    reports_df = canonicalize(
        deduplicate_reports(job.arrivals("plays", arrivals)), inputs.aliases
    )
    sums_df = solver.total_sums(
        stream_lookup(reports_df, factors_df, "artist_id", "inner"), "user_id"
    )

    with TopKSearch(k, solver.size, SCORE_DECIMALS).among(factors_df) as find_top_k:

        def process_batch(changes_df: DataFrame, version: int) -> None:
            users_df = materialize(
                solver.solve(changes_df, "user_id", gram).where("liked > 0")
            )
            top_k_df = find_top_k(users_df.select("user_id", "features"))
            recs_df = top_k_df.toDF("user_id", "rank", "artist_id", "score")
            recs_table.merge(recs_df.withColumn("version", lit(version)), version)

        job.drain_stateful(sums_df, process_batch)
    return recs_table.read().drop("version")
