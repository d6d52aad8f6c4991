"""Incremental daily top-k charts, updated from changed totals without a full scan.

Play counts can be negative, so a charted artist can drop below any other. Each day therefore keeps
a short list of candidates and a ``ceiling``, an upper bound on every other artist's total. A day's
totals are rescanned only if its k-th total falls to or below that bound.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tunegrove.operators.ordering import top_k_per_group
from tunegrove.sources.scratch import materialize
from tunegrove.sources.versions import VersionedTable
from tunegrove.streaming.runner import StreamJob
from tunegrove.streaming.tables import keep_latest

CONTENDERS_PER_PLACE = 10
TOTALS_COLUMNS = ["play_date", "artist_id", "total_plays"]


def update_charts(job: StreamJob, changes_df: DataFrame, k: int, version: int) -> None:
    """Upsert changed totals (``TOTALS_COLUMNS``) and refresh each affected day's top ``k``."""
    totals_table = job.tables.daily_totals
    version_col = lit(version).alias("version")
    candidates = VersionedTable(
        job.state / "contenders", partial(keep_latest, keys=["play_date"])
    )
    totals_table.merge(changes_df.select(*TOTALS_COLUMNS, version_col), version)
    if version <= 1:
        ranked_df = materialize(_rank(changes_df, k))
    else:
        ranked_df = materialize(
            _rerank(candidates.read(as_of=version - 1), changes_df, k)
        )
        rescan_df = ranked_df.where(
            (col("rank") == k) & (col("total_plays") <= col("ceiling"))
        )
        if rescan_dates := [row.play_date for row in rescan_df.collect()]:
            needs_rescan = col("play_date").isin(rescan_dates)
            recomputed_df = _rank(
                totals_table.read(needs_rescan).select(TOTALS_COLUMNS), k
            )
            ranked_df = materialize(
                ranked_df.where(~needs_rescan).unionByName(recomputed_df)
            )
    candidates.merge(ranked_df.select("*", version_col), version)
    chart_df = ranked_df.where(col("rank") <= k).select(
        "play_date", "rank", *TOTALS_COLUMNS[1:], version_col
    )
    job.tables.daily_chart.merge(chart_df, version)


def _rank(totals_df: DataFrame, k: int) -> DataFrame:
    """Return each day's ranked candidates; ``ceiling`` is null if no artist was excluded."""
    limit = CONTENDERS_PER_PLACE * k
    ranked_df = top_k_per_group(
        totals_df, "play_date", "total_plays", "artist_id", limit + 1
    )
    max_excluded = F.max(when(col("rank") > limit, col("total_plays")))
    bounded_df = ranked_df.withColumn(
        "ceiling", max_excluded.over(Window.partitionBy("play_date"))
    )
    return bounded_df.where(col("rank") <= limit)


def _rerank(candidates_df: DataFrame, changes_df: DataFrame, k: int) -> DataFrame:
    affected_df = candidates_df.join(
        changes_df.select("play_date").distinct(), "play_date", "left_semi"
    )
    unchanged_df = affected_df.join(changes_df, ["play_date", "artist_id"], "left_anti")
    previous_bounds_df = affected_df.groupBy("play_date").agg(
        F.max("ceiling").alias("before")
    )
    ranked_df = _rank(unchanged_df.select(TOTALS_COLUMNS).unionByName(changes_df), k)
    joined_df = ranked_df.join(previous_bounds_df, "play_date", "left")
    return joined_df.withColumn("ceiling", greatest("ceiling", "before")).drop("before")
