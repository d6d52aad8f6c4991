"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into slices. Each slice gives a query one *list* of partial scores, and a
candidate's score is the sum of its entries in the lists (Cao and Wang, "Efficient Top-K Query
Calculation in Distributed Networks", 2004).

1. Each candidate block shortlists the top entries of its local lists. The ``k``-th best score in
   a query's shortlist is its *cutoff*, a lower bound on the score of any true match.
2. The cutoff is sent to every block. A candidate that reaches it must reach an equal share of it
   in some list, so only entries at or above that threshold are collected, and they bound each sum.
3. Candidates whose upper bound reaches the cutoff are scored exactly, and the best are ranked.

Queries are also split into blocks, so a task holds one block per side and no table is broadcast.
A vector's slices are in the same block, so the last two phases share a pass and pairs are never
shuffled: a block emits at most ``k`` rows per query, regardless of ties.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from tunegrove.llm.kernels.score_lists import MIN_SCORE, ScoreLists
from tunegrove.llm.steps import stored
from tunegrove.operators.ordering import top_k_per_group
from tunegrove.sources.scratch import materialize, materialize_with_metrics

# Scores and their bounds fit in 64 bits as long as every vector's squared norm is below this.
MAX_SQUARED_NORM = 2.0**61
# With more tiles than this, a task processes several tiles sequentially.
MAX_TASKS = 100_000
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, a component is null or not finite, or their
    scores could overflow 64 bits. Rows are deduplicated by id, keeping the greatest vector.
    All other columns are dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    vectors = valid_df.select(
        col("vec_id").cast("bigint"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


@stored
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by ``quantize``. A query never matches its own id,
    and gets all other candidates if there are fewer than ``k``. Ties go to the smaller ``vec_id``.
    Shorter vectors are treated as zero-padded. If either input is empty, so is the result.
    """
    if min(k, lists, block_rows) < 1:
        raise ValueError("k, lists and block_rows must be positive")
    metrics = {"rows": count("*"), "size": F.max(size("vector"))}
    queries, query_stats = materialize_with_metrics(
        queries.select("vec_id", "vector"), **metrics
    )
    candidates, candidate_stats = materialize_with_metrics(
        candidates.select("vec_id", "vector"), **metrics
    )
    search = ScoreLists(
        k, lists, size=max(query_stats["size"] or 0, candidate_stats["size"] or 0)
    )
    grid_rows, grid_cols = (
        max(1, math.ceil(stats["rows"] / block_rows))
        for stats in (query_stats, candidate_stats)
    )

    def run_phase(with_cutoffs: DataFrame, phase: Callable) -> DataFrame:
        tiles = _cogroup_tiles(with_cutoffs, candidates, grid_rows, grid_cols)
        matches = tiles.applyInArrow(
            lambda left, right: phase(left, right), MATCHES_SCHEMA
        )
        return top_k_per_group(matches, "query_id", "score", "vec_id", k)

    shortlist = run_phase(queries.withColumn("cutoff", lit(MIN_SCORE)), search.nominate)
    cutoffs = shortlist.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    bounded_queries = queries.join(materialize(cutoffs), "vec_id", "left").fillna(
        {"cutoff": MIN_SCORE}
    )
    return run_phase(bounded_queries, search.settle).select(
        "query_id", "rank", "vec_id", "score"
    )


def _cogroup_tiles(
    queries: DataFrame, candidates: DataFrame, grid_rows: int, grid_cols: int
) -> PandasCogroupedOps:
    """Cogroup each of ``grid_rows`` query blocks with each of ``grid_cols`` candidate blocks."""
    row_offset = pmod(xxhash64("vec_id"), grid_rows) * grid_cols
    col_index = pmod(xxhash64("vec_id"), grid_cols)
    query_tiles = sequence(row_offset, row_offset + grid_cols - 1)
    candidate_tiles = sequence(
        col_index, col_index + (grid_rows - 1) * grid_cols, lit(grid_cols)
    )
    grouped_queries, grouped_candidates = (
        df.withColumn("tile", explode(tiles))
        .repartition(min(grid_rows * grid_cols, MAX_TASKS), "tile")
        .groupBy("tile")
        for df, tiles in ((queries, query_tiles), (candidates, candidate_tiles))
    )
    return grouped_queries.cogroup(grouped_candidates)
