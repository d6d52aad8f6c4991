"""Exact k-nearest-neighbour search over unit vectors, using a cluster-based index.

Vectors are clustered into small *cells* around learned centroids, and neighbouring cells are
grouped into task-sized shards (*racks*). Each query first searches its own cell to get a lower
bound on its k-th best score. It then searches only the cells whose angular radius allows a score
that high: first in its own shard, then in any other shard with such a cell. Cell size is constant,
so as the catalogue grows the cells get narrower and a smaller fraction of all pairs is scored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tunegrove.operators.cells import (
    Cells,
    CellIndex,
    fit_centroids,
    find_nearest_centroids,
)
from tunegrove.operators.joins import lookup
from tunegrove.operators.kernels import to_matrix
from tunegrove.operators.nearest import MATCHES_SCHEMA
from tunegrove.operators.ordering import top_k_per_group
from tunegrove.sources.scratch import materialize

CELL_ROWS = 256
RACK_ROWS = 131_072
# Queries per shard replica. Matching the shard size keeps the replicated data no larger than the
# queries; a smaller number is used only to keep all cores busy.
VISITOR_ROWS = RACK_ROWS
MIN_QUERIES_PER_TASK = 16_384
# Maximum number of cells (every task receives all centroids), and training samples per centroid.
MAX_CELLS = 16_384
SAMPLES_PER_CELL = 16


def find_cosine_neighbors(
    unit_vectors: DataFrame, k: int, size: int, decimals: int
) -> DataFrame:
    """Find each vector's top ``k`` neighbours by rounded cosine similarity, excluding itself.

    ``unit_vectors`` has a unique id and a vector of dimension ``size``. Returns
    ``query_id, rank, match_id, score``, with ties broken by the smaller id.
    """
    spark = unit_vectors.sparkSession
    unit_vectors = unit_vectors.toDF("id", "vector")
    cell_count = min(MAX_CELLS, math.ceil(unit_vectors.count() / CELL_ROWS))
    if not cell_count:
        return spark.createDataFrame([], MATCHES_SCHEMA)
    sample = (
        unit_vectors.orderBy(xxhash64("id"))
        .limit(SAMPLES_PER_CELL * cell_count)
        .toArrow()
    )
    centroids = fit_centroids(
        to_matrix(sample["vector"].combine_chunks(), size), cell_count
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids, similarities = find_nearest_centroids(
                to_matrix(batch["vector"], size), centroids
            )
            yield batch.append_column("cell", cell_ids).append_column(
                "closeness", similarities
            )

    schema = f"{unit_vectors.schema.toDDL()}, cell bigint, closeness double"
    clustered = materialize(unit_vectors.mapInArrow(assign_cells, schema))
    cell_stats = clustered.groupBy("cell").agg(count("*"), F.min("closeness")).collect()
    cells = Cells.measured(centroids, cell_stats, RACK_ROWS)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = cells.rack_of(batch["cell"].to_numpy(), batch["lot"].to_numpy())
            yield batch.drop_columns("lot").append_column("rack", shard_ids)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], size)
            min_scores = batch["floor"].to_numpy()
            for rows, shard_ids in cells.racks_in_reach(vectors, min_scores):
                is_remote = shard_ids != batch["rack"].to_numpy()[rows]
                yield batch.take(rows[is_remote]).set_column(
                    3, "rack", shard_ids[is_remote]
                )

    hashed = clustered.select("id", "vector", "cell", xxhash64("id").alias("lot"))
    sharded = hashed.mapInArrow(
        assign_shards, f"{unit_vectors.schema.toDDL()}, cell bigint, rack bigint"
    )
    sharded = materialize(sharded)
    # Among duplicate vectors, only the k + 1 smallest ids can appear in any result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = sharded.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= k + 1
    )
    if cells.rack_count > 1:
        candidates = materialize(candidates)
    local_matches = _search_cell_indexes(
        sharded.withColumn("floor", lit(-np.inf)), candidates, cells, k, decimals
    )
    if cells.rack_count == 1:
        return local_matches
    local_matches = materialize(local_matches)
    min_scores = local_matches.where(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    queries = sharded.join(min_scores, "id", "left").fillna({"floor": -np.inf})
    remote_queries = materialize(queries.mapInArrow(route_queries, queries.schema))
    remote_matches = _search_cell_indexes(
        remote_queries, candidates, cells, k, decimals
    )
    return top_k_per_group(
        local_matches.unionByName(remote_matches), "query_id", "score", "match_id", k
    )


def _search_cell_indexes(
    queries: DataFrame, candidates: DataFrame, cells: Cells, k: int, decimals: int
) -> DataFrame:
    """Score the queries routed to each shard, replicating hot shards and salting their queries."""
    size = cells.axes.shape[1]

    def to_arrays(table: pa.Table) -> tuple:
        vectors = to_matrix(table["vector"].combine_chunks(), size)
        return table["id"].to_numpy(), vectors, table["cell"].to_numpy()

    def search_shard(shard_queries: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        index = CellIndex(cells, *to_arrays(shard_candidates))
        ids, scores = index.best(
            *to_arrays(shard_queries), shard_queries["floor"].to_numpy(), k, decimals
        )
        rows, positions = np.nonzero(scores > -np.inf)
        columns = (
            shard_queries["id"].take(rows),
            (positions + 1).astype(np.int32),
            ids[rows, positions],
        )
        names = ["query_id", "rank", "match_id", "score"]
        return pa.table([*columns, scores[rows, positions]], names=names)

    queries_per_core = (
        queries.count() // queries.sparkSession.sparkContext.defaultParallelism
    )
    queries_per_replica = min(VISITOR_ROWS, max(MIN_QUERIES_PER_TASK, queries_per_core))
    replica_counts = queries.groupBy("rack").agg(
        ceil(count("*") / queries_per_replica).alias("copies")
    )
    salted_queries = lookup(queries, replica_counts, "rack", "inner").withColumn(
        "copy", pmod(F.hash("id"), col("copies"))
    )
    replicas = lookup(candidates, replica_counts, "rack", "inner").select(
        *(col(name).alias(name) for name in ("rack", "id", "vector", "cell")),
        expr("explode(sequence(0L, copies - 1)) AS copy"),
    )
    cogrouped = salted_queries.groupBy("rack", "copy").cogroup(
        replicas.groupBy("rack", "copy")
    )
    return cogrouped.applyInArrow(search_shard, MATCHES_SCHEMA)
