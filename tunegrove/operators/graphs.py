"""Pointer chain resolution and connected components in a logarithmic number of passes."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64, zeroifnull

from tunegrove.operators.joins import lookup, union_all
from tunegrove.operators.kernels import find_component_representatives
from tunegrove.sources.scratch import (
    IterationStateStore,
    materialize,
    materialize_with_count,
)

# Pointer jumps between writes. With three, each pass quadruples the distance covered.
JUMPS_PER_PASS = 3
# Once the contracted graph has at most this many edges, it is finished in a single task.
LAST_LINKS = 100_000


def resolve_pointer_chains(pointers: DataFrame, source: str, target: str) -> DataFrame:
    """Resolve each ``source`` to a terminal id, one that has no pointer or points to itself.

    Adds ``final_id``, ``hops`` and ``loops``; the first two are null if the path enters a cycle.
    Uses pointer jumping, so the distance covered grows geometrically. A longer path always
    contains a shorter one, so once a pass resolves no new path, all remaining paths lead to
    cycles.
    """
    edges = pointers.where(col(source) != col(target))
    non_terminal = edges.select(
        col(source).alias("final_id"), lit(True).alias("_moves")
    )
    paths = lookup(
        pointers.withColumn("final_id", col(target)), non_terminal, "final_id"
    ).select(
        source,
        target,
        "final_id",
        (col(source) != col(target)).cast("bigint").alias("hops"),
        col("_moves").isNotNull().alias("loops"),
    )
    state = IterationStateStore(pointers.sparkSession)
    unresolved_count = None
    while True:
        paths = state.store(paths)
        previous_count = unresolved_count
        unresolved_count = paths.where("loops").count()
        if unresolved_count in (0, previous_count):
            break
        paths = paths.where("NOT loops").unionByName(_extend_paths(paths, source))
    is_resolved = ~col("loops")
    return paths.withColumns(
        {
            "final_id": when(is_resolved, col("final_id")),
            "hops": when(is_resolved, col("hops")).cast("int"),
        }
    )


def _extend_paths(paths: DataFrame, source: str) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    successors = paths.select(
        col(source).alias("_from"), struct("final_id", "hops", "loops").alias("_ahead")
    )
    unresolved = paths.where("loops")
    for _ in range(JUMPS_PER_PASS):
        extended = lookup(
            unresolved.withColumn("_from", col("final_id")), successors, "_from"
        ).withColumns(
            {
                "final_id": coalesce("_ahead.final_id", "final_id"),
                "hops": col("hops") + zeroifnull("_ahead.hops"),
                "loops": coalesce("_ahead.loops", "loops"),
            }
        )
        unresolved = extended.select(*paths.columns)
    return unresolved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``id, group_id, group_size`` per vertex, labelling components by their smallest id.

    Each level contracts the vertices connected within a bounded batch of edges and passes the
    remaining edges to the next level. A high-degree vertex is spread over many batches, so its
    neighbours are never collected in one place.
    """
    edges = links.select(col(left).alias("id"), col(right).alias("other"))
    levels = []
    for level in count():
        contracted = materialize(_contract_edges(edges, level))
        leaders = contracted.groupBy("id").agg(F.min("other").alias("leader"))
        levels.append(leaders)
        cross_edges = lookup(contracted, leaders, "id", "inner").where(
            col("other") != col("leader")
        )
        edges, edge_count = materialize_with_count(
            cross_edges.select(col("leader").alias("id"), "other").distinct()
        )
        if edge_count <= LAST_LINKS:
            levels.append(materialize(_local_components(edges)))
            break

    members = levels.pop()
    for leaders in reversed(levels):
        roots = members.toDF("leader", "_top")
        with_roots = lookup(leaders, roots, "leader")
        members = materialize(
            with_roots.select("id", coalesce("_top", "leader").alias("leader"))
        )
    components = members.groupBy("leader").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, components, "leader", "inner").drop("leader")


def _local_components(edges: DataFrame) -> DataFrame:
    """Compute ``id, leader`` in a single task. The caller must ensure that ``edges`` is small."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = [
                column.to_numpy() for column in pa.concat_batches(batches).columns
            ]
            yield pa.record_batch(
                list(find_component_representatives(*endpoints, *endpoints)),
                names=["id", "leader"],
            )

    return edges.coalesce(1).mapInArrow(label_components, "id bigint, leader bigint")


def _contract_edges(edges: DataFrame, level: int) -> DataFrame:
    """Map every vertex to one representative, ``other``, per batch that it appears in.

    Edges are sorted by vertex, so each vertex merges with at least all of its neighbours.
    Representatives are chosen at random, which shrinks even a long path by a constant fraction.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [column.to_numpy() for column in batch.columns]
            yield pa.record_batch(
                list(find_component_representatives(*arrays)), names=["id", "other"]
            )

    symmetric_edges = union_all([edges, edges.toDF("other", "id")]).distinct()
    sorted_edges = symmetric_edges.repartitionByRange(
        "id", "other"
    ).sortWithinPartitions("id")
    priorities = [xxhash64(lit(level), endpoint) for endpoint in ("id", "other")]
    return sorted_edges.select("id", "other", *priorities).mapInArrow(
        contract_batches, "id bigint, other bigint"
    )
