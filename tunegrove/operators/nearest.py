"""Exact top-``k`` maximum inner product search that avoids scoring all query-candidate pairs.

1. The *head* is a bounded set of the highest-norm candidates, and is broadcast. Each query scans it
   by descending norm until no remaining vector can beat its ``k``-th score, the pruning threshold
   (``floor``). Learned vectors vary widely in norm, so this resolves nearly all queries without
   shuffling pairs.
2. The remaining *tail* is clustered by direction into *cones*, and each cone is split by norm into
   bounded buckets (``pack``). An unresolved query is joined first to the buckets of its own cone,
   which raises its threshold, and then to any other buckets that could still meet that threshold.

The bounds follow Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a
Matrix Product" (2015), and Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012).
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tunegrove.functions.vectors import norm
from tunegrove.operators.joins import exclude_ids, lookup, union_all
from tunegrove.operators.kernels import (
    RELATIVE_TOLERANCE,
    Shelf,
    cone_cosines,
    to_matrix,
    rounding_step,
)
from tunegrove.operators.ordering import (
    add_global_row_number,
    running_sums,
    top_k_per_group,
)
from tunegrove.session import task_count
from tunegrove.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Broadcast all candidates up to this many values (40 MB); above it, only the highest-norm ones.
WHOLE_HEAD_VALUES = 5_000_000
HEAD_ROWS = 65_536
# The head also includes the smallest ids, which win the tie-break when all scores are zero.
SMALLEST_IDS = 64
# Candidates per bucket, and queries scored against a bucket per call.
PACK_ROWS = 4_096
VISITOR_ROWS = 16_384
# Cap on the number of cones, since their axes are sent to every task.
MAX_CONES = 16_384
# Batch size for comparing rows with all cone axes.
ROUTING_ROWS = 256

MATCHES_SCHEMA = "query_id bigint, rank int, match_id bigint, score double"


@dataclass(frozen=True)
class TopKSearch:
    """Top-``k`` inner product search over vectors of dimension ``size``.

    Ties go to the smaller ``match_id``. If ``decimals`` is set, scores are rounded before they are
    ranked.
    """

    k: int
    size: int
    decimals: int | None = None

    def run(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        exclusions: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's top matches as ``query_id, rank, match_id, score``.

        ``queries`` and ``candidates`` each hold a unique id and a vector. Both are read several
        times, so they should be materialized. ``exclusions`` lists pairs of query id and candidate
        id that must not match.
        """
        with self.among(candidates, exclusions) as find_matches:
            return materialize(find_matches(queries))

    @contextmanager
    def among(
        self, candidates: DataFrame, exclusions: DataFrame | None = None
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Index ``candidates`` once and yield a function that matches queries against them.

        Materialize its results inside the ``with`` block: the broadcast head is destroyed on exit.
        """
        spark = candidates.sparkSession
        candidates = candidates.toDF("match_id", "vector")
        exclusions = (
            None if exclusions is None else exclusions.toDF("query_id", "match_id")
        )
        count = candidates.count()
        if not count:
            yield lambda _: spark.createDataFrame([], MATCHES_SCHEMA)
            return
        head, tail = candidates, None
        if count * self.size > WHOLE_HEAD_VALUES:
            head, tail_df = self._divide(
                candidates, count, any_barred=exclusions is not None
            )
            tail = _Tail(tail_df, self.size)
        build_index, _ = self._matcher()
        head_index = spark.sparkContext.broadcast(tuple(build_index(head.toArrow())))

        def find_matches(queries: DataFrame) -> DataFrame:
            queries = queries.toDF("query_id", "vector")
            matches = self._search_head(queries, head, head_index, exclusions)
            return (
                self._search_tail(queries, tail, exclusions, materialize(matches))
                if tail
                else matches
            )

        try:
            yield find_matches
        finally:
            head_index.destroy()

    def scan(self, queries: pa.Table, candidates: DataFrame) -> DataFrame:
        """Like ``run`` for a small query set, sent to every task to avoid shuffling candidates."""
        build_index, match_batch = self._matcher()
        query_batches = (
            queries.rename_columns(["query_id", "vector"]).combine_chunks().to_batches()
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from (
                    match_batch(query_batch, build_index(pa.table(batch)))
                    for query_batch in filter(len, query_batches)
                )

        matches = candidates.toDF("match_id", "vector").mapInArrow(
            search, MATCHES_SCHEMA
        )
        return top_k_per_group(matches, "query_id", "score", "match_id", self.k)

    def _divide(
        self, candidates: DataFrame, count: int, any_barred: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Split the candidates into the head and the tail.

        Duplicate vectors with higher ids are redundant unless the lower ids are excluded.
        """
        with_stats = candidates.withColumns(
            {"length": norm("vector", self.size), "copies": lit(1)}
        )
        with_stats = running_sums(
            with_stats, ["copies"], ["vector"], ["match_id"], most_rows=count
        )
        is_redundant = col("copies_before") > self.k
        eligible = with_stats.drop("copies", "copies_total").where(
            lit(any_barred) | ~is_redundant
        )
        ranked, _ = add_global_row_number(
            eligible, [is_redundant, desc("length"), "match_id"], "place"
        )
        top_by_norm = ranked.where(col("place") <= HEAD_ROWS)
        remaining = ranked.where(col("place") > HEAD_ROWS)
        smallest_ids = materialize(remaining.orderBy("match_id").limit(SMALLEST_IDS))
        head = top_by_norm.unionByName(smallest_ids).select("match_id", "vector")
        return head, exclude_ids(remaining, "match_id", smallest_ids).drop("place")

    def _search_head(
        self,
        queries: DataFrame,
        head: DataFrame,
        head_index: Broadcast,
        exclusions: DataFrame | None,
    ) -> DataFrame:
        """Return each query's top matches within ``head``, using its broadcast index."""
        spark = queries.sparkSession
        _, match_batch = self._matcher()

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield match_batch(batch, Shelf(*head_index.value))

        num_partitions = task_count(
            spark, queries.count(), fewest_rows=2_000, most_rows=500_000
        )
        if exclusions is not None:
            # Each query's exclusion list is bounded by the size of the head.
            head_exclusions = exclusions.join(
                broadcast(head.select("match_id")), "match_id", "left_semi"
            )
            exclusion_lists = head_exclusions.groupBy("query_id").agg(
                collect_set("match_id").alias("barred")
            )
            queries = queries.join(exclusion_lists, "query_id", "left")
        return queries.repartition(num_partitions, "query_id").mapInArrow(
            search, MATCHES_SCHEMA
        )

    def _search_tail(
        self,
        queries: DataFrame,
        tail: "_Tail",
        exclusions: DataFrame | None,
        matches: DataFrame,
    ) -> DataFrame:
        """Update the head's ``matches`` with any better matches from the tail."""
        if not tail.extent["rows"]:
            return matches
        resolved_matches = []
        for own_cone in (True, False):
            queries, num_unresolved = materialize_with_count(
                self._unsettled(queries, matches, tail.extent)
            )
            if not num_unresolved:
                break
            resolved_matches.append(exclude_ids(matches, "query_id", queries))
            cones = tail.cones
            tail_matches = self._search_packs(
                cones.visits(queries, own_cone), cones.members, exclusions
            )
            combined = lookup(matches, queries, "query_id", "left_semi").unionByName(
                tail_matches
            )
            matches = materialize(
                top_k_per_group(combined, "query_id", "score", "match_id", self.k)
            )
        return union_all([*resolved_matches, matches])

    def _unsettled(
        self, queries: DataFrame, matches: DataFrame, tail_stats: Row
    ) -> DataFrame:
        """Return ``query_id, vector, floor`` for queries that may have better matches in the tail."""
        kth_matches = matches.where(col("rank") == self.k)
        threshold = coalesce(col("score") - rounding_step(self.decimals), lit(-np.inf))
        query_norm = norm("vector", self.size)
        can_improve = (
            query_norm * tail_stats["length"] * (1 + RELATIVE_TOLERANCE) >= threshold
        )
        wins_tie_break = (query_norm == 0) & (
            col("match_id") < tail_stats["first_id"]
        ).eqNullSafe(True)
        unresolved = queries.join(kth_matches, "query_id", "left").where(
            can_improve & ~wins_tie_break
        )
        return unresolved.select("query_id", "vector", threshold.alias("floor"))

    def _search_packs(
        self, probes: DataFrame, candidates: DataFrame, exclusions: DataFrame | None
    ) -> DataFrame:
        """Score the query-bucket pairs in ``probes``.

        To handle skew, hot buckets are replicated and their queries are salted across the replicas.
        """
        build_index, match_batch = self._matcher()

        def search(queries: pa.Table, bucket: pa.Table) -> pa.Table:
            batch = pa.record_batch(
                [column.combine_chunks() for column in queries.columns],
                schema=queries.schema,
            )
            return pa.table(match_batch(batch, build_index(bucket)))

        if exclusions is not None:
            with_exclusion_counts = lookup(
                probes, exclusions.groupBy("query_id").count(), "query_id"
            )
            probes = with_exclusion_counts.where(
                col("copies_before") <= self.k + zeroifnull("count")
            )
        probes = materialize(probes.select("query_id", "vector", "floor", "pack"))
        replica_counts = probes.groupBy("pack").agg(
            ceil(F.count("*") / VISITOR_ROWS).alias("copies")
        )
        if exclusions is not None:
            # Each exclusion list is bounded by the size of its bucket.
            bucket_exclusions = lookup(
                exclusions, candidates.select("match_id", "pack"), "match_id", "inner"
            )
            exclusion_lists = bucket_exclusions.groupBy("query_id", "pack").agg(
                collect_set("match_id").alias("barred")
            )
            probes = probes.join(exclusion_lists, ["query_id", "pack"], "left")
        salted_probes = lookup(probes, replica_counts, "pack", "inner").withColumn(
            "copy", pmod(xxhash64("query_id"), col("copies"))
        )
        replicated_buckets = lookup(candidates, replica_counts, "pack", "inner").select(
            "pack",
            "match_id",
            "vector",
            expr("explode(sequence(0L, copies - 1)) AS copy"),
        )
        cogrouped = salted_probes.groupBy("pack", "copy").cogroup(
            replicated_buckets.groupBy("pack", "copy")
        )
        return cogrouped.applyInArrow(search, MATCHES_SCHEMA)

    def _matcher(self) -> tuple[Callable, Callable]:
        """Return two closures for tasks: one indexes Arrow candidates, one searches that index."""
        k = self.k
        size = self.size
        decimals = self.decimals

        def build_index(candidates: pa.Table) -> Shelf:
            vectors = to_matrix(candidates["vector"].combine_chunks(), size)
            return Shelf.of(candidates["match_id"].to_numpy(), vectors)

        def match_batch(batch: pa.RecordBatch, index: Shelf) -> pa.RecordBatch:
            query_ids = batch["query_id"].to_numpy()
            thresholds = np.full(len(batch), -np.inf)
            if "floor" in batch.column_names:
                thresholds = batch["floor"].to_numpy()
            row_indices = excluded_ids = np.zeros(0, np.int64)
            if "barred" in batch.column_names:
                row_indices = batch["barred"].value_parent_indices().to_numpy()
                excluded_ids = batch["barred"].flatten().to_numpy()
            vectors = to_matrix(batch["vector"], size)
            match_ids, scores = index.best(
                vectors, thresholds, row_indices, excluded_ids, k, decimals
            )
            row_indices, rank_indices = np.nonzero(scores > -np.inf)
            return pa.record_batch(
                {
                    "query_id": query_ids[row_indices],
                    "rank": (rank_indices + 1).astype(np.int32),
                    "match_id": match_ids[row_indices, rank_indices],
                    "score": scores[row_indices, rank_indices],
                }
            )

        return build_index, match_batch


class _Tail:
    """Materialized candidates outside the head, with a lazily built cone index."""

    def __init__(self, candidates: DataFrame, size: int):
        self._rows, self.extent = materialize_with_metrics(
            candidates,
            rows=F.count("*"),
            length=F.max("length"),
            first_id=F.min("match_id"),
        )
        self._size, self._context = size, copy_context()

    @cached_property
    def cones(self) -> "_Cones":
        """The cone index, built in the tail's context so its tables outlive the calling search."""
        return self._context.run(_Cones, self._rows, self.extent["rows"], self._size)


class _Cones:
    """Index that assigns tail vectors (``members``) to buckets and selects the buckets to probe."""

    def __init__(self, tail: DataFrame, rows: int, size: int):
        self.axes = axes = self._choose_axes(tail, rows, size)

        def assign_cones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROUTING_ROWS):
                    chunk = batch.slice(start, ROUTING_ROWS)
                    nearest_axis = (to_matrix(chunk["vector"], size) @ axes.T).argmax(
                        axis=1
                    )
                    yield chunk.append_column("cone", pa.array(nearest_axis))

        assigned = materialize(
            tail.mapInArrow(assign_cones, f"{tail.schema.toDDL()}, cone bigint")
        )
        ranked, _ = add_global_row_number(
            assigned, ["cone", desc("length"), "match_id"], "place"
        )
        cone_starts = ranked.groupBy("cone").agg(F.min("place").alias("start"))
        bucket_id = col("place") - (col("place") - col("start")) % PACK_ROWS
        self.members = lookup(ranked, cone_starts, "cone", "inner").withColumn(
            "pack", bucket_id
        )
        self.packs = materialize(
            self.members.groupBy("cone", "pack").agg(
                F.max("length").alias("longest"),
                F.min("copies_before").alias("copies_before"),
            )
        )
        self.longest = np.zeros(len(axes))
        for cone, max_norm in (
            self.packs.groupBy("cone").agg(F.max("longest")).collect()
        ):
            self.longest[cone] = max_norm

    @staticmethod
    def _choose_axes(tail: DataFrame, rows: int, size: int) -> np.ndarray:
        """Sample and normalize vectors as axes, so cones are narrow where the data is dense."""
        num_axes = min(MAX_CONES, 2 * rows // PACK_ROWS + 1)
        sample_key = pmod(xxhash64("match_id"), rows)
        sample = tail.where((col("length") > 0) & (sample_key < 2 * num_axes)).orderBy(
            sample_key, "match_id"
        )
        sampled_vectors = (
            sample.limit(num_axes).select("vector").toArrow()["vector"].combine_chunks()
        )
        vectors = (
            to_matrix(sampled_vectors, size)
            if len(sampled_vectors)
            else np.eye(1, size)
        )
        return np.unique(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True), axis=0
        )

    def visits(self, queries: DataFrame, own_cone: bool) -> DataFrame:
        """Join each query to the buckets whose score upper bound meets its threshold.

        ``own_cone`` selects either the query's own cone or all other cones.
        """
        axes, max_norms = self.axes, self.longest

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), ROUTING_ROWS):
                    chunk = batch.slice(start, ROUTING_ROWS)
                    vectors = to_matrix(chunk["vector"], axes.shape[1])
                    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                    nearest_cone, cosines = cone_cosines(
                        vectors / np.where(norms, norms, 1), axes
                    )
                    projection_bounds = norms * cosines
                    in_scope = (
                        np.arange(len(axes)) == nearest_cone[:, None]
                    ) == own_cone
                    can_improve = (
                        projection_bounds * max_norms
                        >= chunk["floor"].to_numpy()[:, None]
                    )
                    row_indices, cone_ids = np.nonzero(in_scope & can_improve)
                    routed = chunk.take(row_indices).append_column(
                        "cone", pa.array(cone_ids)
                    )
                    yield routed.append_column(
                        "reach", pa.array(projection_bounds[row_indices, cone_ids])
                    )

        routed = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cone bigint, reach double"
        )
        return lookup(routed, self.packs, "cone", "inner").where(
            "reach * longest >= floor"
        )
