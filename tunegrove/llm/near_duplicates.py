"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets form an equivalence *class*. Only the first document of
   each class takes part in the join.
2. Unrelated texts are all at distance 1 from one another, so pivots sampled from the whole corpus
   would not partition it. The initial pivots come from a lossless filter instead: two matching sets
   share a signature (``kernels.shingles``), and both are assigned to the *region* whose pivot is
   the first set with that signature. A set with no shared signature belongs to no region.
3. A region too large for one task is partitioned into Voronoi cells around sampled pivots. Sets in
   the boundary windows are replicated, and each cell becomes a new region. Tasks keep partitioning
   in the same way, then verify the remaining candidate pairs exactly (``kernels.metric_join``).
4. An oversized region entirely covered by its boundary windows is a dense cluster. Sets that match
   the pivots are already connected, so only the others are compared with every set, in tiles.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tunegrove.llm.corpus import Corpus
from tunegrove.llm.kernels.batches import (
    Array,
    Batches,
    to_bigint_batch,
    sizes_to_offsets,
    get_text_buffers,
    rebatch_by_text_bytes,
    rebatch_by_group,
)
from tunegrove.llm.kernels.metric_join import (
    MAX_REMAINING_PAIR_RATIO,
    NUM_PIVOTS,
    SetSpace,
    assign_voronoi_cells,
)
from tunegrove.llm.kernels.shingles import compute_shingle_sets, compute_signatures
from tunegrove.llm.steps import (
    ARRAY_CHUNKS_SCHEMA,
    to_array_chunks,
    count_and_maybe_broadcast,
    stored,
    sum_arrays,
    get_tile_ids,
)
from tunegrove.operators.graphs import connected_components
from tunegrove.operators.joins import lookup, union_all
from tunegrove.operators.ordering import top_k_per_group
from tunegrove.sources.scratch import materialize

# Number of hash buckets used to estimate shingle frequencies across the corpus.
NUM_COUNTERS = 1 << 20
# Approximate limits on the shingles and sets in a region that is joined by a single task.
REGION_SHINGLES = 1 << 20
MAX_REGION_SETS = 1_024


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle ``width`` in words, and the inclusive Jaccard similarity ``threshold`` for a match.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words
    is a single shingle. A null or blank text has an empty set and matches nothing. Shingles are
    compared by 64-bit hash, and the threshold is treated as an exact decimal.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be over 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**9)


class SimilarityJoinResult(NamedTuple):
    """Class members (``doc_id, n_shingles, class_id``) and matches (``left_id, right_id``)."""

    members: DataFrame
    links: DataFrame


def similarity_join(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> SimilarityJoinResult:
    """Return each document's equivalence class and all unique pairs of matching classes.

    A class is identified by its smallest ``doc_id``, or a row number if ids are null or duplicated.
    """
    corpus = Corpus.of(documents)
    profiles = _build_profiles(corpus.texts, similarity)
    members = profiles.join(corpus.ids, "row_id").select(
        "doc_id", "n_shingles", "class_id"
    )
    return SimilarityJoinResult(
        members, _find_edges(corpus.texts, profiles, similarity, every_link=True)
    )


def mark_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    ``component_id`` is null only if no row in the component has an id. Duplicate rows match each
    other unless their shingle sets are empty. See ``corpus`` for other row and column edge cases.
    """
    corpus = Corpus.of(documents)
    component_ids = corpus.ids.toDF("first_row", "component_id")
    components = lookup(
        _assign_components(corpus.texts, similarity), component_ids, "first_row"
    )
    return corpus.annotate(components.drop("first_row"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per ``mark_near_duplicates`` component, choosing the smallest ``doc_id``."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _assign_components(corpus.texts, similarity).where("row_id != first_row")
    )


@stored
def _assign_components(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    profiles = _build_profiles(texts, similarity)
    edges = _find_edges(texts, profiles, similarity, every_link=False)
    components = connected_components(edges, "left_id", "right_id").withColumnRenamed(
        "id", "class_id"
    )
    first_row = coalesce("group_id", "class_id").alias("first_row")
    return lookup(profiles, components, "class_id").select(
        "row_id", "n_shingles", first_row
    )


def _compute_rarity_weights(texts: DataFrame, width: int) -> Array:
    """Return a weight per counter that decreases as its count rises above the median."""

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(NUM_COUNTERS, np.uint32)
        for batch in rebatch_by_text_bytes(batches):
            shingles = np.concatenate(list(compute_shingle_sets(batch["text"], width)))
            np.add.at(counts, _get_counter_indices(shingles), np.uint32(1))
        if counts.any():
            yield to_array_chunks(counts)

    counts = sum_arrays(
        texts.mapInArrow(count_shingles, ARRAY_CHUNKS_SCHEMA), NUM_COUNTERS, np.uint32
    )
    median_count = np.median(counts)
    excess = np.maximum(counts - median_count, 0) / (1 + np.sqrt(median_count))
    return np.ceil(np.iinfo(np.uint16).max / (1 + excess)).astype(np.uint16)


def _get_counter_indices(shingles: Array) -> Array:
    return shingles.view(np.int64) & (NUM_COUNTERS - 1)


@stored
def _build_profiles(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``row_id, n_shingles, class_id, signatures`` for each text.

    Rarity weights affect the number of candidate pairs, but never the join result.
    """
    width = similarity.width
    threshold = similarity.ratio
    rarity_weights = _compute_rarity_weights(texts, width)

    def profile_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            shingle_sets = list(compute_shingle_sets(batch["text"], width))
            signatures = [
                compute_signatures(
                    s, rarity_weights[_get_counter_indices(s)], threshold
                )
                for s in shingle_sets
            ]
            offsets = sizes_to_offsets(
                [len(doc_signatures) for doc_signatures in signatures]
            )
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        blake2b(shingles, digest_size=16).hexdigest()
                        for shingles in shingle_sets
                    ],
                    "signatures": pa.ListArray.from_arrays(
                        offsets, np.concatenate(signatures)
                    ),
                }
            )

    schema = "row_id bigint, n_shingles bigint, digest string, signatures array<bigint>"
    profiles = materialize(texts.mapInArrow(profile_batches, schema))
    non_empty = profiles.where("n_shingles > 0")
    classes = non_empty.groupBy("digest").agg(F.min("row_id").alias("first"))
    with_classes = lookup(profiles, classes, "digest")
    return with_classes.withColumn("class_id", coalesce("first", "row_id")).drop(
        "first", "digest"
    )


def _first_regions(profiles: DataFrame) -> DataFrame:
    """Return the initial ``region, row_id, weight``, where weight is a set's share of task load."""
    min_weight = REGION_SHINGLES // MAX_REGION_SETS
    max_weight = REGION_SHINGLES // 4
    weight = least(greatest("n_shingles", lit(min_weight)), lit(max_weight)).alias(
        "weight"
    )
    representatives = profiles.where("row_id = class_id AND n_shingles > 0")
    row_signatures = representatives.select(
        "row_id", explode("signatures").alias("signature")
    )
    pivots = materialize(
        row_signatures.groupBy("signature")
        .agg(F.min("row_id").alias("region"), count("*").alias("holders"))
        .where("holders > 1")
    )
    members = (
        lookup(row_signatures, pivots, "signature", "inner")
        .select("region", "row_id")
        .distinct()
    )
    return members.join(representatives.select("row_id", weight), "row_id")


@stored
def _find_edges(
    texts: DataFrame,
    profiles: DataFrame,
    similarity: SimilaritySettings,
    every_link: bool,
) -> DataFrame:
    """Return ``left_id, right_id`` edges: all if ``every_link``, else enough to keep components."""
    width = similarity.width
    threshold = similarity.ratio

    def serialize_shingle_sets(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            serialized = [
                shingles.tobytes()
                for shingles in compute_shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"row_id": batch["row_id"], "shingles": serialized})

    def join_regions(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, "region"):
            row_ids, edges = batch["row_id"].to_numpy().tolist(), []
            for start, end in pairwise(offsets):
                space = _build_set_space(batch["shingles"][start:end], threshold)
                indices = np.arange(end - start)
                pairs = space.links(indices, None if every_link else indices.copy())
                edges += [sorted(row_ids[start + i] for i in pair) for pair in pairs]
            yield to_bigint_batch(edges, "left_id", "right_id")

    members = materialize(_first_regions(profiles))
    candidates = texts.join(
        count_and_maybe_broadcast(members.select("row_id")), "row_id", "left_semi"
    )
    shingle_sets = materialize(
        candidates.mapInArrow(serialize_shingle_sets, "row_id bigint, shingles binary")
    )
    regions, known_edges = _partition_regions(
        members, shingle_sets, threshold, every_link
    )
    region_sets = lookup(regions, shingle_sets, "row_id").repartition("region")
    region_edges = region_sets.sortWithinPartitions("region", "row_id").mapInArrow(
        join_regions, "left_id bigint, right_id bigint"
    )
    return (
        union_all([region_edges, *known_edges]).where("left_id != right_id").distinct()
    )


def _build_set_space(serialized_sets: pa.Array, threshold: Fraction) -> SetSpace:
    data, offsets = get_text_buffers(serialized_sets)
    return SetSpace(data.view(np.uint64), np.diff(offsets) // 8, threshold)


def _partition_regions(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction, every_link: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions until each fits in a task. Return ``region, row_id`` and any edges found."""
    regions, known_edges = [], []
    while True:
        loads = members.groupBy("region").agg(F.sum("weight").alias("load"))
        oversized = materialize(loads.where(col("load") > REGION_SHINGLES))
        regions.append(
            lookup(members, oversized, "region", "left_anti").select("region", "row_id")
        )
        if oversized.isEmpty():
            return union_all(regions), known_edges
        members_to_split = lookup(members, oversized, "region", "inner")
        assignments = materialize(
            _assign_to_pivots(members_to_split, shingle_sets, threshold)
        )
        cell_members = assignments.withColumn("cell", explode("cells"))
        dense = materialize(
            cell_members.groupBy("region", "cell")
            .agg((F.sum("weight") / F.max("load")).alias("share"))
            .groupBy("region")
            .agg(F.sum(col("share") ** 2).alias("pairs_left"))
            .where(col("pairs_left") > MAX_REMAINING_PAIR_RATIO)
        )
        if not dense.isEmpty():
            tiles, core_edges = _tile_dense_regions(
                lookup(assignments, dense, "region", "left_semi"), every_link
            )
            regions.append(tiles)
            known_edges.append(core_edges)
        subregion_id = xxhash64("region", "cell").alias("region")
        subregion_members = lookup(cell_members, dense, "region", "left_anti")
        members = materialize(
            subregion_members.select(subregion_id, "row_id", "weight")
        )


def _assign_to_pivots(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each member's Voronoi ``cells`` and ``clan``, the id of a connected pivot, if any.

    Each region is processed in task-sized chunks, with the pivots replicated to every chunk.
    """

    def assign_chunk(chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("row_id")
        combined_sets = pa.concat_arrays(
            pivots["shingles"].chunks + chunk["shingles"].chunks
        )
        space = _build_set_space(combined_sets, threshold)
        pivot_labels = np.arange(len(pivots))
        member_indices = np.arange(len(chunk)) + len(pivots)
        distances, is_match = zip(
            *(space.compare(pivot, member_indices) for pivot in range(len(pivots)))
        )
        for left, right in space.links(np.arange(len(pivots))):
            pivot_labels[pivot_labels == pivot_labels[right]] = pivot_labels[left]
        cells = assign_voronoi_cells(np.transpose(distances), space.radius)
        cluster_ids = pivots["row_id"].to_numpy()[
            pivot_labels[np.argmax(is_match, axis=0)]
        ]
        return pa.table(
            {
                **{
                    name: chunk[name] for name in ("region", "row_id", "weight", "load")
                },
                "cells": pa.ListArray.from_arrays(
                    sizes_to_offsets(cells.sum(1)), cells.nonzero()[1]
                ),
                "clan": pa.array(cluster_ids, mask=~np.any(is_match, axis=0)),
            }
        )

    num_chunks = ceil(col("load") / REGION_SHINGLES)
    hashed = members.withColumn("lot", xxhash64("region", "row_id"))
    member_sets = materialize(lookup(hashed, shingle_sets, "row_id"))
    chunked = member_sets.withColumn("share", pmod("lot", num_chunks))
    pivots = top_k_per_group(member_sets, "region", "lot", "row_id", NUM_PIVOTS).select(
        "region", explode(sequence(lit(0), num_chunks - 1)), "row_id", "shingles"
    )
    pivots = pivots.toDF("region", "share", "row_id", "shingles")
    cogrouped = chunked.groupBy("region", "share").cogroup(
        pivots.groupBy("region", "share")
    )
    base_schema = "region bigint, row_id bigint, weight bigint, load bigint"
    return cogrouped.applyInArrow(
        assign_chunk, f"{base_schema}, cells array<bigint>, clan bigint"
    )


def _tile_dense_regions(
    assignments: DataFrame, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return tiles covering the pairs in dense regions, and the edges connecting each core.

    The *core* is a region's largest pivot cluster (``clan``), and the *rim* is the rest. Pairs of
    core blocks are already connected, so they are skipped unless ``every_link`` is set.
    """
    assignments = assignments.withColumn("clan", when(lit(not every_link), col("clan")))
    clusters = assignments.groupBy("region", "load", "clan").agg(
        F.sum("weight").alias("clan_load")
    )
    cluster_load = when(col("clan").isNotNull(), col("clan_load")).otherwise(0)
    block_load = REGION_SHINGLES // 2
    layouts = clusters.groupBy("region").agg(
        max_by("clan", cluster_load).alias("core"),
        ceil(F.max(cluster_load) / block_load).alias("core_blocks"),
        ceil((F.max("load") - F.max(cluster_load)) / block_load).alias("rim_blocks"),
    )
    members = lookup(assignments, materialize(layouts), "region")
    in_core = col("clan") == col("core")
    row_hash = xxhash64("row_id")
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    block = when(in_core, rim_blocks + pmod(row_hash, core_blocks)).otherwise(
        pmod(row_hash, rim_blocks)
    )
    tile_ids = get_tile_ids(
        "region",
        block,
        partners=when(in_core, rim_blocks).otherwise(rim_blocks + core_blocks),
    )
    return (
        members.select(explode(tile_ids).alias("region"), "row_id"),
        members.where(in_core).select("core", "row_id").toDF("left_id", "right_id"),
    )
