"""Exact and near-duplicate line detection using a partition-based edit distance join.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` of it contains one
segment unchanged, at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each
distinct line's segments are indexed by length and segment number. The line then probes the index
with the few substrings that could be a segment of a line of equal or shorter length. Candidates in
the same bucket are verified with a banded bit-parallel edit distance (``kernels.edit_distance``).

Only hashes are shuffled until then. Oversized buckets, such as those caused by templated text, are
split by removing the text their lines share and segmenting the remainder again. Buckets that are
still too large are tiled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tunegrove.llm.corpus import Corpus, unique_column_name
from tunegrove.llm.kernels.batches import (
    Batches,
    to_bigint_batch,
    split_ranges_by_bytes,
    rebatch_by_group,
)
from tunegrove.llm.kernels.edit_distance import (
    find_similar_pairs,
    compute_bigram_parities,
)
from tunegrove.llm.steps import stored, get_tile_ids
from tunegrove.operators.joins import lookup, union_all
from tunegrove.sources.scratch import materialize

# Maximum number of lines that a task verifies in one bucket.
BUCKET_LINES = 2_048
# Maximum number of times an oversized bucket is split before falling back to tiling.
REFINEMENTS = 3
EDGE_COLUMNS = ("earlier_id", "line_id", "distance")


@dataclass(frozen=True)
class LineMatchSettings:
    """Lines match if equal, or if both have at least ``min_chars`` and are within ``max_edits``.

    Lines are split on line feeds. An edit inserts, deletes or replaces one character.
    Whitespace-only lines are treated as formatting and never match.
    """

    max_edits: int = 2
    min_chars: int = 16

    def __post_init__(self):
        if self.max_edits < 0:
            raise ValueError("The number of edits cannot be negative")


def remove_repeated_lines(
    documents: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line; add ``n_lines`` and ``n_removed``.

    Lines are ordered by ``doc_id`` (nulls last), then by position. Matching runs against the
    original input, so the earlier line may itself be removed. Among duplicate rows, only one keeps
    its lines. Null texts stay null, and both null and empty texts have zero lines. See ``corpus``
    for other row and column edge cases.
    """
    corpus = Corpus.of(documents)
    retained_col = unique_column_name(documents, "kept")
    lines_col = unique_column_name(documents, "lines")
    blank_positions = array_compact(
        transform(lines_col, lambda line, pos: when(_is_blank(line), pos))
    )
    return (
        corpus.annotate(
            _collect_retained_lines(corpus.texts, match).toDF("row_id", retained_col)
        )
        .withColumn(lines_col, split("text", "\n"))
        .withColumn(
            retained_col,
            sort_array(concat(coalesce(retained_col, array()), blank_positions)),
        )
        .withColumns(
            {
                "text": array_join(
                    transform(retained_col, lambda pos: get(lines_col, pos)), "\n"
                ),
                "n_lines": when(col("text") != "", array_size(lines_col)).otherwise(0),
                "n_removed": zeroifnull(
                    array_size(lines_col) - array_size(retained_col)
                ),
            }
        )
        .drop(retained_col, lines_col)
    )


def find_similar_lines(
    documents: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return ``earlier_doc_id, earlier_line_no, doc_id, line_no, distance`` for inexact matches.

    Each distinct line is identified by its first occurrence. Line numbers are zero-based.
    """
    corpus = Corpus.of(documents)
    distinct = _get_distinct_lines(corpus.texts, match)
    locations = distinct.join(corpus.ids, "row_id").select(
        "line_id", "doc_id", "line_no"
    )
    earlier_locations = locations.toDF(
        "earlier_id", "earlier_doc_id", "earlier_line_no"
    )
    edges = _find_edges(corpus.texts, distinct, match, every_link=True)
    edges_with_locations = lookup(
        lookup(edges, earlier_locations, "earlier_id"), locations, "line_id"
    )
    return edges_with_locations.select(
        "earlier_doc_id", "earlier_line_no", "doc_id", "line_no", "distance"
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) == ""


@stored
def _collect_retained_lines(texts: DataFrame, match: LineMatchSettings) -> DataFrame:
    distinct = _get_distinct_lines(texts, match)
    retained_lines = distinct.join(
        _find_edges(texts, distinct, match, every_link=False), "line_id", "left_anti"
    )
    return retained_lines.groupBy("row_id").agg(collect_list("line_no").alias("kept"))


@stored
def _get_distinct_lines(texts: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Return ``line_id, row_id, line_no, keys`` for the first occurrence of each non-blank line."""
    lines = (
        texts.select("row_id", posexplode(split("text", "\n")).alias("line_no", "rest"))
        .where(~_is_blank(col("rest")))
        .withColumn("bucket", lit(0))
    )
    keys = _build_probes(match.max_edits, lambda key, _start, _size: key)
    lines_with_sizes = _add_segment_sizes(lines, match.max_edits)
    first_occurrences = lines_with_sizes.groupBy(
        unhex(F.substring(sha2("rest", 256), 1, 32)),
        when(col("chars") >= match.min_chars, keys).alias("keys"),
    ).agg(F.min(struct("row_id", "line_no")).alias("first"))
    return first_occurrences.select(
        monotonically_increasing_id().alias("line_id"), "first.*", "keys"
    )


def _add_segment_sizes(rows: DataFrame, max_edits: int) -> DataFrame:
    """Add the length of ``rest`` and the segment sizes for it and its shortest possible match."""

    def compute_segment_size(length_expr: str) -> Column:
        base_size_expr = f"int(greatest({length_expr}, 0) div {max_edits + 1})"
        return expr(f"{base_size_expr} & if({base_size_expr} < 16, -1, -4)")

    sizes = {
        "size": compute_segment_size("chars"),
        "shorter_size": compute_segment_size(f"chars - {max_edits}"),
    }
    return rows.withColumn("chars", length("rest")).withColumns(sizes)


def _build_probes(
    max_edits: int, make_entry: Callable[[Column, Column, Column], Column]
) -> Column:
    """Build an array with one ``make_entry(key, start, size)`` per probe substring of a row.

    Requires the columns from ``_add_segment_sizes``. Lines of similar length share a segment size,
    and the last segment is anchored at the end, so one probe covers several lengths. In any match,
    some segment ``i`` is unchanged with at most ``i`` edits before it and ``max_edits - i`` after
    it, which bounds its shift. The key's lowest bit distinguishes a line's own segments from its
    other probes.
    """

    def build_entries(size: Column, is_own_size: bool) -> Column:
        positions = [(max_edits, col("chars") - size, 0)] + [
            (segment, greatest(size * segment + shift, lit(0)), shift)
            for segment in range(max_edits)
            for shift in range(-min(segment, max_edits - segment), segment + 1)
        ]
        entries = []
        for segment, start, shift in positions:
            substring = F.substring("rest", start + 1, size)
            segment_hash = xxhash64("bucket", size, lit(segment), substring)
            entries.append(
                make_entry(
                    segment_hash.bitwiseAND(-2) + int(is_own_size and not shift),
                    start,
                    size,
                )
            )
        # Empty segments are all equivalent, so keep only one.
        return F.slice(array(*entries), 1, when(size > 0, len(entries)).otherwise(1))

    own_size = col("size")
    shorter_size = col("shorter_size")
    shorter_probes = when(
        shorter_size < own_size, build_entries(shorter_size, False)
    ).otherwise(array())
    return concat(build_entries(own_size, True), shorter_probes)


def _assign_buckets(probes: DataFrame) -> DataFrame:
    """Replace ``key`` with ``bucket, bucket_lines``.

    Only buckets with an indexed segment and at least one other entry are kept.
    """
    probes = probes.withColumn("bucket", shiftright("key", 1))
    buckets = (
        probes.groupBy("bucket")
        .agg(
            count("*").alias("bucket_lines"),
            F.max(col("key").bitwiseAND(1)).alias("indexed"),
        )
        .where("bucket_lines > 1 AND indexed = 1")
    )
    return materialize(
        lookup(probes, buckets, "bucket", "inner").drop("key", "indexed")
    )


@stored
def _find_edges(
    texts: DataFrame, distinct: DataFrame, match: LineMatchSettings, every_link: bool
) -> DataFrame:
    """Return edges (``EDGE_COLUMNS``) between matching distinct lines.

    Includes all edges if ``every_link`` is set, else at least one per line with an earlier match.
    """

    def verify_candidates(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "bucket"):
            lines, line_ids = batch["line"].to_pylist(), batch["line_id"].to_numpy()
            ranges = split_ranges_by_bytes(batch["line"], 1 << 18)
            parities = np.concatenate(
                [compute_bigram_parities(lines[start:end]) for start, end in ranges]
            )
            columns, edges = (
                lines,
                parities,
                pc.utf8_length(batch["line"]).to_numpy(),
            ), []
            for bucket_start, bucket_end in pairwise(bounds):
                bucket = (column[bucket_start:bucket_end] for column in columns)
                for earlier, later, distance in find_similar_pairs(
                    *bucket, match.max_edits, every_link
                ):
                    edges.append(
                        (
                            line_ids[bucket_start + earlier],
                            line_ids[bucket_start + later],
                            distance,
                        )
                    )
            yield to_bigint_batch(edges, *EDGE_COLUMNS)

    members = _assign_buckets(
        distinct.select("line_id", posexplode("keys").alias("probe", "key"))
    )
    candidates_by_row = (
        distinct.join(members, "line_id", "left_semi")
        .groupBy("row_id")
        .agg(collect_list(struct("line_id", "line_no")).alias("wanted"))
    )
    lines = materialize(
        texts.join(candidates_by_row, "row_id")
        .withColumn("lines", split("text", "\n"))
        .select("row_id", "lines", inline("wanted"))
        .select("line_id", "row_id", "line_no", get("lines", "line_no").alias("line"))
        .withColumn("line", make_valid_utf8("line"))
    )
    buckets = lookup(
        _bounded_buckets(members, lines, match.max_edits), lines, "line_id"
    )
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "row_id", "line_no"
    )
    return sorted_buckets.mapInArrow(
        verify_candidates, ", ".join(f"{name} bigint" for name in EDGE_COLUMNS)
    ).distinct()


def _bounded_buckets(members: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Split oversized buckets to fit in a task and return ``bucket, line_id``.

    Every pair of matching lines still shares at least one bucket.
    """
    is_oversized = col("bucket_lines") > BUCKET_LINES
    if members.where(is_oversized).isEmpty():
        return members.select("bucket", "line_id")

    def remove_segment(key: Column, start: Column, size: Column) -> Column:
        remainder = concat(left("rest", start), substr("rest", start + size + 1))
        return struct(key.alias("key"), remainder.alias("rest"))

    probes = _build_probes(max_edits, remove_segment)
    bounded_parts = [members.where(~is_oversized)]
    full_lines = _add_segment_sizes(
        lines.selectExpr("line_id", "line AS rest"), max_edits
    )
    oversized = materialize(
        members.where(is_oversized)
        .join(full_lines, "line_id")
        .select(
            "bucket",
            "bucket_lines",
            "line_id",
            get(probes, "probe")["rest"].alias("rest"),
        )
    )
    for _ in range(REFINEMENTS):
        remainders = _add_segment_sizes(_strip_common_affixes(oversized), max_edits)
        members = _assign_buckets(
            materialize(remainders.select("line_id", inline(probes)).distinct())
        )
        bounded_parts.append(members.where(~is_oversized))
        oversized = members.where(is_oversized)
        if oversized.isEmpty():
            break
    num_blocks = ceil(2 * col("bucket_lines") / BUCKET_LINES)
    tile_ids = get_tile_ids("bucket", pmod(xxhash64("line_id"), num_blocks), num_blocks)
    bounded_parts.append(oversized.select(explode(tile_ids).alias("bucket"), "line_id"))
    return union_all(part.select("bucket", "line_id") for part in bounded_parts)


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all ``rest`` values in each bucket."""

    def compute_common_prefix_length(text: Column) -> Column:
        lowest = split(F.min(text), "")
        highest = split(F.max(text), "")
        char_matches = zip_with(lowest, highest, lambda low, high: low.eqNullSafe(high))
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    min_length = F.min(length("rest"))
    prefix_length = least(compute_common_prefix_length(col("rest")), min_length)
    suffix_length = least(
        compute_common_prefix_length(reverse("rest")), min_length - prefix_length
    )
    affix_lengths = members.groupBy("bucket").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    stripped_length = length("rest") - col("head") - col("tail")
    stripped = F.substring("rest", col("head") + 1, stripped_length)
    return lookup(members, affix_lengths, "bucket").withColumn("rest", stripped)
