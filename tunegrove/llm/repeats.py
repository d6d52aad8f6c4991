"""Find and remove repeated passages using suffix arrays.

A byte is repeated if it is covered by a substring of ``min_bytes`` bytes that also occurs at
another position, in the same document or a different one. Matches never cross document boundaries.

A corpus-wide suffix array would be many times larger than the corpus. Instead, texts are split into
pieces so that identical substrings share an anchor (``kernels.anchors``). Initially only anchor
hashes are shuffled. Pieces with a shared anchor are then bucketed, and each bucket's enhanced
suffix array yields its maximal repeats and all their occurrences (``kernels.suffix_array``).
Hashes are only used to group candidates: every repeat is verified by comparing bytes.

A bucket too large for one task is never collected into one. Its pieces are counted and
deduplicated, then searched recursively as a new corpus, with longer anchors to split them further.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tunegrove.llm.corpus import Corpus, unique_column_name
from tunegrove.llm.kernels.repeat_scanner import (
    ANCHORS_SCHEMA,
    MATCH_COLUMNS,
    PIECES_SCHEMA,
    RepeatScanner,
    MatchReporter,
    report_cover,
    report_occurrences,
)
from tunegrove.llm.steps import count_and_maybe_broadcast, stored
from tunegrove.operators.joins import lookup
from tunegrove.sources.scratch import materialize

MIN_REPEAT_BYTES = 200
# Maximum number of pieces sorted together by one task.
BUCKET_PIECES = 20_000


def mark_repeats(documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add ``spans``, the maximal runs of repeated bytes, and ``remainder``, the bytes outside them.

    Each span has a ``start`` and an exclusive ``end``, as UTF-8 byte offsets. Every occurrence is
    marked, so duplicate rows lose their entire text if it has at least ``min_bytes``. Null, empty
    and shorter texts have no spans. See ``corpus`` for other row and column edge cases.
    """
    marked = _with_spans(documents, "spans", min_bytes)
    return marked.withColumn(
        "remainder", _remove_spans("spans", whole_characters=False)
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, keeping all rows.

    Partially covered characters are removed entirely to keep the UTF-8 valid. Nulls are preserved.
    """
    spans_col = unique_column_name(documents, "spans")
    remainder = _remove_spans(spans_col, whole_characters=True).cast("string")
    marked = _with_spans(documents, spans_col, min_bytes)
    return marked.withColumn("text", when(col("text").isNotNull(), remainder)).drop(
        spans_col
    )


def find_repeat_groups(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return ``group_id, length, occurrences, doc_id, start`` per occurrence of a maximal repeat.

    A long repeat is detected in fragments, and fragments with the same occurrences are merged.
    A repeat is therefore split across groups only where it overlaps a more frequent one.
    """
    corpus = Corpus.of(documents)
    groups = _merge_repeat_groups(corpus.texts, min_bytes).join(corpus.ids, "row_id")
    return groups.select("group_id", "length", "occurrences", "doc_id", "start")


def _with_spans(documents: DataFrame, spans_col: str, min_bytes: int) -> DataFrame:
    corpus = Corpus.of(documents)
    spans_by_row = _collect_spans(corpus.texts, min_bytes).toDF("row_id", spans_col)
    marked = corpus.annotate(count_and_maybe_broadcast(spans_by_row, size(spans_col)))
    return marked.withColumn(spans_col, coalesce(spans_col, array()))


@stored
def _collect_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    spans = _merge_overlaps(_find_repeats(texts, min_bytes, report_cover), "row_id")
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy("row_id").agg(sorted_spans.alias("spans"))


@stored
def _merge_repeat_groups(texts: DataFrame, min_bytes: int) -> DataFrame:
    matches = materialize(
        _find_repeats(texts, min_bytes, report_occurrences).distinct()
    )
    first_occurrences = matches.groupBy("group_id").agg(
        F.min(struct("row_id", "start")).alias("lead")
    )
    relative_position_hash = xxhash64("row_id", col("start") - col("lead.start"))
    fragments = (
        lookup(matches, first_occurrences, "group_id")
        .groupBy("group_id", "length", "lead")
        .agg(
            bit_xor(relative_position_hash).alias("layout"),
            count("*").alias("occurrences"),
        )
        .select("*", "lead.*")
    )
    merged = _merge_overlaps(fragments, "row_id", "layout", "occurrences").select(
        "group_id", "occurrences", (col("end") - col("start")).alias("length")
    )
    return lookup(matches.drop("length"), merged, "group_id", "inner")


def _merge_overlaps(matches: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent matches into ``start, end``, keeping the first ``group_id``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("end", col("start") + col("length"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            min_by("group_id", "start").alias("group_id"),
        )
    )


def _remove_spans(spans_col: str, whole_characters: bool) -> Column:
    def remove_ranges(text: bytes | None, boundaries: list[int]) -> bytes:
        text, boundaries = text or b"", [0, *boundaries, None]
        parts = (
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_ranges_udf(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        remainders = [
            remove_ranges(text.as_py(), offsets)
            for text, offsets in zip(texts, boundaries.to_pylist())
        ]
        return pa.array(remainders, pa.binary())

    text = col("text").cast("binary")
    has_spans = size(spans_col) > 0
    boundaries = flatten(
        transform(spans_col, lambda span: array(span["start"], span["end"]))
    )
    # Nondeterministic so the optimizer won't run the UDF twice when it is filtered on and selected.
    remainder = remove_ranges_udf.asNondeterministic()(
        when(has_spans, text), boundaries
    )
    return when(has_spans, remainder).otherwise(coalesce(text, lit(b"")))


def _find_repeats(texts: DataFrame, min_bytes: int, report: MatchReporter) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    scanner = RepeatScanner(
        min_bytes, anchor_bytes=max(1, min_bytes // 3), report=report
    )
    return _scan_for_repeats(
        texts.selectExpr("row_id", "binary(text) AS text", "false AS repeated"), scanner
    )


def _scan_for_repeats(texts: DataFrame, scanner: RepeatScanner) -> DataFrame:
    """Return ``MATCH_COLUMNS`` for ``row_id, text, repeated``; ``repeated`` flags duplicated text."""
    pieces = _get_shared_anchor_pieces(texts, scanner)
    buckets = (
        pieces.where("NOT crowded").repartition("anchor").sortWithinPartitions("anchor")
    )
    matches = buckets.mapInArrow(
        scanner.scan, ", ".join(f"{name} bigint" for name in MATCH_COLUMNS)
    )
    skewed_pieces = pieces.where("crowded")
    return (
        matches
        if skewed_pieces.isEmpty()
        else matches.unionByName(_rescan_pieces(skewed_pieces, scanner))
    )


def _rescan_pieces(pieces: DataFrame, scanner: RepeatScanner) -> DataFrame:
    """Deduplicate the pieces of oversized buckets and rescan them with longer anchors.

    The recursion terminates: once anchors span a full window, each bucket has one distinct piece.
    """
    is_repeated = (count("*") > 1) | bool_or("repeated")
    deduplicated = pieces.groupBy("text").agg(is_repeated.alias("repeated"))
    unique_pieces = materialize(
        deduplicated.withColumn("row_id", monotonically_increasing_id())
    )
    piece_matches = _scan_for_repeats(unique_pieces, scanner.with_longer_anchors())
    piece_matches = piece_matches.withColumnsRenamed(
        {"row_id": "piece_id", "start": "offset"}
    )
    pieces_with_ids = pieces.join(
        unique_pieces.selectExpr("text", "row_id AS piece_id"), "text"
    )
    matches = lookup(pieces_with_ids, piece_matches, "piece_id", "inner")
    return matches.withColumn("start", col("start") + col("offset")).select(
        *MATCH_COLUMNS
    )


@stored
def _get_shared_anchor_pieces(texts: DataFrame, scanner: RepeatScanner) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. No other piece can contain a repeat."""
    anchors = materialize(texts.mapInArrow(scanner.list_anchors, ANCHORS_SCHEMA))
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("pieces"), bool_or("repeated").alias("repeated"))
        .where("pieces > 1 OR repeated")
        .select("anchor", (col("pieces") > BUCKET_PIECES).alias("crowded"))
    )
    candidates = materialize(
        lookup(anchors, shared_anchors, "anchor", "inner")
        .groupBy("row_id")
        .agg(collect_list(struct("start", "crowded")).alias("wanted"))
    )
    return texts.join(candidates, "row_id").mapInArrow(scanner.cut_out, PIECES_SCHEMA)
