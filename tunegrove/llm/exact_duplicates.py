"""Exact deduplication by deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id.
Adjacent ids are then paired and the pairs assigned ids in the same way, level by level, until one
id represents a whole text (Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns
in Strings, Trees and Arrays", 1972). Ids come from comparing values, never from hashing them, so
different texts cannot collide. The text is shuffled once; later levels shuffle only integers.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sequence,
    substring,
    translate,
    when,
    xxhash64,
)

from tunegrove.llm.corpus import Corpus
from tunegrove.llm.steps import stored
from tunegrove.operators.joins import lookup, union_all
from tunegrove.sources.scratch import materialize

BLOCK_BYTES = 2_048
# Hot keys, detected by sampling one in PROBE_EVERY documents, get their ids from a broadcast table
# to avoid skew. The table's size is capped. These settings affect the plan, not the result.
PROBE_EVERY = 64
HOT_KEY_SAMPLE_COUNT = 4
MOST_FREQUENT_VALUES = 16_384


def fold_case(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``. Null becomes an empty string."""
    is_ascii = length(text) == octet_length(text)
    lowercased = when(is_ascii, lower(text))
    return coalesce(
        lowercased, translate(text, ascii_uppercase, ascii_lowercase), lit("")
    )


def mark_exact_duplicates(
    documents_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for groups of texts equal under ``fold_case``.

    Exactly one row per group is kept: one with the largest ``doc_id``, even if that row is
    duplicated. Null ids sort lowest. Null and empty texts form one group. See ``corpus`` for other
    edge cases and the handling of extra columns.
    """
    corpus = Corpus.of(documents_df)
    return corpus.annotate(_compute_dedup_decisions(corpus, block_bytes))


def drop_exact_duplicates(
    documents_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their original columns."""
    corpus = Corpus.of(documents_df)
    return corpus.without(
        _compute_dedup_decisions(corpus, block_bytes).where(~col("kept"))
    )


def _compute_dedup_decisions(corpus: Corpus, block_bytes: int) -> DataFrame:
    normalized_df = corpus.texts.withColumn("text", fold_case(col("text")))
    members_df = text_identities(normalized_df, block_bytes).join(corpus.ids, "row_id")
    row_id_if_has_doc_id = when(col("doc_id").isNotNull(), col("row_id"))
    groups_df = members_df.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        coalesce(F.max(row_id_if_has_doc_id), F.max("row_id")).alias("keep_row"),
    )
    is_kept = (col("row_id") == col("keep_row")).alias("kept")
    return lookup(members_df, groups_df, "identity").select(
        "row_id", "keep_id", "group_size", is_kept
    )


@stored
def text_identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``row_id, identity``, with one integer identity per distinct text."""
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    blocks_df = (
        texts.selectExpr("row_id", "binary(text) AS bytes")
        .withColumn("parts", greatest(lit(1), ceil(length("bytes") / block_bytes)))
        .withColumn("position", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "value", substring("bytes", col("position") * block_bytes + 1, block_bytes)
        )
    )
    levels = [_assign_value_ids(blocks_df.drop("bytes"))]
    max_parts = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_parts - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].where("parts > 1")))
        )
    return union_all(
        ids_df.where("parts = 1").selectExpr(
            "row_id", f"name * {len(levels)} + {level} AS identity"
        )
        for level, ids_df in enumerate(levels)
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids, halving each text's sequence. An odd trailing id is paired with null."""
    pair_ids = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    return ids_df.groupBy(
        "row_id", expr("(parts + 1) div 2 AS parts"), expr("position div 2 AS position")
    ).agg(array(*pair_ids).alias("value"))


def _assign_value_ids(parts_df: DataFrame) -> DataFrame:
    """Replace each ``value`` with an integer id in the ``name`` column.

    The id identifies the value's first row after sorting. Hot keys get negative ids instead.
    """
    hot_keys_df = (
        parts_df.where(xxhash64("row_id") % PROBE_EVERY == 0)
        .groupBy("value")
        .count()
        .where(col("count") >= HOT_KEY_SAMPLE_COUNT)
        .orderBy(desc("count"), "value")
        .limit(MOST_FREQUENT_VALUES)
        .select("value", (-1 - monotonically_increasing_id()).alias("listed_name"))
    )
    is_hot_key = col("listed_name").isNotNull()
    sorted_df = (
        parts_df.join(broadcast(hot_keys_df), "value", "left")
        .withColumn("value", when(~is_hot_key, col("value")))
        .withColumn("salt", when(is_hot_key, col("row_id")))
        .repartition("value", "salt")
        .sortWithinPartitions("value", "salt")
        .withColumn("place", monotonically_increasing_id())
    )
    value_id = coalesce(
        "listed_name", F.min("place").over(Window.partitionBy("value", "salt"))
    )
    return materialize(
        sorted_df.select("row_id", "parts", "position", value_id.alias("name"))
    )
