"""Size-bounded sharding by extendible hashing, using only DataFrame operations.

Each shard holds the documents whose hashes share a prefix. Starting from a single bucket, only
buckets over the byte limit are split, on their next hash bit (Fagin, Nievergelt, Pippenger and
Strong, "Extendible Hashing", 1979). As the corpus grows, a shard therefore either keeps its
documents or is split; documents never move between unrelated shards.

A bucket id is its hash prefix with a leading 1 bit: shard 0b101 holds hashes that start with 01.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from tunegrove.llm.corpus import unique_column_name
from tunegrove.sources.scratch import materialize, materialize_with_count

HASH_BITS = 62
# Maximum number of hash bits resolved per pass over the oversized buckets.
PAGE_BITS = 10
# Broadcast threshold for a directory page, in slots of 16 bytes each.
BROADCAST_SLOTS = 1_000_000


class DirectoryPage(NamedTuple):
    """A hash directory page of ``slot, shard_id`` rows, keyed by ``depth``-bit hash prefixes."""

    depth: int
    slots: DataFrame


def assign_shards(documents: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``n_bytes``, the size of the text in UTF-8, and ``shard_id``.

    No shard exceeds ``max_bytes``, except that a document over the limit gets its own shard.
    The hash covers both id and text, so null and duplicate ids do not cause skew. Duplicate rows
    that together exceed the limit are salted across shards. A null text counts as zero bytes.
    See ``corpus`` for other row and column edge cases.
    """
    if max_bytes < 1:
        raise ValueError("A shard needs room for at least one byte")
    address_col, slot_col, shard_col = (
        unique_column_name(documents, name) for name in ("address", "slot", "found")
    )
    rows = documents.withColumns(
        {
            "n_bytes": zeroifnull(octet_length("text")).cast("bigint"),
            "shard_id": lit(None).cast("bigint"),
            address_col: _hash_address("doc_id", "text"),
        }
    )
    rows, address_sizes = _salt_duplicate_rows(rows, address_col, max_bytes)
    for depth, slots in _build_directory(address_sizes, max_bytes):
        rows = rows.join(
            slots.toDF(slot_col, shard_col),
            _bucket_at_depth(address_col, depth) == col(slot_col),
            "left",
        )
        rows = rows.withColumn("shard_id", coalesce("shard_id", shard_col)).drop(
            slot_col, shard_col
        )
    return rows.drop(address_col)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard, partitioned by ``shard_id``, and return the new table."""
    sharded_df.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """Return ``shard_id, shard_rows, shard_bytes, hash_prefix, local_depth`` for each shard."""
    shard_sizes = sharded_df.groupBy("shard_id").agg(
        count("*").alias("shard_rows"), F.sum("n_bytes").alias("shard_bytes")
    )
    prefix = substr(F.bin("shard_id"), lit(2))
    return shard_sizes.withColumns(
        {"hash_prefix": prefix, "local_depth": length(prefix)}
    )


def _hash_address(*keys: Column | str) -> Column:
    """Return a row's hash address, which is its bucket id at the maximum depth."""
    return shiftrightunsigned(xxhash64(*keys), 64 - HASH_BITS).bitwiseOR(1 << HASH_BITS)


def _bucket_at_depth(address_col: str, depth: int) -> Column:
    return shiftright(address_col, HASH_BITS - depth)


def _salt_duplicate_rows(
    rows: DataFrame, address_col: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the addresses of duplicates that overflow a shard. Return all rows and address sizes."""

    def sum_by_address(df: DataFrame) -> DataFrame:
        totals = df.groupBy(address_col).agg(F.sum("n_bytes"), count("*"))
        return totals.toDF("address", "n_bytes", "copies")

    address_sizes = materialize(sum_by_address(rows))
    needs_salting = (col("copies") > 1) & (col("n_bytes") > max_bytes)
    hot_keys = address_sizes.where(needs_salting).select(
        col("address").alias(address_col)
    )
    if hot_keys.isEmpty():
        return rows, address_sizes
    salted_address = _hash_address(address_col, monotonically_increasing_id())
    salted_rows = materialize(
        rows.join(hot_keys, address_col, "left_semi").withColumn(
            address_col, salted_address
        )
    )
    return (
        rows.join(hot_keys, address_col, "left_anti").unionByName(salted_rows),
        address_sizes.where(~needs_salting).unionByName(sum_by_address(salted_rows)),
    )


def _build_directory(address_sizes: DataFrame, max_bytes: int) -> list[DirectoryPage]:
    """Split buckets until all fit. Each pass processes only buckets that are still oversized."""
    pages, depth = [], 0
    largest_bucket_bytes = address_sizes.agg(F.sum("n_bytes")).first()[0]
    while largest_bucket_bytes is not None:
        estimated_bits = math.ceil(largest_bucket_bytes / max_bytes).bit_length() + 3
        next_depth = min(depth + min(estimated_bits, PAGE_BITS), HASH_BITS)
        slots = materialize(_split_buckets(address_sizes, depth, next_depth, max_bytes))
        is_oversized = col("shard_id").isNull()
        largest_bucket_bytes, max_shard_id = slots.agg(
            F.max(when(is_oversized, col("n_bytes"))), F.max("shard_id")
        ).first()
        if max_shard_id is not None:
            page_depth = max_shard_id.bit_length() - 1
            slot = shiftright("slot", next_depth - page_depth).alias("slot")
            assigned_slots = slots.where(~is_oversized).select(slot, "shard_id")
            page, num_slots = materialize_with_count(assigned_slots.distinct())
            pages.append(
                DirectoryPage(
                    page_depth,
                    broadcast(page) if num_slots <= BROADCAST_SLOTS else page,
                )
            )
        if largest_bucket_bytes is not None:
            in_slot = _bucket_at_depth("address", next_depth) == col("slot")
            address_sizes = materialize(
                address_sizes.join(slots.where(is_oversized), in_slot, "left_semi")
            )
        depth = next_depth
    return pages


def _split_buckets(
    address_sizes: DataFrame, depth: int, next_depth: int, max_bytes: int
) -> DataFrame:
    """Return ``slot, n_bytes, shard_id`` for the hash prefixes of ``next_depth`` bits.

    A slot's shard is its shallowest enclosing bucket, starting at ``depth``, that fits or cannot be
    split. ``shard_id`` is null if the slot itself still needs splitting.
    """
    slots = address_sizes.groupBy(
        _bucket_at_depth("address", next_depth).alias("slot")
    ).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    enclosing_buckets = array(
        *(shiftright("slot", bits) for bits in range(next_depth - depth + 1))
    )
    bucket_window = Window.partitionBy("bucket")
    within_limit = F.sum("n_bytes").over(bucket_window) <= max_bytes
    has_single_address = F.min("lowest").over(bucket_window) == F.max("highest").over(
        bucket_window
    )
    return (
        slots.withColumn("bucket", explode(enclosing_buckets))
        .withColumn("final", when(within_limit | has_single_address, col("bucket")))
        .groupBy("slot", "n_bytes")
        .agg(F.min("final").alias("shard_id"))
    )
