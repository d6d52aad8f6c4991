"""Join helpers that handle skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    first,
    inline,
    lit,
    pmod,
    struct,
)

from tunegrove.sources.files import Location
from tunegrove.sources.scratch import scratch_path, write_table

# The static side of a streaming join is broadcast up to this size, or else replicated per salt.
BROADCAST_BYTES = 32 * 2**20
STREAM_SALTS = 16


def lookup(
    facts: DataFrame, details: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may be skewed on the integer or string ``key``, to ``details``.

    No broadcast is forced. Spark broadcasts ``details`` if it is small enough; otherwise adaptive
    query execution (AQE) splits a skewed partition into several tasks. That requires both sides
    to come directly from a shuffle and nothing downstream to rely on the join's partitioning,
    which does not hold next to an aggregate on the same key. Joining on a no-op expression of the
    key guarantees the required plan shape.
    """
    key_template = (
        "substr(`{}`, 1)" if dict(details.dtypes)[key] == "string" else "(`{}` | 0)"
    )
    condition = expr(f"{key_template.format(key)} = {key_template.format('_key')}")
    return facts.join(details.withColumnRenamed(key, "_key"), condition, how).drop(
        "_key"
    )


def stream_lookup(
    facts: DataFrame, details: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join like ``lookup`` in a stateful stream, where AQE does not split skewed partitions.

    ``details`` is written to storage once. If it is too large to broadcast, the join is salted to
    spread a hot key's rows over several replicas of it.
    """
    location = Location(details.sparkSession, scratch_path(details.sparkSession))
    details = write_table(details, location.path)
    if location.size() <= BROADCAST_BYTES:
        return facts.join(broadcast(details), key, how)
    salted = facts.withColumn("_salt", pmod(F.hash(*facts.columns), STREAM_SALTS))
    replicated = details.withColumn("_salt", explode(lit(list(range(STREAM_SALTS)))))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def filter_by_ids(df: DataFrame, key: str, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Keep rows whose ``key`` is in ``ids``: a DataFrame with that column, or a short list."""
    if isinstance(ids, DataFrame):
        return lookup(df, ids.select(key).distinct(), key, "left_semi")
    return df.where(col(key).isin(list(ids)))


def exclude_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in ``ids``, a DataFrame with one row per id."""
    return lookup(df, ids.select(key), key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row into a single row, with nulls for any empty input."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def with_totals(summary: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to each row of ``summary``, which must have a small, fixed size."""
    aggregates = [aggregate.alias(name) for name, aggregate in totals.items()]
    aggregated = summary.agg(collect_list(struct("*")).alias("_rows"), *aggregates)
    return aggregated.select(inline("_rows"), *totals)
