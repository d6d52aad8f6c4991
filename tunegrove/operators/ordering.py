"""Skew-safe ranks, row numbers and running sums that avoid sorting a large group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tunegrove.session import deal
from tunegrove.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum group size to sum in a single window partition.
WINDOW_ROWS = 1_000_000
# Maximum number of cut points, across all groups, used to slice larger groups.
MAX_CUT_POINTS = 200_000


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Add a global row number and return the DataFrame and its row count.

    ``order_by`` must have no ties. Rows are numbered within each range partition, then offset by
    the sizes of the preceding partitions. The sorted rows are materialized first, so the numbers
    cannot change on recomputation.
    """
    position_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = first + total_rows - min_id
        total_rows += row_count
    offset = expr(f"get(array({', '.join(map(str, offsets))}), _range)")
    return (
        sorted_df.withColumn(output_col, col(output_col) + offset).drop("_range"),
        total_rows,
    )


def top_k_rows(df: DataFrame, by: str, tie_break: str, k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 by descending ``by`` then ascending ``tie_break``."""
    top_df = df.orderBy(desc(by), tie_break).limit(k)
    entry = struct((-col(by)).alias("place"), tie_break, struct("*").alias("row"))
    sorted_entries = top_df.agg(sort_array(collect_list(entry)).alias("entries"))
    exploded = sorted_entries.select(posexplode("entries").alias("position", "entry"))
    return exploded.select((col("position") + 1).alias("rank"), "entry.row.*")


def top_k_per_group(
    df: DataFrame, group_col: str, by: str, tie_break: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``group_col``, ranked as in ``top_k_rows``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows even
    for the largest group.
    """
    window = Window.partitionBy(group_col).orderBy(desc(by), tie_break)
    return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def max_group_size(df: DataFrame, *keys: str) -> int:
    """Return the row count of the largest group when grouping by ``keys``."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def repartition_for_window(
    df: DataFrame, key: str, like: DataFrame, times: int
) -> tuple[DataFrame, int]:
    """Repartition ``df`` by ``key`` for window functions, unless a group is too large.

    Returns the DataFrame and an upper bound on its group size. The caller must ensure that no group
    exceeds, or grows beyond, its row count in ``like`` multiplied by ``times``.
    """
    total_rows, max_group_rows = (
        like.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    total_rows = times * (total_rows or 0)
    max_group_rows = times * (max_group_rows or 0)
    return (
        deal(df, total_rows, key) if max_group_rows <= WINDOW_ROWS else df
    ), max_group_rows


def running_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``<col>_before`` and ``<col>_total``: each group's exclusive running sum and total.

    ``order_by`` is ascending; tied rows are summed in arbitrary order and never split across
    slices. If an upper bound on group size is known, pass ``most_rows`` to avoid measuring the
    input.
    """
    if most_rows is None or most_rows > WINDOW_ROWS:
        df, row_count = materialize_with_count(df)
        sliced = slice_large_groups(df, row_count, group_by, order_by)
        if sliced is not None:
            return _sliced_sums(sliced, value_cols, group_by, order_by)
    return _window_sums(df, value_cols, group_by, order_by)


def _window_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{name}_before": F.sum(name).over(running_window) - col(name)
        for name in value_cols
    }
    totals = {f"{name}_total": F.sum(name).over(full_window) for name in value_cols}
    return df.withColumns(prefix_sums | totals)


def _sliced_sums(
    sliced: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute running sums within each slice, then add the sums of the group's other slices."""
    group_key = struct(*group_by).alias("_group")
    slice_sums = (
        sliced.where("_is_large")
        .groupBy(group_key, "_slice")
        .agg(*(F.sum(name).alias(f"_{name}") for name in value_cols))
    )
    # Each cut point borders two slices, so this has at most 2 * MAX_CUT_POINTS rows.
    slice_offsets = _window_sums(
        slice_sums, [f"_{name}" for name in value_cols], ["_group"], ["_slice"]
    )
    local_sums = _window_sums(sliced, value_cols, [*group_by, "_slice"], order_by)
    joined = local_sums.select("*", group_key).join(
        broadcast(slice_offsets), ["_group", "_slice"], "left"
    )
    prefix_sums = {
        f"{n}_before": col(f"{n}_before") + zeroifnull(f"_{n}_before")
        for n in value_cols
    }
    totals = {f"{n}_total": coalesce(f"_{n}_total", f"{n}_total") for n in value_cols}
    return joined.withColumns(prefix_sums | totals).select(
        *sliced.columns[:-2], *prefix_sums, *totals
    )


def slice_large_groups(
    df: DataFrame, rows: int, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Split large groups into ordered ranges, adding ``_is_large`` and ``_slice`` columns.

    ``_slice`` increases with ``order_by`` within a large group and is 0 otherwise. Cut points are
    sampled uniformly from the rows, so slices are of similar size regardless of the value
    distribution, and a group's number of cut points estimates its size. Returns None if no group is
    large.
    """
    if rows <= WINDOW_ROWS:
        return None
    stride = max(math.ceil(WINDOW_ROWS / 8), math.ceil(2 * rows / MAX_CUT_POINTS))
    group_key = struct(*group_by).alias("_group")
    sort_key = struct(*order_by)
    cut_points, metrics = materialize_with_metrics(
        df.where(pmod(xxhash64(*group_by, *order_by), stride) == 0)
        .limit(MAX_CUT_POINTS)
        .groupBy(group_key)
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
        .where(size("_cuts") >= WINDOW_ROWS / (2 * stride)),
        most_cuts=F.max(size("_cuts")),
    )
    if not metrics["most_cuts"]:
        return None

    sliced = df.select("*", group_key).join(broadcast(cut_points), "_group", "left")
    sliced = sliced.withColumns(
        {"_is_large": col("_cuts").isNotNull(), "_slice": lit(0)}
    )
    # Binary search for the number of cut points before the row, one step per projection. Never
    # filter on the result: the optimizer would inline each step into the next three times.
    for bit in reversed(range(metrics["most_cuts"].bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        is_after_cut = get("_cuts", candidate_slice - 1) < sort_key
        sliced = sliced.withColumn(
            "_slice", when(is_after_cut, candidate_slice).otherwise(col("_slice"))
        )
    return sliced.select(*df.columns, "_is_large", "_slice")
