"""Column expressions for categorizing and bucketing rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    rpad,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def first_set_index(indicator_cols: Sequence[str]) -> Column:
    """Return the index of the first indicator column equal to 1, or -1. Nulls count as unset."""
    cases = " ".join(
        f"WHEN `{name}` = 1 THEN {index}" for index, name in enumerate(indicator_cols)
    )
    return expr(f"CASE {cases} ELSE -1 END")


def power_of_ten_band(count: Column) -> Column:
    """Round ``count`` down to a power of ten, or return 0 if it is null or not positive."""
    power = rpad(lit("1"), length(count.cast("string")), "0").cast("bigint")
    return when(count > 0, power).otherwise(0)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
