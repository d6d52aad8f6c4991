"""Vector arithmetic on fixed-length array columns.

Sums are unrolled so that Spark can generate code for them. ``aggregate`` and ``zip_with`` would be
interpreted element by element.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, expr, sqrt


def dot(left_col: str, right_col: str, size: int) -> Column:
    """Return the dot product of two array columns, summed in index order in double precision."""
    terms = [
        f"double(`{left_col}`[{i}]) * double(`{right_col}`[{i}])" for i in range(size)
    ]
    return expr(" + ".join(["0D", *terms]))


def norm(vector_col: str, size: int) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return sqrt(dot(vector_col, vector_col, size))


def has_no_nulls(values: Column) -> Column:
    """Check that a numeric array has no nulls, which would make a failed NaN search return null."""
    return array_contains(values, float("nan")).isNotNull()
