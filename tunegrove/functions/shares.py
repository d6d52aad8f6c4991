"""Column expressions for ratios and class impurity measures."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, log2, try_divide


def total(columns: Sequence[Column]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(add, columns)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def gini(counts: Column, rows: Column) -> Column:
    """Return the Gini impurity of an array of class counts that sum to ``rows``."""
    return aggregate(counts, lit(1.0), lambda acc, n: acc - (n / rows) * (n / rows))


def entropy(counts: Column, rows: Column) -> Column:
    """Return the entropy in bits of an array of class counts that sum to ``rows``."""
    nonzero_counts = F.filter(counts, lambda n: n > 0)
    return aggregate(
        nonzero_counts, lit(0.0), lambda acc, n: acc - n / rows * log2(n / rows)
    )
