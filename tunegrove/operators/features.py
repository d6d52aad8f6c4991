"""Feature preprocessing for tree models."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit, when

from tunegrove.functions.bands import first_set_index
from tunegrove.functions.shares import total

# Features with at most this many distinct values are treated as categorical, even if continuous.
MAX_CATEGORIES = 40


class InvalidFeaturesError(ValueError):
    """Raised in strict mode when a row has a missing feature or a category unseen in training."""


def decode_one_hot(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of one-hot columns with an appended column: the index of its first 1."""
    codes = {
        name: first_set_index(indicators).cast("double")
        for name, indicators in groups.items()
    }
    return df.withColumns(codes).drop(
        *(name for group in groups.values() for name in group)
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true where none of the named columns is null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns, in order, into an array of doubles."""
    return expr("array({})".format(", ".join(f"double(`{name}`)" for name in columns)))


def build_vector_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the pipeline stage that assembles the named columns into an MLlib vector."""
    return VectorAssembler(inputCols=list(features), outputCol="_features")


def build_vector_indexer(max_categories: int = MAX_CATEGORIES) -> VectorIndexer:
    """Build the stage that detects and indexes categorical features in the assembled vector."""
    return VectorIndexer(
        maxCategories=max_categories, inputCol="_features", outputCol="_indexed"
    )


def build_indexer_fit_rows(
    df: DataFrame, features: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Reduce ``df`` to a few rows that produce exactly the same fitted ``VectorIndexer``.

    Each task scans its whole partition and emits the distinct values of every feature, capped at
    ``max_categories + 1``, which is enough to mark the feature as continuous.
    """
    names = list(features)

    def collect_distinct_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = [np.empty(0) for _ in names]
        for batch in batches:
            for i, column in enumerate(batch.columns):
                if len(seen[i]) <= max_categories:
                    values = (
                        column.unique()
                        .to_numpy(zero_copy_only=False)
                        .astype(np.float64)
                    )
                    seen[i] = np.union1d(seen[i], values)[: max_categories + 1]
        if row_count := max(map(len, seen)):
            yield pa.record_batch(
                [np.resize(values, row_count) for values in seen], names
            )

    quoted = [f"`{name}`" for name in names]
    return df.select(*quoted).mapInArrow(
        collect_distinct_values, ", ".join(f"{q} double" for q in quoted)
    )


def fit_categories(
    df: DataFrame, features: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> dict[str, list[float]]:
    """Return each categorical feature's values in index order: 0 first, then the rest ascending.

    Distinct counts are exact, but a task holds at most ``max_categories + 1`` values per feature.
    """
    if df.isEmpty():
        return {name: [] for name in features}
    vectors = build_vector_assembler(features).transform(df.select(*features))
    category_maps = build_vector_indexer(max_categories).fit(vectors).categoryMaps
    return {
        features[i]: sorted(mapping, key=mapping.get)
        for i, mapping in category_maps.items()
    }


def index_categories(
    df: DataFrame, features: Sequence[str], categories: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add ``indexed``, the features with categories encoded, and a count of ``unseen_values``.

    An unseen category is assigned its feature's next unused index.
    """
    encoded, unseen_flags = [], [lit(0)]
    for name in features:
        value = col(name).cast("double")
        if name in categories:
            position = array_position(
                lit(categories[name]).cast("array<double>"), value
            )
            unseen_flags.append((position == 0).cast("int"))
            value = when(position > 0, position - 1).otherwise(len(categories[name]))
        encoded.append(value.cast("double"))
    return df.withColumns(
        {"indexed": array(*encoded), "unseen_values": total(unseen_flags)}
    )


def raise_on_invalid_rows(invalid_rows: DataFrame, key: str, problem: str) -> None:
    """Raise ``InvalidFeaturesError`` with an example key if ``invalid_rows`` is not empty."""
    if example := invalid_rows.select(key).first():
        raise InvalidFeaturesError(f"The row with {key} {example[0]} has {problem}")
