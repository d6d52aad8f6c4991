"""Document tables and the unique row keys that operators use.

A document table has an integer ``doc_id`` and a string ``text``. All operators follow these rules:

* Every row is a document, even if its ``doc_id`` is null or repeated. Repeated rows are duplicates.
* Null text is treated as empty. Texts are never truncated.
* Other columns are never read. A result column replaces any input column with the same name.
* Empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tunegrove.llm.steps import count_and_maybe_broadcast
from tunegrove.sources.scratch import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique key column, named by ``key``, that is stable across reads.

    Keys follow ``doc_id`` order, with nulls last. Operators work on narrow tables in which the key
    is named ``row_id``, then join their results back to the documents.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, documents_df: DataFrame) -> "Corpus":
        """Key by ``doc_id`` if unique and non-null; otherwise materialize with surrogate keys."""
        key = unique_column_name(documents_df, "row_key")
        num_rows, num_distinct_ids = documents_df.agg(
            count("*"), count_distinct("doc_id")
        ).first()
        if num_rows == num_distinct_ids:
            return cls(documents_df.withColumn(key, col("doc_id").cast("bigint")), key)
        sorted_df = documents_df.withColumn(key, spark_partition_id()).orderBy(
            asc_nulls_last("doc_id"), xxhash64("text"), key
        )
        return cls(
            materialize(sorted_df.withColumn(key, monotonically_increasing_id())), key
        )

    @property
    def ids(self) -> DataFrame:
        """The ``row_id`` and ``doc_id`` of each document."""
        return self.rows.select(col(self.key).alias("row_id"), "doc_id")

    @property
    def texts(self) -> DataFrame:
        """The ``row_id`` and ``text`` of each document, with nulls replaced by empty strings."""
        return self.rows.select(self.key, coalesce("text", lit(""))).toDF(
            "row_id", "text"
        )

    def annotate(self, annotations_df: DataFrame) -> DataFrame:
        """Left join the documents to ``annotations_df``, which must be unique on ``row_id``."""
        annotations_df = annotations_df.withColumnRenamed("row_id", self.key)
        annotation_cols = [
            column for column in annotations_df.columns if column != self.key
        ]
        return (
            self.rows.drop(*annotation_cols)
            .join(annotations_df, self.key, "left")
            .drop(self.key)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the documents whose ``row_id`` is not in ``excluded_df``."""
        keys_df = materialize(excluded_df.select(col("row_id").alias(self.key)))
        return self.rows.join(
            count_and_maybe_broadcast(keys_df), self.key, "left_anti"
        ).drop(self.key)
