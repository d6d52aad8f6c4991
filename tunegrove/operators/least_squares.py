"""Implicit-feedback least squares for one side of a factor model, with the other held fixed.

Following Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008),
and consistent with MLlib, the vector ``x`` of a user or an artist solves

    (G + sum(alpha * |c| * y y') + reg_param * n * I) x = sum((1 + alpha * c) * y)

The sums run over its plays, with count ``c`` and the other side's vector ``y``. The right-hand sum
covers only the ``n`` plays with ``c > 0``, and ``G`` is the sum of ``y y'`` over the other side.

Everything before the final solve is additive, so a heavy user's plays can be partially aggregated
across many tasks, and sums from different streaming batches can be merged later.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tunegrove.operators.kernels import (
    to_list_array,
    sum_normal_equations,
    to_matrix,
    solve_symmetric,
    sum_runs,
)

Batches = Iterator[pa.RecordBatch]

# Layout of a ``sums`` array: the number of plays, ``n``, the right-hand side, and then the upper
# triangle of the left-hand sum.
COUNT_COLUMNS = ("reports", "liked")
# Pre-aggregation threshold: this many plays take about as much space as one row of their sums.
FOLDED_PLAYS = 8


@dataclass(frozen=True)
class LeastSquares:
    """Builds and solves the normal equations for vectors of ``size`` factors."""

    size: int
    reg_param: float
    alpha: float

    def _weights(self) -> dict[str, Column]:
        """Return expressions for one play's count increments and right- and left-hand weights."""
        count = col("play_count").cast("double")
        return {
            "reports": lit(1),
            "liked": (count > 0).cast("int"),
            "preference": when(count > 0, 1 + self.alpha * count).otherwise(0.0),
            "confidence": self.alpha * F.abs(count),
        }

    def weigh(self, plays: DataFrame) -> DataFrame:
        """Aggregate plays to one row per ``user_id, artist_id``, summing their weights."""
        sums = [F.sum(weight).alias(name) for name, weight in self._weights().items()]
        return plays.groupBy("user_id", "artist_id").agg(*sums)

    def total_sums(self, plays: DataFrame, key: str) -> DataFrame:
        """Return ``key, sums`` for plays with ``features``, using a streaming-compatible aggregate.

        A row of sums is many times wider than a play, so plays are shuffled before aggregation.
        """
        factors = [f"double(features[{i}])" for i in range(self.size)]
        terms = [
            *COUNT_COLUMNS,
            *(f"preference * {y}" for y in factors),
            *(
                f"confidence * {y} * {z}"
                for y, z in combinations_with_replacement(factors, 2)
            ),
        ]
        partials = [f"sums[{i}]" for i in range(len(terms))]
        partials[: len(COUNT_COLUMNS)] = [
            f"int({count})" for count in partials[: len(COUNT_COLUMNS)]
        ]
        sums = ", ".join(
            f"sum(coalesce({partial}, {term}))"
            for partial, term in zip(partials, terms)
        )
        partitioned = (
            self._fold_frequent(plays, key)
            .repartition(key)
            .withColumns(self._weights())
        )
        return partitioned.groupBy(key).agg(expr(f"array({sums})").alias("sums"))

    def _fold_frequent(self, plays: DataFrame, key: str) -> DataFrame:
        """Pre-aggregate each hot key's plays into one ``sums`` row per batch to reduce skew."""
        size = self.size
        min_plays = FOLDED_PLAYS
        weights = self._weights()
        plays = plays.select(key, "play_count", "features")

        def preaggregate(batches: Batches) -> Batches:
            for batch in batches:
                ids = batch[key].to_numpy()
                _, inverse, frequencies = np.unique(
                    ids, return_inverse=True, return_counts=True
                )
                is_frequent = frequencies[inverse] >= min_plays
                rare = batch.select(range(3)).filter(~is_frequent)
                rare = rare.append_column(
                    "sums", pa.nulls(len(rare), pa.list_(pa.float64()))
                )
                yield pa.record_batch(rare.columns, rare.column_names)
                if is_frequent.any():
                    frequent = batch.filter(is_frequent).sort_by(key)
                    *counts, preference, confidence = (
                        c.to_numpy() for c in frequent.columns[3:]
                    )
                    ids, vectors = frequent[key].to_numpy(), to_matrix(
                        frequent["features"], size
                    )
                    ids, sums = sum_normal_equations(
                        ids, counts, preference, confidence, vectors
                    )
                    null_columns = [
                        pa.nulls(len(ids), column.type) for column in rare.columns[1:3]
                    ]
                    yield pa.record_batch(
                        [ids, *null_columns, to_list_array(sums)], rare.column_names
                    )

        schema = ", ".join(f"{name} {dtype}" for name, dtype in plays.dtypes)
        return plays.withColumns(weights).mapInArrow(
            preaggregate, f"{schema}, sums array<double>"
        )

    def partial_sums(self, pairs: DataFrame, key: str) -> DataFrame:
        """Return ``key, sums`` for each run of weighted pairs with the other side's ``features``.

        Any order gives the right total, but pairs sorted by ``key`` give one row per id and task.
        """
        size = self.size

        def sum_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            ids, *counts, preference, confidence = (
                c.to_numpy() for c in batch.columns[:-1]
            )
            vectors = to_matrix(batch["features"], size)
            return sum_normal_equations(ids, counts, preference, confidence, vectors)

        def sum_partition(batches: Batches) -> Batches:
            for ids, sums in sum_runs(map(sum_batch, batches)):
                yield pa.record_batch({key: ids, "sums": to_list_array(sums)})

        projected = pairs.selectExpr(
            f"bigint({key})", *COUNT_COLUMNS, "preference", "confidence", "features"
        )
        return projected.mapInArrow(sum_partition, f"{key} bigint, sums array<double>")

    def solve(self, partial_sums: DataFrame, key: str, gram: np.ndarray) -> DataFrame:
        """Solve the normal equations per id and return ``key, reports, liked, features``.

        Partial sums are merged incrementally. Ids with no positive play count get a zero vector.
        """
        size = self.size
        reg_param = self.reg_param
        width = len(COUNT_COLUMNS) + self.size + len(gram)

        def solve_partition(batches: Batches) -> Batches:
            chunks = (
                (batch[key].to_numpy(), to_matrix(batch["sums"], width))
                for batch in batches
            )
            for ids, sums in sum_runs(chunks):
                counts, targets, upper = np.hsplit(
                    sums, [len(COUNT_COLUMNS), len(COUNT_COLUMNS) + size]
                )
                record_counts, positive_counts = counts.T.astype(np.int64)
                solutions = to_list_array(
                    solve_symmetric(upper + gram, targets, reg_param * positive_counts)
                )
                yield pa.record_batch(
                    [ids, record_counts, positive_counts, solutions],
                    [key, *COUNT_COLUMNS, "features"],
                )

        partitioned = partial_sums.repartition(key).sortWithinPartitions(key)
        schema = f"{key} bigint, reports bigint, liked bigint, features array<double>"
        return partitioned.mapInArrow(solve_partition, schema)

    def gram(self, vectors: DataFrame) -> np.ndarray:
        """Return the upper triangle of the Gram matrix ``G`` of ``features``.

        Each task sends one partial result to the driver.
        """
        size = self.size
        upper_indices = np.triu_indices(size)

        def compute_partial_gram(batches: Batches) -> Batches:
            total = np.zeros((size, size))
            for batch in batches:
                matrix = to_matrix(batch["features"], size)
                total += matrix.T @ matrix
            yield pa.record_batch({"cells": to_list_array(total[upper_indices][None])})

        partials = (
            vectors.select("features")
            .mapInArrow(compute_partial_gram, "cells array<double>")
            .collect()
        )
        return sum((row.cells for row in partials), np.zeros(len(upper_indices[0])))
