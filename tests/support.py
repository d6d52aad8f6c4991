"""Helpers for writing small test inputs and comparing results."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunegrove.plans.definitions import sql_definitions, with_views
from tunegrove.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``table_name``."""
    columns = [
        column.split() for column in schemas.TABLE_SCHEMAS[table_name].split(",")
    ]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_line_numbers(lines: Sequence[str]) -> list[tuple[int, str]]:
    """Return ``(line_no, line)`` rows in reverse order with non-contiguous line numbers."""
    return [(3 * idx + 2, line) for idx, line in enumerate(lines)][::-1]


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_text_files(source_folder: str, folder: Path) -> str:
    """Export the line tables in ``source_folder`` to their corresponding raw text files."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, filename in schemas.TEXT_FILES.items():
        lines = (
            pq.read_table(f"{source_folder}/{name}.parquet")
            .sort_by("line_no")["line"]
            .to_pylist()
        )
        (folder / filename).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a complete DuckDB statement against the tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in schemas.TABLE_SCHEMAS:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return pa.table(conn.sql(statement).arrow())


def select(folder: str, query: str) -> list[tuple]:
    """Run a query with the shared SQL views available and return its sorted rows."""
    return collect_sorted_rows(run_sql(folder, with_views(query)))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return (0 if value is None else 1), 0
    return 2, round(value, 9) if isinstance(value, float) else value


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(
    actual_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-11
) -> None:
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(
    actual_df: DataFrame, job_name: str, folder: str
) -> None:
    """Assert that the result matches the job's reference SQL.

    The plan must not contain Cartesian products, nested loop joins or row-wise Python UDFs.
    """
    expected = run_sql(folder, sql_definitions()[job_name])
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, collect_sorted_rows(expected))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(actual_df)
    )


def brute_force_top_k(
    queries, candidates, k, excluded_pairs=frozenset(), decimals=None
):
    """Score all pairs from two dicts of vectors and yield each query's top ``k`` matches.

    Each result is a ``(query_id, rank, match_id, score)`` tuple.
    """
    ids = np.array(list(candidates))
    vectors = np.array(list(candidates.values()))
    for query_id, query in queries.items():
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        scores = scores if decimals is None else scores.round(decimals)
        ranked_indices = (
            idx
            for idx in np.lexsort((ids, -scores))
            if (query_id, ids[idx]) not in excluded_pairs
        )
        for rank, idx in zip(range(1, k + 1), ranked_indices):
            yield query_id, rank, int(ids[idx]), float(scores[idx])


def solve_reference_factors(plays, fixed_factors, alpha=40.0, reg_param=1.0):
    """Solve the implicit ALS factors for each ID in ``(id, other_id, count)`` rows.

    The normal equations are accumulated one play at a time.
    """
    gram = sum(np.outer(vector, vector) for vector in fixed_factors.values())
    plays_by_id, factors = defaultdict(list), {}
    for entity_id, other_id, count in plays:
        plays_by_id[entity_id].append((fixed_factors[other_id], count))
    for entity_id, rows in plays_by_id.items():
        positive_terms = [
            (1 + alpha * count) * vector for vector, count in rows if count > 0
        ]
        normal_matrix = gram + sum(
            alpha * abs(count) * np.outer(vector, vector) for vector, count in rows
        )
        normal_matrix += reg_param * len(positive_terms) * np.eye(len(gram))
        factors[entity_id] = (
            np.linalg.solve(normal_matrix, sum(positive_terms))
            if positive_terms
            else np.zeros(len(gram))
        )
    return factors


def assert_one_side_is_solved(plays, user_factors, artist_factors, **solver_params):
    transposed_plays = [(artist, user, count) for user, artist, count in plays]
    reference_factors = solve_reference_factors(
        plays, artist_factors, **solver_params
    ), solve_reference_factors(transposed_plays, user_factors, **solver_params)
    assert any(
        all(
            np.linalg.norm(actual[key] - x) <= 0.01 * np.linalg.norm(x)
            for key, x in expected.items()
        )
        for actual, expected in zip((user_factors, artist_factors), reference_factors)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan")[0]
