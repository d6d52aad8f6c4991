"""Test that jobs expressible in SQL match their reference queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, collect_sorted_rows
from tunegrove.cli import build_parser
from tunegrove.llm import queries


def test_cli_help_lists_jobs():
    assert "near_duplicate_components" in build_parser([queries.__name__]).format_help()


@pytest.mark.parametrize(
    "job",
    [
        queries.nearest_vectors,
        queries.near_duplicate_components,
        queries.exact_duplicate_groups,
    ],
)
def test_job_matches_reference_sql(spark, small, job):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.register(table, pq.read_table(f"{small}/{table}.parquet"))
        expected = pa.table(conn.sql(queries.get_reference_sql(job.__name__)).arrow())
    result_df = job(spark, small)
    assert result_df.columns == expected.column_names
    assert result_df.toArrow().schema.types == expected.schema.types
    assert_rows_equal(result_df, collect_sorted_rows(expected))
