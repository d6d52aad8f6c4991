"""LLM operator fixtures. A low shuffle partition count keeps the many small Spark jobs fast."""

import pytest

from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support import settings


@pytest.fixture
def spark(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture
def odd(spark):
    return create_documents_df(spark, make_edge_case_rows())


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])
