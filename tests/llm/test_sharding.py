"""Test that shards are the leaves of the smallest hash trie whose buckets fit the size limit."""

import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_only_adds_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tunegrove.llm import sharding
from tunegrove.llm.queries import document_shards
from tunegrove.llm.sharding import assign_shards


def reference_shard_assignments(docs, max_bytes, prefix=""):
    """Map ``(doc_id, hash bits, size)`` rows to ``(doc_id, shard_id)`` by recursive bucket splits."""
    if len(docs) == 1 or sum(size for *_, size in docs) <= max_bytes:
        return [(doc_id, int("1" + prefix, 2)) for doc_id, *_ in docs]
    buckets = {bit: [doc for doc in docs if doc[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in reference_shard_assignments(bucket, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize("broadcast_slots", [0, 1_000])
def test_only_oversized_buckets_split(spark, monkeypatch, broadcast_slots):
    monkeypatch.setattr(sharding, "PAGE_BITS", 5)
    monkeypatch.setattr(sharding, "BROADCAST_SLOTS", broadcast_slots)
    rows = [(i, generate_text(i, i % 40)) for i in range(300)] + [
        (300, "x" * 5_000),
        (301, None),
    ]
    df = create_documents_df(spark, rows)
    hashed_df = df.selectExpr(
        "doc_id",
        "lpad(bin(xxhash64(doc_id, text)), 64, '0')",
        "zeroifnull(octet_length(text))",
    )
    sharded_df = assign_shards(df, 2_000)
    assert_rows_equal(
        sharded_df.select("doc_id", "shard_id"),
        reference_shard_assignments(collect_sorted_rows(hashed_df), 2_000),
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(sharded_df)
    )


def test_shards_edge_case_rows_and_duplicates_exceeding_size_limit(spark):
    rows = make_edge_case_rows() + [(77, "the same row " * 10)] * 200
    df = create_documents_df(spark, rows)
    sharded_df = assign_shards(df, 4_000)
    assert_only_adds_columns(sharded_df, df, "n_bytes", "shard_id")
    actual = collect_sorted_rows(
        sharded_df.select("doc_id", "text", "n_bytes", "shard_id")
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for shard_id in {row[3] for row in actual}:
        sizes = [size for *_, size, row_shard_id in actual if row_shard_id == shard_id]
        assert sum(sizes) <= 4_000 or len(sizes) == 1


def test_empty_input(no_documents, tmp_path):
    assert sharding.write_shards(
        assign_shards(no_documents, 10), str(tmp_path / "s")
    ).isEmpty()


def test_job_writes_one_file_per_shard(spark, tiny, tmp_path):
    assignments = document_shards(
        spark, tiny, max_bytes=50_000, output=str(tmp_path / "s")
    ).collect()
    assert sorted((row.doc_id, row.n_bytes) for row in assignments) == sorted(
        (doc_id, len(text.encode())) for doc_id, text in read_stored_rows(tiny)
    )
    assert max(row.shard_bytes for row in assignments) <= 50_000
    assert all(int("1" + row.hash_prefix, 2) == row.shard_id for row in assignments)
    assert len(list(tmp_path.glob("s/*/*.parquet"))) == len(
        {row.shard_id for row in assignments}
    )
