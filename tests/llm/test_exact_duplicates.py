"""Test that block-based exact deduplication matches direct text comparison."""

import re
from collections import Counter
from itertools import product

from tests.llm.support import (
    assert_only_adds_columns,
    create_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tunegrove.llm import exact_duplicates
from tunegrove.llm.exact_duplicates import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    text_identities,
)


def test_identities_match_iff_texts_match(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "PROBE_EVERY", 2)
    monkeypatch.setattr(exact_duplicates, "MOST_FREQUENT_VALUES", 3)
    texts = [
        "".join(letters) for size in range(7) for letters in product("aé", repeat=size)
    ]
    texts += texts[::3] + ["éaéaéa"] * 60
    docs_df = create_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS row_id", "text"
    )
    text_identity_pairs = {
        (texts[row_id], identity)
        for row_id, identity in collect_sorted_rows(text_identities(docs_df, 2))
    }
    assert (
        len(text_identity_pairs)
        == len(set(texts))
        == len({identity for _, identity in text_identity_pairs})
    )


def test_handles_edge_case_rows(odd):
    marked_df = mark_exact_duplicates(odd, block_bytes=100_000)
    assert_only_adds_columns(marked_df, odd, "keep_id", "group_size", "kept")
    expected = []
    for text, group_size in Counter(
        lowercase_ascii(text) for _, text in make_edge_case_rows()
    ).items():
        ids = [
            doc_id
            for doc_id, doc_text in make_edge_case_rows()
            if lowercase_ascii(doc_text) == text
        ]
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (doc_id, keep_id, group_size, i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        ]
    assert_rows_equal(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(marked_df))


def test_keeps_one_row_when_largest_id_is_duplicated(spark):
    docs_df = create_documents_df(
        spark, [(1, "Same"), (2, "sAME"), (2, "sAME"), (3, "É"), (4, "é")]
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(2, "sAME"), (3, "É"), (4, "é")]
    )


def test_handles_empty_input(no_documents):
    assert mark_exact_duplicates(no_documents).isEmpty()
