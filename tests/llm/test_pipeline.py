"""Test that each pipeline stage filters or edits its target documents and preserves clean ones."""

import numpy as np
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    library_tokenizer,
    needs_tokenizer,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_rows
from tunegrove.llm import steps
from tunegrove.sources.scratch import materialize

pytestmark = needs_tokenizer


def test_each_stage_removes_its_injected_document(spark):
    passage = generate_text("passage", 60)
    clean_texts = {i: generate_text(i, 200) for i in range(30)}
    injected_texts = {
        100: "12345 67890",
        101: clean_texts[0].replace("ka", "KA"),
        102: replace_random_words(clean_texts[1], 0, 2),
        103: f"{generate_text(103, 100)}[{passage}]",
        104: f"({passage}){generate_text(104, 100)}",
        105: passage,
    }
    docs_df = create_documents_df(
        spark, (clean_texts | injected_texts).items()
    ).withColumn("lang", lit("xx"))
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    remaining_ids = set(clean_texts | injected_texts)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [100, 0, 102, 105]):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, ""))
        remaining_ids.remove(dropped_id)
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df.select("doc_id")) == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
    expected_texts = (
        clean_texts
        | injected_texts
        | {103: f"{generate_text(103, 100)}[]", 104: f"(){generate_text(104, 100)}"}
    )
    for row in docs_df.collect():
        assert (row.text, row.n_chars, row.spans) == (
            expected_texts[row.doc_id],
            len(row.text),
            "mine",
        )


def test_packs_edge_case_rows_with_broadcast_disabled(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "BROADCAST_ENTRIES", 0)
    odd.withColumn("lang", lit("xx")).write.parquet(str(tmp_path / "documents.parquet"))
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed_rows}.isdisjoint({1, 4, 5, 6, 7, 12, 14})
    (unchanged_row,) = (row for row in packed_rows if row.doc_id == 2**62)
    *token_ids, eos_id = np.frombuffer(unchanged_row.packed_ids, "<u4").tolist()
    assert (library_tokenizer().decode(token_ids), eos_id) == (
        dict(make_edge_case_rows())[2**62],
        0,
    )


def test_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
