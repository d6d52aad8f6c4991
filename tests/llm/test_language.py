"""Test that language identification is accurate on held-out texts and rejects unknown languages."""

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    assert_only_adds_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import collect_sorted_rows
from tunegrove.llm import language
from tunegrove.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tunegrove.llm.queries import document_languages, is_held_out, read_documents

# Synthetic languages that share half of their syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": (*SYLLABLES[:6], "fj", "ny", "eth", "quo", "wi", "zå"),
}


def labelled(start_id: int, n_docs: int, n_words: int) -> list[tuple]:
    labels = [(i, "bb" if i % 4 else "aa") for i in range(start_id, start_id + n_docs)]
    return [(i, generate_text(i, n_words, LANGUAGES[lang]), lang) for i, lang in labels]


@pytest.fixture
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "42", "zz"), (2, generate_text(0, 9), None)]
    return train_language_model(
        create_documents_df(spark, labelled(0, 400, 80) + invalid_rows)
    )


def test_scores_are_calibrated_on_short_texts(spark, model):
    predictions = identify_languages(
        create_documents_df(spark, labelled(1_000, 800, 1)), model
    ).collect()
    is_correct = np.array([row.lang == row.lang_pred for row in predictions])
    scores = np.array([row.score for row in predictions])
    assert abs(scores.mean() - is_correct.mean()) < 0.1
    assert is_correct[scores > 0.9].mean() > 0.95 > is_correct[scores < 0.7].mean()


def test_rejects_unknown_languages_and_keeps_known_ones(spark, model):
    known_rows = labelled(1_000, 200, 40)
    unknown_rows = [
        (1, "совсем другой язык и другие буквы"),
        (2, "xhq cxxz jjpq hcxw zzqj cqhx"),
    ]
    docs_df = create_documents_df(spark, known_rows + unknown_rows)
    accepted_df = drop_rejected(docs_df, model)
    assert accepted_df.schema == docs_df.schema
    assert collect_sorted_rows(accepted_df.select("doc_id")) == [
        (row[0],) for row in known_rows
    ]


def test_handles_edge_case_rows(odd, model):
    predictions_df = identify_languages(odd, model)
    assert_only_adds_columns(predictions_df, odd, *language.PREDICTION_COLUMNS)
    rows = predictions_df.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in LANGUAGES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_chunking_preserves_subwords(monkeypatch):
    text = generate_text(0, 300)
    expected = np.concatenate(list(language.iter_subword_chunks(text)))
    monkeypatch.setattr(language, "CHUNK_BYTES", 50)
    assert sorted(np.concatenate(list(language.iter_subword_chunks(text)))) == sorted(
        expected
    )


def test_handles_empty_training_set(spark, no_documents):
    model = train_language_model(no_documents)
    assert identify_languages(no_documents, model).isEmpty()
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "word"), (2, "42")]), model
    )
    assert collect_sorted_rows(predictions_df.select(*language.PREDICTION_COLUMNS)) == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_job_is_accurate_without_label_leakage(spark, small, tmp_path):
    docs_df = read_documents(spark, small)
    mislabelled_df = docs_df.where(is_held_out()).selectExpr(
        "doc_id", "text", "'leak' AS lang"
    )
    input_df = docs_df.where(~is_held_out()).unionByName(
        mislabelled_df, allowMissingColumns=True
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    true_labels = {doc_id: lang for doc_id, _, lang in read_stored_rows(small, "lang")}
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert {row.lang_pred for row in predictions} <= {*true_labels.values(), "und"}
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02
