"""Test the window network's probabilities, bidirectional context and full-document scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    reference_words,
)
from tests.support import assert_rows_equal
from tunegrove.llm.kernels.window_network import Architecture, WindowNetwork
from tunegrove.llm.likelihood import score_documents, train_masked_model
from tunegrove.llm.queries import document_likelihoods, is_held_out, read_documents

SMALL_ARCHITECTURE = Architecture(reach=1, embedding_size=4, hidden_size=5, classes=3)


@pytest.fixture
def network():
    n_weights = len(
        SMALL_ARCHITECTURE.initial_weights(np.ones(SMALL_ARCHITECTURE.tokens), seed=0)
    )
    return WindowNetwork(
        SMALL_ARCHITECTURE, np.random.default_rng(0).normal(0, 0.5, n_weights)
    )


def total_log_likelihood(docs_df, model) -> float:
    return sum(row.log_likelihood for row in score_documents(docs_df, model).collect())


def test_context_includes_both_neighbours_within_document():
    contexts = SMALL_ARCHITECTURE.contexts(
        np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])
    )
    assert contexts.tolist() == [[9, 2], [1, 3], [2, 9], [9, 9]]


@pytest.mark.parametrize("scale", [1, 30])
def test_token_probabilities_sum_to_one(network, scale):
    network.weights *= scale
    contexts = np.tile([2, 7], (SMALL_ARCHITECTURE.tokens, 1))
    targets = np.arange(SMALL_ARCHITECTURE.tokens)[::-1]
    assert np.exp(network.log_probabilities(contexts, targets)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_matches_finite_differences(network):
    contexts = np.array([[0, 4], [9, 4], [5, 5]])
    targets = np.array([7, 1, 8])
    gradient = network.gradient(contexts, targets).copy()
    for i, weight in enumerate(network.weights.copy()):
        losses = []
        for perturbed_weight in (weight + 1e-3, weight - 1e-3, weight):
            network.weights[i] = perturbed_weight
            losses.append(-network.log_probabilities(contexts, targets).sum())
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(gradient[i], abs=5e-3)


def test_untrained_model_matches_unigram_likelihood(spark):
    rows = [(1, "a b A c " * 5_000), (2, "b a"), (2, "b a")]
    docs_df = create_documents_df(spark, rows)
    counts = Counter(word for _, text in rows for word in reference_words(text))
    expected = [
        (
            doc_id,
            sum(
                math.log(counts[word] / counts.total())
                for word in reference_words(text)
            ),
        )
        for doc_id, text in rows
    ]
    scored_df = score_documents(
        docs_df, train_masked_model(docs_df, SMALL_ARCHITECTURE, epochs=0)
    )
    assert_rows_equal(
        scored_df.select("doc_id", "log_likelihood"), expected, tolerance=1e-3
    )


def test_out_of_vocabulary_words_keep_individual_counts(spark):
    counts = Counter({f"w{n}": 20 + n % 90 for n in range(2 * Architecture().tokens)})
    train_df = create_documents_df(
        spark, enumerate(f"{word} " * count for word, count in counts.items())
    )
    model = train_masked_model(train_df, epochs=0)
    scored_df = score_documents(
        create_documents_df(spark, enumerate(counts)), model
    ).orderBy("doc_id")
    expected = [math.log(count / counts.total()) for count in counts.values()]
    # The network is initialized with a pseudocount of 0.5 per token, and the minimum word count is 20.
    assert [row.log_likelihood for row in scored_df.collect()] == pytest.approx(
        expected, abs=0.5 / 20
    )


def test_rare_words_split_shared_token_probability_by_count(spark):
    train_rows = [(n, " ".join(f"w{word}" for word in range(n))) for n in range(40)]
    counts = Counter(word for _, text in train_rows for word in reference_words(text))
    model = train_masked_model(
        create_documents_df(spark, train_rows), SMALL_ARCHITECTURE, averagings=1
    )
    predictor = model.predictor

    def reference_log_likelihood(text: str | None) -> float:
        contexts, tokens, _ = predictor.examples(pa.array([text], pa.string()))
        word_counts = [counts.get(word, 1) for word in reference_words(text)]
        conditional_probs = word_counts / predictor.lexicon.counts[tokens]
        return math.fsum(
            predictor.network().log_probabilities(contexts, tokens)
            + np.log(conditional_probs)
        )

    rows = [
        *train_rows,
        train_rows[30],
        (30, "w20 w20 W20 new w1"),
        (None, "w39 w12"),
        (None, None),
    ]
    scored_df = score_documents(create_documents_df(spark, rows), model).select(
        "doc_id", "log_likelihood"
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, reference_log_likelihood(text)) for doc_id, text in rows],
        tolerance=1e-4,
    )
    assert model.word_counts.count() == len(counts)


def test_ordered_words_have_lower_perplexity_than_shuffled(spark):
    def make_word_sequence(start: int) -> list[str]:
        return [f"w{(start + step) % 30}" for step in range(100)]

    train_df = create_documents_df(
        spark, [(i, " ".join([*make_word_sequence(i), f"end{i}"])) for i in range(900)]
    )
    model = train_masked_model(train_df, Architecture(classes=8))
    ordered = make_word_sequence(7)
    shuffled = random.Random(0).sample(ordered, len(ordered))
    scored_df = score_documents(
        create_documents_df(spark, enumerate(map(" ".join, [ordered, shuffled]))), model
    )
    ordered_perplexity, shuffled_perplexity = (
        row.pseudo_perplexity for row in scored_df.orderBy("doc_id").collect()
    )
    assert ordered_perplexity < 2 and shuffled_perplexity > 30


def test_handles_edge_case_rows(odd):
    scored_rows = score_documents(odd, train_masked_model(odd, averagings=1)).collect()
    expected = Counter(
        (doc_id, len(reference_words(text))) for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in scored_rows) == expected
    for row in scored_rows:
        if row.n_tokens:
            assert -math.inf < row.log_likelihood < 0 and row.pseudo_perplexity > 1
        else:
            assert (row.log_likelihood, row.pseudo_perplexity) == (0.0, None)


def test_handles_empty_input(no_documents):
    assert score_documents(
        no_documents, train_masked_model(no_documents, averagings=1)
    ).isEmpty()


def test_trained_model_outperforms_unigram_on_held_out_documents(spark, small):
    docs_df = read_documents(spark, small)
    train_df = docs_df.where(~is_held_out())
    held_out_df = docs_df.where(is_held_out())
    unigram_model = train_masked_model(train_df, epochs=0)
    trained_model = train_masked_model(train_df)
    assert total_log_likelihood(
        held_out_df, trained_model
    ) > 0.95 * total_log_likelihood(held_out_df, unigram_model)


def test_job_scores_every_word(spark, tiny):
    expected = [
        (doc_id, len(reference_words(text))) for doc_id, text in read_stored_rows(tiny)
    ]
    assert_rows_equal(
        document_likelihoods(spark, tiny).select("doc_id", "n_tokens"), expected
    )
