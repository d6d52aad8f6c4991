"""Document scoring by masked pseudo-likelihood.

Each word is masked in turn and predicted from its left and right context. A document's score is the
sum of the resulting log probabilities (Salazar, Liang, Nguyen and Kirchhoff, "Masked Language Model
Scoring", 2020). The network is implemented in ``kernels.window_network``.

No sampling is used. The vocabulary is built from exact word counts, and each training epoch
predicts every word of every document once. Tasks train replicas of the network on their partitions,
and the replicas are averaged several times per epoch (McMahan et al., "Communication-Efficient
Learning of Deep Networks from Decentralized Data", 2017). Training never shuffles the texts.

The network predicts frequent words directly, and only the shape class of rare words. A rare word
has probability ``P(class | context) * count(word) / count(class)``. Word counts remain in a table,
which grows with the corpus and is joined to the documents' rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from tunegrove.functions.chance import DEFAULT_SEED
from tunegrove.llm.corpus import Corpus
from tunegrove.llm.kernels.batches import (
    Array,
    Batches,
    find_run_bounds,
    rebatch_by_text_bytes,
)
from tunegrove.llm.kernels.window_network import Architecture, WindowNetwork
from tunegrove.llm.kernels.words import Words
from tunegrove.llm.steps import (
    ARRAY_CHUNKS_SCHEMA,
    to_array_chunks,
    stored,
    sum_arrays,
    workspace,
)
from tunegrove.operators.joins import lookup

# The low bits of a word key hash its first and last letters and determine a rare word's class.
WORD_SHAPE_MASK = 0xFFFF
# One in every N vocabulary tokens is reserved for a rare-word class.
TOKENS_PER_WORD_SHAPE = 4
# Number of words a task buffers before emitting partial counts.
WORD_COUNT_BUFFER_SIZE = 4_000_000
# Number of rows plus rare-word occurrences a task buffers before emitting one record per word.
MAX_BUFFERED_OCCURRENCES = 2_000_000
# Each task ramps its batch size up over this range, so small inputs still get many training steps.
FIRST_BATCH, LAST_BATCH = 128, 2_048
LEARNING_RATE = 0.1

# A score term is either a rare word with each occurrence's row ID, or the rest of one row's score.
TERMS_SCHEMA = (
    "word bigint, row_ids array<bigint>, doc_id bigint, n_tokens bigint, rest double"
)
TERMS_PER_BATCH = 65_536


@dataclass(frozen=True)
class Lexicon:
    """The token vocabulary of a corpus: the most frequent words, followed by rare-word classes.

    ``counts`` holds the frequency of each token.
    """

    frequent: Array
    kinds: int
    counts: Array

    def tokens(self, keys: Array) -> Array:
        indices = pc.index_in(keys, pa.array(self.frequent)).fill_null(-1).to_numpy()
        return np.where(
            indices < 0,
            len(self.frequent) + (keys & WORD_SHAPE_MASK) % self.kinds,
            indices,
        )


@dataclass(frozen=True)
class Predictor:
    """The network and lexicon sent to each task. Its size depends only on the architecture."""

    shape: Architecture
    lexicon: Lexicon
    weights: Array

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.shape, self.weights)

    def examples(self, texts: pa.Array) -> tuple[Array, Array, Array]:
        """Return the context and token of every word, and each text's offset into those arrays."""
        words = Words.of(texts)
        tokens = self.lexicon.tokens(_compute_word_keys(words))
        return self.shape.contexts(tokens, words.bounds), tokens, words.bounds


@dataclass(frozen=True)
class MaskedModel:
    """A trained token predictor and a materialized ``word, uses`` table of counts by word key."""

    predictor: Predictor
    word_counts: DataFrame


def train_masked_model(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    epochs: int = 1,
    averagings: int = 3,
    seed: int = DEFAULT_SEED,
) -> MaskedModel:
    """Train a model on every ``text``, with ``averagings`` rounds of weight averaging per epoch.

    Duplicate rows each count, and null texts are ignored. Zero epochs gives a unigram model; input
    with no words gives a uniform distribution over tokens. Training is reproducible given the same
    seed and partitioning.
    """
    texts = documents.select("text")
    word_counts = _count_words(texts)
    with workspace(documents.sparkSession):
        lexicon = _build_lexicon(word_counts, architecture.tokens)
        model = Predictor(
            architecture, lexicon, architecture.initial_weights(lexicon.counts, seed)
        )
        for round_index in range(epochs * averagings):
            shard = pmod(
                xxhash64(lit(seed), lit(round_index // averagings), "text"), averagings
            )
            model = _train_and_average(
                texts.where(shard == round_index % averagings),
                model,
                [seed, round_index],
            )
    return MaskedModel(model, word_counts)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id, n_tokens, log_likelihood, pseudo_perplexity`` per row, regardless of its ID.

    Words are split on ASCII whitespace, and A-Z are lowercased. A rare word gets a share of its
    class probability proportional to its count, and an unseen word is scored with a count of 1.
    Scores use natural logs. A text that is null or has no words has log-likelihood 0 and null
    perplexity. Texts are never truncated, and duplicate rows get identical scores. Other columns
    are dropped, and empty input gives empty output.
    """
    corpus = Corpus.of(documents.select(col("doc_id").cast("bigint"), "text"))
    texts = corpus.rows.withColumnRenamed(corpus.key, "row_id")
    terms = texts.mapInArrow(
        partial(_compute_score_terms, model.predictor), TERMS_SCHEMA
    )
    # Skip counts of 1, whose log is 0. Summing float32 logs as doubles is order-independent.
    log_count = log("uses").cast("float").alias("log_uses")
    repeated_words = model.word_counts.where("uses > 1").select("word", log_count)
    scores = (
        lookup(terms, repeated_words, "word")
        .withColumn("value", coalesce("rest", "log_uses"))
        .where("value IS NOT NULL")
        .select(explode("row_ids").alias("row_id"), "doc_id", "n_tokens", "value")
        .groupBy("row_id")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum("value").alias("log_likelihood"),
        )
    )
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return scores.drop("row_id").withColumn("pseudo_perplexity", perplexity)


def _compute_score_terms(model: Predictor, batches: Batches) -> Batches:
    """Yield score terms in ``TERMS_SCHEMA``, complete except for the rare words' log counts."""
    network, lexicon = model.network(), model.lexicon
    class_log_counts = np.log(np.maximum(lexicon.counts, 1))
    class_log_counts[: len(lexicon.frequent)] = 0
    buffer, num_buffered = [], 0
    for batch in rebatch_by_text_bytes(batches):
        words = Words.of(batch["text"])
        row_ids = batch["row_id"].to_numpy()
        keys = _compute_word_keys(words)
        counts = np.diff(words.bounds)
        tokens = lexicon.tokens(keys)
        partial_scores = np.zeros(len(batch))
        log_probs = network.log_probabilities(
            model.shape.contexts(tokens, words.bounds), tokens
        )
        partial_scores[counts > 0] = np.add.reduceat(
            log_probs - class_log_counts[tokens], words.bounds[:-1][counts > 0]
        )
        # Row-level terms need no word count. The row ID is used as the join key only to avoid skew.
        yield _build_terms_batch(
            row_ids,
            row_ids,
            np.arange(len(batch) + 1),
            batch["doc_id"],
            counts,
            partial_scores,
        )

        rare_indices = np.flatnonzero(tokens >= len(lexicon.frequent))
        buffer.append((keys[rare_indices], np.repeat(row_ids, counts)[rare_indices]))
        num_buffered += len(batch) + len(rare_indices)
        if num_buffered >= MAX_BUFFERED_OCCURRENCES:
            yield from _build_word_terms(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield from _build_word_terms(buffer)


def _build_word_terms(occurrences: list[tuple[Array, Array]]) -> Batches:
    """Group row IDs by word key and yield batches with one term per distinct word."""
    keys, row_ids = map(np.concatenate, zip(*occurrences))
    order = np.argsort(keys)
    keys, row_ids = keys[order], row_ids[order]
    all_bounds = find_run_bounds(keys)
    for start in range(0, len(all_bounds) - 1, TERMS_PER_BATCH):
        bounds = all_bounds[start : start + TERMS_PER_BATCH + 1]
        null_columns = (
            pa.nulls(len(bounds) - 1, dtype) for dtype in ("int64", "int64", "float64")
        )
        batch_row_ids = row_ids[bounds[0] : bounds[-1]]
        yield _build_terms_batch(
            keys[bounds[:-1]], batch_row_ids, bounds - bounds[0], *null_columns
        )


def _build_terms_batch(
    keys: Array, row_ids: Array, bounds: Array, *row_columns: Array | pa.Array
) -> pa.RecordBatch:
    row_id_lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), row_ids)
    return pa.record_batch(
        [keys, row_id_lists, *row_columns],
        ["word", "row_ids", "doc_id", "n_tokens", "rest"],
    )


def _compute_word_keys(words: Words) -> Array:
    hashes = words.hashes().view(np.int64)
    shape_hashes = words.outlines().view(np.int64)
    return (hashes & ~WORD_SHAPE_MASK) | (shape_hashes & WORD_SHAPE_MASK)


def _iter_key_chunks(batches: Batches) -> Iterator[Array]:
    buffer = []
    for batch in rebatch_by_text_bytes(batches):
        buffer.append(_compute_word_keys(Words.of(batch["text"])))
        if sum(map(len, buffer)) >= WORD_COUNT_BUFFER_SIZE:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


@stored
def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition_words(batches: Batches) -> Batches:
        for keys in _iter_key_chunks(batches):
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), names=["word", "uses"]
            )

    partial_counts = texts.mapInArrow(count_partition_words, "word bigint, uses bigint")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _build_lexicon(word_counts: DataFrame, vocab_size: int) -> Lexicon:
    num_classes = max(1, vocab_size // TOKENS_PER_WORD_SHAPE)
    top_words = (
        word_counts.orderBy(desc("uses"), "word")
        .limit(vocab_size - num_classes)
        .toArrow()
    )
    top_keys = top_words["word"].to_numpy()
    top_counts = top_words["uses"].to_numpy()

    counts = np.zeros(vocab_size)
    class_token = len(top_keys) + col("word").bitwiseAND(WORD_SHAPE_MASK) % num_classes
    for token, total in word_counts.groupBy(class_token).agg(F.sum("uses")).collect():
        counts[token] = total
    counts -= np.bincount(
        len(top_keys) + (top_keys & WORD_SHAPE_MASK) % num_classes,
        top_counts,
        vocab_size,
    )
    counts[: len(top_keys)] = top_counts
    return Lexicon(top_keys, num_classes, counts)


def _train_and_average(
    texts: DataFrame, model: Predictor, seed: list[int]
) -> Predictor:
    """Train a replica on each partition and average the updates, weighted by word count."""

    def train_partition(batches: Batches) -> Batches:
        network = model.network()
        rng = np.random.default_rng(seed)
        num_seen = 0
        for batch in rebatch_by_text_bytes(batches):
            contexts, tokens, _ = model.examples(batch["text"])
            remaining = rng.permutation(len(tokens))
            while len(remaining):
                batch_size = min(FIRST_BATCH + num_seen // 32, LAST_BATCH)
                batch_indices = remaining[:batch_size]
                remaining = remaining[batch_size:]
                network.learn(
                    contexts.take(batch_indices, axis=0),
                    tokens[batch_indices],
                    LEARNING_RATE,
                )
                num_seen += len(batch_indices)
        if num_seen:
            yield to_array_chunks(
                np.append(network.weights - model.weights, np.float32(1)) * num_seen
            )

    weighted_sums = sum_arrays(
        texts.mapInArrow(train_partition, ARRAY_CHUNKS_SCHEMA),
        len(model.weights) + 1,
        np.float32,
    )
    mean_update = weighted_sums[:-1] / max(weighted_sums[-1], 1)
    return replace(model, weights=(model.weights + mean_update).astype(np.float32))
