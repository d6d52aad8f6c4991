"""Language identification using averaged subword embeddings and a linear softmax classifier.

Each text is represented as a bag of its words' byte n-grams, hashed into a fixed number of
embedding buckets (Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text
Classification", 2017). The model is trained with stochastic gradient descent on a bounded sample of
labelled documents. It has a fixed size, and inference runs on full texts without a shuffle.

Part of the sample is held out for calibration. It is used to fit the temperature that turns scores
into calibrated probabilities, including for short texts, and the subword coverage threshold below
which a text is considered to be in an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    when,
)

from tunegrove.functions.chance import DEFAULT_SEED, uniform
from tunegrove.llm.corpus import unique_column_name
from tunegrove.llm.kernels.batches import Array, Batches
from tunegrove.llm.kernels.words import PREFIX_BYTE_MASKS, HASH_MULTIPLIER, lanes
from tunegrove.session import create_small_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")
# By default, reject predictions that are more likely to be wrong than right.
MIN_SCORE = 0.5

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16
# Long texts are embedded in chunks of this many bytes.
CHUNK_BYTES = 1 << 14
# Translation table that maps every non-letter ASCII character to a space.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Default number of documents to sample, and number of subwords sampled from each full text.
SAMPLE_DOCUMENTS = 10_000
SAMPLE_SUBWORDS = 512
# Sample contiguous runs, so a small slice of a bag is no more informative than a short text.
RUN_SUBWORDS = 32
# Training steps cycle through these bag sizes so the model also learns to classify short texts.
BAG_SIZES = (8, 32, 128, 512)
BATCH_DOCUMENTS = 16
EPOCHS = 3
MIN_STEPS = 600
LEARNING_RATE = 0.5
# Hold out every Nth document for a calibration grid search over temperature and damping.
CALIBRATE_EVERY = 5
TEMPERATURES = 2.0 ** np.arange(-3, 3.1, 0.25)
DAMPINGS = (0, 2, 8, 32, 128)


def hash_subwords(text_bytes: bytes, num_positions: int) -> Array:
    """Hash the n-grams of space-padded words that start in the first ``num_positions`` bytes."""
    data = np.frombuffer(text_bytes, np.uint8)
    in_word = data != ord(" ")
    valid_starts = in_word[:-1] | in_word[1:]
    ngram_mask = np.zeros((len(data), MAX_SUBWORD_LENGTH), bool)
    for end_offset in range(1, MAX_SUBWORD_LENGTH):
        ngram_mask[: len(valid_starts), end_offset] = valid_starts
        valid_starts = valid_starts[:-1] & in_word[end_offset:-1]
    indices = np.flatnonzero(ngram_mask[:num_positions])
    positions = indices // MAX_SUBWORD_LENGTH
    ngrams = lanes(data).take(positions) & PREFIX_BYTE_MASKS[1:].take(
        indices - positions * MAX_SUBWORD_LENGTH
    )
    return ((ngrams * HASH_MULTIPLIER) >> (64 - BUCKET_BITS)).view(np.int64)


def iter_subword_chunks(text: str) -> Iterator[Array]:
    """Yield all subword hashes of a text in chunks of bounded size."""
    text_bytes = b" %b " % text.lower().encode().translate(LETTERS_ONLY)
    for start in range(0, len(text_bytes), CHUNK_BYTES):
        yield hash_subwords(
            text_bytes[start : start + CHUNK_BYTES + MAX_SUBWORD_LENGTH], CHUNK_BYTES
        )


def _softmax(logits: Array) -> Array:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``familiar`` flags the embedding buckets seen in training.

    The logits of a text with ``n`` subwords are divided by ``temperature * (1 + damping / n)``.
    """

    languages: list[str]
    embeddings: Array
    weights: Array
    familiar: Array
    temperature: float = 1.0
    damping: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(self, mean_embeddings: Array, counts: Array) -> Array:
        """Return language probabilities given each text's mean embedding and subword count."""
        effective_temperature = self.temperature * (1 + self.damping / counts[:, None])
        return _softmax(mean_embeddings @ self.weights / effective_temperature)

    def embed(self, text: str) -> tuple[Array, int, float]:
        """Return the mean subword embedding, subword count and fraction seen in training."""
        embedding_sum = np.zeros(EMBEDDING_DIM)
        count = 0
        known_count = 0
        for buckets in iter_subword_chunks(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            known_count += np.count_nonzero(self.familiar.take(buckets))
            count += len(buckets)
        count = max(count, 1)
        return embedding_sum / count, count, known_count / count


def train_language_model(
    labelled_documents: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_documents`` rows, stratified by language.

    Rows with a null ``lang`` or no letters are ignored, and duplicates count once. If there are no
    valid rows, the model has no languages.
    """
    valid_documents = labelled_documents.select(
        "lang", _text_with_letters().alias("text")
    ).dropna()
    labels, bags = _sample_documents(valid_documents, max_documents, seed)
    languages, targets = np.unique(labels, return_inverse=True)
    is_holdout = np.zeros(len(bags), bool)
    for language_id in range(len(languages)):
        indices = np.flatnonzero(targets == language_id)
        is_holdout[indices[CALIBRATE_EVERY - 1 :: CALIBRATE_EVERY]] = True
    model = _train_sgd(
        languages.tolist(), bags[~is_holdout], targets[~is_holdout], seed
    )
    return (
        _calibrate(model, bags[is_holdout], targets[is_holdout])
        if is_holdout.any()
        else model
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and ``rejected``, based only on ``text``.

    A text is rejected if its score is below ``min_score`` or its subword coverage is too low; it is
    still assigned the most likely language, with ties broken alphabetically. A text that is null or
    has no letters is labelled ``und``, scores 0 and is rejected. A model with no languages labels
    all other texts ``und`` too, but does not reject them. See ``corpus`` for other row and column
    edge cases.
    """
    prediction_col = unique_column_name(documents, "prediction")
    fields = {name: col(prediction_col)[name] for name in PREDICTION_COLUMNS}
    predictions = documents.withColumn(prediction_col, _prediction(model, min_score))
    return predictions.withColumns(fields).drop(prediction_col)


def drop_rejected(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return documents.where(~_prediction(model, min_score)["rejected"])


def _prediction(model: LanguageModel, min_score: float) -> Column:
    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.array(texts.is_null())
        valid_indices = np.flatnonzero(~rejected)
        if model.languages and len(valid_indices):
            embedded = (model.embed(text.as_py()) for text in texts if text.is_valid)
            mean_embeddings, counts, coverage = map(np.array, zip(*embedded))
            probs = model.probabilities(mean_embeddings, counts)
            labels[valid_indices] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_indices] = probs.max(axis=1)
            rejected[valid_indices] = (scores[valid_indices] < min_score) | (
                coverage < model.min_familiarity
            )
        columns = [pa.array(labels, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, PREDICTION_COLUMNS)

    return predict(_text_with_letters())


def _text_with_letters() -> Column:
    """Return ``text`` as valid UTF-8, or null if it contains no letters."""
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))


def _sample_documents(
    documents: DataFrame, max_documents: int, seed: int
) -> tuple[list[str], Array]:
    """Sample documents and return their labels with one row of sampled subwords per document."""

    def sample_subwords(batches: Batches) -> Batches:
        for batch in batches:
            bags = [_sample_subword_bag(text.as_py(), seed) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "bag", pa.array(bags, pa.binary())
            )

    language_counts = (
        documents.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    fractions = [
        (lang, max_documents / len(language_counts) / count)
        for lang, count in language_counts
    ]
    sampling_rates = create_small_table(
        documents.sparkSession, fractions, "lang string, rate double"
    )
    candidates = (
        documents.join(broadcast(sampling_rates), "lang")
        .select(
            "lang",
            "text",
            (uniform(seed, "language", "text") / col("rate")).alias("lot"),
        )
        .where("lot < 1")
        .distinct()
        .mapInArrow(sample_subwords, "lang string, lot double, bag binary")
    )
    sample = candidates.orderBy("lot", "lang").limit(max_documents).toArrow()
    bags = np.frombuffer(b"".join(sample["bag"].to_pylist()), np.int32)
    return sample["lang"].to_pylist(), bags.reshape(-1, SAMPLE_SUBWORDS)


def _sample_subword_bag(text: str, seed: int) -> bytes:
    """Reservoir-sample runs of subwords, with start positions uniform over the full text."""
    rng = np.random.default_rng([seed, len(text)])
    bag = np.zeros(SAMPLE_SUBWORDS, np.int32).reshape(-1, RUN_SUBWORDS)
    num_seen = 0
    for buckets in filter(len, iter_subword_chunks(text)):
        num_seen += len(buckets)
        starts = rng.integers(num_seen, size=len(bag))
        replace_mask = starts < len(buckets)
        bag[replace_mask] = buckets.take(
            starts[replace_mask, None] + np.arange(RUN_SUBWORDS), mode="wrap"
        )
    return bag.tobytes()


def _train_sgd(
    languages: list[str], bags: Array, targets: Array, seed: int
) -> LanguageModel:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(EMBEDDING_DIM, len(languages))).astype(np.float32)
    num_steps = (
        max(MIN_STEPS, EPOCHS * len(bags) // BATCH_DOCUMENTS) if len(bags) else 0
    )
    for step in range(num_steps):
        learning_rate = LEARNING_RATE * (1 - step / num_steps)
        bag_size = BAG_SIZES[step % len(BAG_SIZES)]
        batch_indices = rng.integers(len(bags), size=BATCH_DOCUMENTS)
        start = rng.integers(SAMPLE_SUBWORDS - bag_size + 1)
        buckets = bags[batch_indices, start : start + bag_size]
        mean_embeddings = np.full(bag_size, 1 / bag_size, np.float32) @ embeddings.take(
            buckets, axis=0
        )
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(len(batch_indices)), targets[batch_indices]] -= 1
        updates = np.repeat(
            logit_grads @ weights.T * (-learning_rate / bag_size), bag_size, axis=0
        )
        flat_indices = buckets.reshape(-1, 1) * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        np.add.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= learning_rate / len(batch_indices) * mean_embeddings.T @ logit_grads
    seen_mask = np.bincount(bags.ravel(), minlength=len(embeddings)) > 0
    return LanguageModel(languages, embeddings, weights, seen_mask)


def _calibrate(model: LanguageModel, bags: Array, targets: Array) -> LanguageModel:
    """Grid-search temperature and damping to maximise held-out likelihood across all bag sizes.

    Also set the minimum subword coverage (the fraction of subwords seen in training) to half the
    lowest per-language median on the held-out set.
    """
    mean_embeddings = np.array(
        [model.embeddings[bag[:size]].mean(0) for size in BAG_SIZES for bag in bags]
    )
    counts = np.repeat(BAG_SIZES, len(bags))
    labels = np.tile(targets, len(BAG_SIZES))

    def compute_log_likelihood(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(mean_embeddings, counts)[
            np.arange(len(labels)), labels
        ]
        return np.log(probs + 1 / len(labels)).sum()

    coverage = model.familiar[bags].mean(axis=1)
    lowest_median = min(
        np.median(coverage[targets == target]) for target in np.unique(targets)
    )
    candidates = (
        replace(
            model,
            temperature=temperature,
            damping=damping,
            min_familiarity=lowest_median / 2,
        )
        for temperature, damping in product(TEMPERATURES, DAMPINGS)
    )
    return max(candidates, key=compute_log_likelihood)
