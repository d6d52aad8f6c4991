"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one ReLU layer. The output is an exact
two-level hierarchical softmax: first the token's class, then the token within that class (Goodman,
"Classes for Fast Maximum Entropy Training", 2001). Both levels are initialized from corpus token
frequencies, so the untrained network is a unigram model and only the effect of context is learned.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tunegrove.llm.kernels.batches import Array, sizes_to_offsets

# Logits use base 2 because exp2 is cheaper than exp.
BITS_PER_NAT = math.log2(math.e)
# Softmax denominators above this value or below its reciprocal risk float32 overflow or underflow.
MAX_SAFE_SUM = 2.0**60
# Narrow matrices multiply fastest in tiles of this many rows.
TILE_ROWS = 128


class LayerViews(NamedTuple):
    """Per-layer views into a flat array of weights or gradients.

    The last row of each output matrix is its bias.
    """

    embeddings: Array
    hidden: Array
    hidden_bias: Array
    to_class: Array
    to_member: Array


@dataclass(frozen=True)
class Architecture:
    """Network dimensions.

    ``reach`` is the number of context tokens on each side. ``classes`` is both the number of
    classes and the number of tokens per class.
    """

    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 64

    def __post_init__(self):
        if self.embedding_size % 2:
            raise ValueError("The size of an embedding must be even")

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding token ID beyond the ends of a text."""
        return self.classes**2

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.tokens + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (self.hidden_size + 1, self.classes),
            (self.classes, self.hidden_size + 1, self.classes),
        ]

    def layers(self, flat: Array) -> LayerViews:
        parts = np.split(
            flat, sizes_to_offsets([math.prod(shape) for shape in self.shapes])[1:-1]
        )
        return LayerViews(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes))
        )

    def initial_weights(self, token_counts: Array, seed: int) -> Array:
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        layers = self.layers(weights)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = token_counts.reshape(self.classes, -1) + 0.5
        layers.to_class[-1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.to_member[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def contexts(self, tokens: Array, bounds: Array) -> Array:
        """Return each token's context window, padded at text boundaries and excluding the token."""
        text_numbers = np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
        positions = np.arange(len(tokens)) + self.reach * text_numbers
        padded = np.full(len(tokens) + self.reach * len(bounds), self.tokens, np.int32)
        padded[positions] = tokens
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        return np.stack([padded[positions + offset] for offset in offsets], axis=1)


class _Softmax(NamedTuple):
    """One softmax level: unnormalized probabilities, row sums, and target indices and logits."""

    odds: Array
    sums: Array
    true_places: Array
    true_logits: Array

    @classmethod
    def of(cls, make_logits: Callable[[], Array], targets: Array) -> "_Softmax":
        """Compute the softmax terms, subtracting the row maximum only if needed for stability."""
        for subtract_max in (False, True):
            logits = make_logits()
            if subtract_max:
                logits -= logits.max(axis=1, keepdims=True)
            target_indices = np.arange(0, logits.size, logits.shape[1]) + targets
            target_logits = logits.take(target_indices)
            with np.errstate(over="ignore", invalid="ignore"):
                sums = _row_sums(np.exp2(logits, out=logits))
            if 1 / MAX_SAFE_SUM < sums.min() and sums.max() < MAX_SAFE_SUM:
                break
        return cls(logits, sums, target_indices, target_logits)

    def errors(self) -> Array:
        """Return the loss gradient with respect to the logits, overwriting ``odds`` in place."""
        self.odds.ravel()[self.true_places] -= self.sums
        return np.multiply(
            self.odds, 1 / (BITS_PER_NAT * self.sums[:, None]), out=self.odds
        )


class WindowNetwork:
    """A task-local copy of the network."""

    def __init__(self, arch: Architecture, weights: Array):
        self.weights = weights.astype(np.float32)
        self._classes = arch.classes
        self._gradient, self._spare = np.zeros_like(self.weights), np.zeros_like(
            self.weights
        )
        self._squares = np.ones_like(self.weights)
        self._layers, self._gradients = arch.layers(self.weights), arch.layers(
            self._gradient
        )
        # Accumulate embedding gradients as complex numbers (float pairs) to halve the indexing.
        self._pair_sums = self._gradients.embeddings.view(np.complex64)
        self._pair_places = np.arange(self._pair_sums.size).reshape(
            self._pair_sums.shape
        )

    def log_probabilities(self, contexts: Array, targets: Array) -> Array:
        """Return the log probability of each target given its context."""
        order, *examples = self._by_class(contexts, targets)
        log_probs = np.empty(len(order))
        for start in range(0, len(order), 8 * TILE_ROWS):
            batch = slice(start, start + 8 * TILE_ROWS)
            _, _, *outputs = self._forward(*(values[batch] for values in examples))
            log_probs[order[batch]] = sum(
                out.true_logits - np.log2(out.sums) for out in outputs
            )
        return log_probs / BITS_PER_NAT

    def gradient(self, contexts: Array, targets: Array) -> Array:
        """Return the negative log-likelihood gradient in a buffer that the next call overwrites."""
        layers, gradients = self._layers, self._gradients
        _, contexts, classes, members = self._by_class(contexts, targets)
        inputs, hidden, *outputs = self._forward(contexts, classes, members)
        member_grad, class_grad = (out.errors() for out in reversed(outputs))

        self._gradient[:] = 0
        hidden_grad = np.empty((len(hidden), len(layers.hidden_bias)), np.float32)
        member_weights_t = layers.to_member[:, :-1].mT
        for class_id, rows in _get_class_slices(classes):
            logit_grad = member_grad[rows]
            np.matmul(hidden[rows].T, logit_grad, gradients.to_member[class_id])
            np.matmul(logit_grad, member_weights_t[class_id], hidden_grad[rows])
        gradients.to_class[:] = _sum_outer_products(hidden, class_grad)
        hidden_grad += _tiled_matmul(class_grad, layers.to_class[:-1].T)
        hidden_grad *= (hidden > 0)[:, :-1]

        gradients.hidden[:] = BITS_PER_NAT * _sum_outer_products(inputs, hidden_grad)
        gradients.hidden_bias[:] = BITS_PER_NAT * _row_sums(hidden_grad.T)
        input_grad = _tiled_matmul(hidden_grad, BITS_PER_NAT * layers.hidden.T).view(
            np.complex64
        )
        indices = self._pair_places.take(contexts, axis=0)
        np.add.at(self._pair_sums.ravel(), indices.ravel(), input_grad.ravel())
        return self._gradient

    def learn(self, contexts: Array, targets: Array, learning_rate: float) -> None:
        """Apply one AdaGrad step, which gives rare tokens a higher effective learning rate."""
        step = self.gradient(contexts, targets)
        self._squares += np.square(step, out=self._spare)
        step /= np.sqrt(self._squares, out=self._spare)
        step *= learning_rate
        self.weights -= step

    def _by_class(
        self, contexts: Array, targets: Array
    ) -> tuple[Array, Array, Array, Array]:
        """Sort by target; return the sort order, contexts, class IDs and within-class indices."""
        targets = targets.astype(np.min_scalar_type(self._classes**2))
        order = np.argsort(targets, kind="stable")
        return (
            order,
            contexts.take(order, axis=0),
            *np.divmod(targets[order], self._classes),
        )

    def _forward(
        self, contexts: Array, classes: Array, members: Array
    ) -> tuple[Array, Array, _Softmax, _Softmax]:
        """Return the inputs, hidden activations (with a bias column) and both softmax levels."""
        layers = self._layers
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.zeros((len(inputs), len(layers.to_class)), np.float32)
        np.matmul(
            _split_into_tiles(inputs),
            BITS_PER_NAT * layers.hidden,
            _split_into_tiles(hidden)[:, :, :-1],
        )
        hidden += BITS_PER_NAT * np.append(layers.hidden_bias, np.float32(1))
        hidden.clip(0, np.inf, out=hidden)

        def compute_member_logits() -> Array:
            logits = np.empty((len(hidden), self._classes), np.float32)
            for class_id, rows in _get_class_slices(classes):
                np.matmul(hidden[rows], layers.to_member[class_id], logits[rows])
            return logits

        class_softmax = _Softmax.of(
            lambda: _tiled_matmul(hidden, layers.to_class), classes
        )
        return (
            inputs,
            hidden,
            class_softmax,
            _Softmax.of(compute_member_logits, members),
        )


def _split_into_tiles(matrix: Array) -> Array:
    rows = len(matrix) if len(matrix) % TILE_ROWS else TILE_ROWS
    return matrix.reshape(-1, rows, matrix.shape[1])


def _tiled_matmul(left: Array, right: Array) -> Array:
    return (_split_into_tiles(left) @ np.ascontiguousarray(right)).reshape(
        -1, right.shape[1]
    )


def _sum_outer_products(left: Array, right: Array) -> Array:
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)


def _row_sums(matrix: Array) -> Array:
    return matrix @ np.ones(matrix.shape[1], np.float32)


def _get_class_slices(classes: Array) -> list[tuple[int, slice]]:
    ends = np.bincount(classes).cumsum().tolist()
    return [
        (idx, slice(*run))
        for idx, run in enumerate(pairwise([0, *ends]))
        if run[0] < run[1]
    ]
