"""A small byte-level convolutional network over a string and its left and right context.

Bytes are embedded, convolved and max-pooled separately over the three segments, so strings of any
length need no truncation. One hidden layer maps the three pooled vectors to a logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelake.llm import arrays
from farelake.llm.supervision import sigmoid

EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 5, 24, 16
BATCH_SIZE = 48
LEARNING_RATE = 0.01

# (left context, candidate string, right context)
Example = tuple[str, str, str]

# Bytes of one class start with similar embeddings, so learning generalizes across the class.
_BYTE_CLASSES = np.frombuffer(
    arrays.build_byte_class_table(rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"\s"), np.uint8
)
_PADDING = bytes(WIDTH - 1)
_CHARS_PER_CHUNK = 2**16


class _ForwardCache(NamedTuple):
    """Intermediate results of a forward pass, cached for backpropagation."""

    windows: np.ndarray
    bounds: np.ndarray
    convolved: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharacterNetwork(NamedTuple):
    """The network's weights, or gradients of the same shapes."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        """Initialize random weights, scaled by each layer's fan-in."""
        class_embeddings = rng.normal(size=(_BYTE_CLASSES.max() + 1, EMBEDDING))[
            _BYTE_CLASSES
        ]
        params = (
            class_embeddings + 0.3 * rng.normal(size=class_embeddings.shape),
            rng.normal(size=(WIDTH, EMBEDDING, FILTERS)) / np.sqrt(WIDTH * EMBEDDING),
            rng.normal(size=(3 * FILTERS, HIDDEN)) / (3 * FILTERS),
            np.zeros(HIDDEN),
            rng.normal(size=HIDDEN) / np.sqrt(HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def trained(
        cls, examples: Sequence[Example], labels: np.ndarray, num_steps: int
    ) -> CharacterNetwork:
        """Train with Adam and class-balanced sampling; ``labels`` must contain both classes.

        An example's context is replaced by another's with probability 1/3, so that the network
        also learns to classify a string independently of its context.
        """
        rng = np.random.default_rng(0)
        network = cls.untrained(rng)
        avg_grads, avg_sq_grads = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        sample_probs = 0.5 / np.bincount(labels)[labels]
        for step in range(1, num_steps + 1):
            indices, swap_indices = rng.choice(
                len(labels), (2, BATCH_SIZE), p=sample_probs
            )
            context_indices = np.where(
                rng.random(BATCH_SIZE) < 1 / 3, swap_indices, indices
            )
            batch = [
                (examples[context_idx][0], examples[idx][1], examples[context_idx][2])
                for idx, context_idx in zip(indices, context_indices, strict=True)
            ]
            grads = network.gradients(batch, labels[indices])
            step_size = LEARNING_RATE * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, avg, avg_sq in zip(
                network, grads, avg_grads, avg_sq_grads, strict=True
            ):
                avg += 0.1 * (grad - avg)
                avg_sq += 0.01 * (grad**2 - avg_sq)
                param -= step_size * avg / (np.sqrt(avg_sq) + 1e-6)
        return network

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the logit for each example."""
        sizes = np.array([sum(map(len, example)) for example in examples], np.int64)
        chunks = arrays.chunk_by_size(sizes, _CHARS_PER_CHUNK)
        return np.concatenate(
            [[], *(self._forward(examples[chunk]).logits for chunk in chunks)]
        )

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> CharacterNetwork:
        """Compute the gradients of the mean cross-entropy loss over the examples."""
        cache = self._forward(examples)
        d_logits = (sigmoid(cache.logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, self.output_weights) * (1 - cache.hidden**2)
        d_pooled = (d_hidden @ self.hidden_weights.T).reshape(-1, FILTERS)

        # Max pooling propagates the gradient only to each filter's argmax window.
        is_max = (
            cache.convolved
            == cache.pooled[arrays.offsets_to_parent_indices(cache.bounds)]
        )
        positions = np.arange(len(is_max), dtype=np.int32)[:, None]
        max_windows = cache.windows[
            np.maximum.reduceat(is_max * positions, cache.bounds[:-1])
        ]
        flat_idx = (max_windows + 256 * np.arange(WIDTH)) * FILTERS + np.arange(
            FILTERS
        )[:, None]
        d_tables = np.bincount(
            flat_idx.ravel(), np.repeat(d_pooled, WIDTH), WIDTH * 256 * FILTERS
        )
        d_tables = d_tables.reshape(WIDTH, 256, FILTERS)
        return CharacterNetwork(
            (d_tables @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            self.embeddings.T @ d_tables,
            cache.pooled.reshape(len(labels), -1).T @ d_hidden,
            d_hidden.sum(axis=0),
            cache.hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _forward(self, examples: Sequence[Example]) -> _ForwardCache:
        segments = [
            _PADDING + segment.encode() for example in examples for segment in example
        ]
        offsets = arrays.lengths_to_offsets(
            np.array([len(segment) for segment in segments])
        )
        windows = sliding_window_view(
            np.frombuffer(b"".join(segments) + _PADDING, np.uint8), WIDTH
        )
        # Fuse the embedding and convolution into one lookup table per window position.
        tables = self.embeddings @ self.filters
        convolved = sum(
            table.take(windows[:, i], axis=0) for i, table in enumerate(tables)
        )
        pooled = np.maximum.reduceat(convolved, offsets[:-1])
        hidden = np.tanh(
            pooled.reshape(len(examples), -1) @ self.hidden_weights + self.hidden_bias
        )
        logits = hidden @ self.output_weights + self.output_bias
        return _ForwardCache(windows, offsets, convolved, pooled, hidden, logits)
