"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a
convolution and max pooling. A hidden layer then encodes the chunk as a feature vector, and the
mean over all chunks is mapped to a probability. Pooling per chunk lets the network detect the
absence of features in a passage, such as a lack of variety, as well as their presence.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ticketmill.llm import hashing

CHUNK_BYTES, OVERLAP_BYTES = 128, 8
EMBEDDING_SIZE = 8
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_SIZE = 32
# Padding token for texts shorter than one chunk.
_PADDING = 256
_CHUNKS_AT_ONCE = 32


class ByteNetwork(NamedTuple):
    """The network's weights, with its forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = split_into_chunks(texts)
        batches = np.split(chunks, range(_CHUNKS_AT_ONCE, len(chunks), _CHUNKS_AT_ONCE))
        pooled = np.concatenate([self._respond(batch).max(axis=0) for batch in batches])
        return self._combine(self._describe(pooled), counts)

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradients of the mean cross-entropy loss for a batch of chunked texts."""
        activations = self._respond(chunks)
        max_positions = activations.argmax(axis=0)
        pooled = np.take_along_axis(activations, max_positions[None], axis=0)[0]
        features = self._describe(pooled)
        d_logits = (self._combine(features, counts) - labels) / len(labels)

        d_score = np.repeat(d_logits / counts, counts).astype(pooled.dtype)
        d_features = np.outer(d_score, self.output) * (features > 0)
        d_pooled = d_features @ self.hidden.T
        # Max pooling propagates gradients only to the bytes in each filter's argmax window.
        window_positions = max_positions[..., None] + np.arange(FILTER_BYTES)
        tokens = chunks[np.arange(len(chunks))[:, None, None], window_positions]
        flat_indices = tokens * np.int64(FILTERS * FILTER_BYTES)
        flat_indices += np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, FILTER_BYTES)
        size = len(self.embedding) * FILTERS * FILTER_BYTES
        token_grads = np.bincount(
            flat_indices.ravel(), np.repeat(d_pooled, FILTER_BYTES), size
        )
        token_grads = token_grads.reshape(len(self.embedding), -1)
        return ByteNetwork(
            embedding=token_grads @ self.filters.T.reshape(-1, EMBEDDING_SIZE),
            filters=(token_grads.T @ self.embedding).reshape(FILTERS, -1).T,
            filter_bias=d_pooled.sum(axis=0),
            hidden=(pooled + self.filter_bias).T @ d_features,
            hidden_bias=d_features.sum(axis=0),
            output=d_score @ features,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _respond(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the convolution and return activations indexed by (position, chunk, filter)."""
        windows = self.embedding.take(
            sliding_window_view(chunks.T, FILTER_BYTES, axis=0), axis=0
        )
        activations = windows.reshape(-1, len(self.filters)) @ self.filters
        return activations.reshape(-1, len(chunks), FILTERS)

    def _describe(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )

    def _combine(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        totals = np.add.reduceat(
            features @ self.output, hashing.segment_starts(counts), dtype=np.float64
        )
        return 0.5 + 0.5 * np.tanh((totals / counts + self.output_bias) / 2)


def split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks that fully cover each text, and the chunk count per text."""
    lengths = np.array([len(text) for text in texts])
    pad_positions = np.repeat(np.cumsum(lengths), np.maximum(CHUNK_BYTES - lengths, 0))
    tokens = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16)
    tokens = np.insert(tokens, pad_positions, _PADDING)
    max_offsets = np.maximum(lengths - CHUNK_BYTES, 0)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = -(-max_offsets // stride) + 1
    offsets = np.minimum(
        hashing.segment_positions(counts) * stride, np.repeat(max_offsets, counts)
    )
    offsets += np.repeat(hashing.segment_starts(max_offsets + CHUNK_BYTES), counts)
    return sliding_window_view(tokens, CHUNK_BYTES)[offsets], counts


def init_network(seed: int = 0) -> ByteNetwork:
    """Initialise random weights with a zero output layer, so every prediction starts at 0.5."""
    rng = np.random.default_rng(seed)
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    network = ByteNetwork(
        embedding=rng.normal(size=(_PADDING + 1, EMBEDDING_SIZE)),
        filters=rng.normal(scale=fan_in**-0.5, size=(fan_in, FILTERS)),
        # The maximum of a chunk's standard normal activations is about 2.
        filter_bias=np.full(FILTERS, -2),
        hidden=rng.normal(scale=FILTERS**-0.5, size=(FILTERS, HIDDEN_SIZE)),
        hidden_bias=np.zeros(HIDDEN_SIZE),
        output=np.zeros(HIDDEN_SIZE),
        output_bias=np.zeros(1),
    )
    return ByteNetwork(*(weights.astype(np.float32) for weights in network))


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
    batch_size: int = 48,
    chunks_per_text: int = 4,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam, sampling ``chunks_per_text`` chunks spread across each text in a batch."""
    network = init_network(seed)
    rng = np.random.default_rng(seed)
    if not len(texts):
        return network
    chunks, counts = split_into_chunks(texts)
    starts = hashing.segment_starts(counts)
    sample_counts = np.full(batch_size, chunks_per_text)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=batch_size)
        positions = np.arange(chunks_per_text) + rng.random(
            (batch_size, chunks_per_text)
        )
        indices = starts[batch, None] + (
            positions / chunks_per_text * counts[batch, None]
        ).astype(np.int64)
        gradients = network.gradients(
            chunks[indices.ravel()], sample_counts, labels[batch]
        )
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-6)
    return network
