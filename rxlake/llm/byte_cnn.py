"""A small convolutional network over raw bytes, implemented in numpy.

Each text is split into overlapping chunks so that every filter window lies within a single chunk.
Learned filters are convolved over each chunk's byte embeddings and max-pooled per chunk. The mean
and maximum over all chunks, together with the text length, feed one hidden layer and a sigmoid.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Weights = dict[str, np.ndarray]

_PADDING_ID = 256
_CHUNKS_PER_BLOCK = 16


@dataclass(frozen=True)
class CnnConfig:
    """Network dimensions and training hyperparameters."""

    chunk_bytes: int = 128
    embedding_size: int = 8
    filter_width: int = 6
    filters: int = 32
    hidden_units: int = 32
    steps: int = 600
    batch_size: int = 24
    learning_rate: float = 0.01
    weight_decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class _ForwardCache:
    """Intermediate values from the forward pass that are needed for backpropagation."""

    chunks: np.ndarray
    owners: np.ndarray
    shares: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray
    features: np.ndarray
    hidden: np.ndarray
    probabilities: np.ndarray


class ByteCnn:
    """Byte-level binary classifier. Predicts a probability of 0.5 for every text until fitted."""

    def __init__(self, config: CnnConfig = CnnConfig(), weights: Weights | None = None):
        self.design = config
        self.weights = weights or _initialize_weights(config)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return (
            self._forward(texts, _rowwise_matmul).probabilities
            if len(texts)
            else np.empty(0)
        )

    def fit(self, texts: Sequence[bytes], labels: Sequence[int]) -> None:
        """Minimise cross-entropy loss with AdamW, decaying the learning rate linearly to zero."""
        if not len(texts):
            return
        config, targets = self.design, np.asarray(labels)
        rng = np.random.default_rng(config.seed)
        exp_avg = {name: np.zeros_like(weight) for name, weight in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(weight) for name, weight in self.weights.items()
        }
        for step in range(1, config.steps + 1):
            batch = rng.integers(len(texts), size=config.batch_size)
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            for name, grad in self.gradient(
                [texts[row] for row in batch], targets[batch]
            ).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                scale = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = exp_avg[name] / (1 - 0.9**step) / scale
                self.weights[name] -= lr * (
                    update + config.weight_decay * self.weights[name]
                )

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> Weights:
        """Compute the mean cross-entropy gradient. Only each filter's argmax window contributes."""
        weights = self.weights
        cache = self._forward(texts)
        n_filters = self.design.filters
        d_logit = ((cache.probabilities - labels) / len(texts)).astype(
            cache.hidden.dtype
        )
        d_hidden = np.outer(d_logit, weights["output"]) * (cache.hidden > 0)
        d_features = (d_hidden @ weights["hidden"].T)[cache.owners]

        is_max = cache.pooled == cache.features[cache.owners, n_filters:-1]
        tie_counts = np.zeros((len(texts), n_filters), d_logit.dtype)
        np.add.at(tie_counts, cache.owners, is_max)
        d_pooled = d_features[:, :n_filters] * cache.shares[:, None]
        d_pooled += d_features[:, n_filters:-1] * is_max / tie_counts[cache.owners]
        d_pooled *= cache.pooled > 0

        positions = cache.peaks[:, :, None] + np.arange(self.design.filter_width)
        byte_ids = cache.chunks[np.arange(len(cache.chunks))[:, None, None], positions]
        kernel_indices = np.arange(byte_ids[0].size).reshape(byte_ids[0].shape)
        # Accumulate the upstream gradient by byte id, filter and position within the filter.
        byte_grads = np.bincount(
            (byte_ids.astype(np.int64) * kernel_indices.size + kernel_indices).ravel(),
            np.repeat(d_pooled, self.design.filter_width),
            (_PADDING_ID + 1) * kernel_indices.size,
        ).reshape(_PADDING_ID + 1, -1)
        return {
            "embedding": byte_grads
            @ weights["filters"].reshape(kernel_indices.size, -1),
            "filters": (byte_grads.T @ weights["embedding"]).reshape(n_filters, -1),
            "filter_bias": d_pooled.sum(axis=0),
            "hidden": cache.features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logit @ cache.hidden,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, texts: Sequence[bytes], matmul: Callable = np.matmul
    ) -> _ForwardCache:
        weights = self.weights
        stride = self.design.chunk_bytes
        lengths = np.array([max(len(text), 1) for text in texts])
        chunk_counts = -(-lengths // stride)
        chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        remaining_bytes = lengths[text_indices] - stride * (
            np.arange(len(text_indices)) - chunk_offsets[text_indices]
        )
        chunk_weights = (
            np.minimum(remaining_bytes, stride) / lengths[text_indices]
        ).astype(weights["hidden"].dtype)

        chunks = np.concatenate([self._chunks(text) for text in texts])
        max_indices, max_values = map(np.concatenate, zip(*self._convolve(chunks)))
        pooled = np.maximum(max_values + weights["filter_bias"], 0)
        features = np.column_stack(
            [
                np.add.reduceat(pooled * chunk_weights[:, None], chunk_offsets),
                np.maximum.reduceat(pooled, chunk_offsets),
                np.log10(lengths / 1000).astype(pooled.dtype),
            ]
        )
        hidden = np.maximum(
            matmul(features, weights["hidden"]) + weights["hidden_bias"], 0
        )
        logits = (matmul(hidden, weights["output"]) + weights["output_bias"]).astype(
            np.float64
        )
        probabilities = (1 + np.tanh(logits / 2)) / 2
        return _ForwardCache(
            chunks,
            text_indices,
            chunk_weights,
            max_indices,
            pooled,
            features,
            hidden,
            probabilities,
        )

    def _chunks(self, text: bytes) -> np.ndarray:
        """Split text into chunks, right-aligning the last. Pad only texts shorter than one chunk."""
        stride = self.design.chunk_bytes
        span = stride + self.design.filter_width - 1
        byte_ids = np.full(max(len(text), span), _PADDING_ID, np.uint16)
        byte_ids[: len(text)] = np.frombuffer(text, np.uint8)
        starts = np.minimum(
            np.arange(0, max(len(text), 1), stride), len(byte_ids) - span
        )
        return sliding_window_view(byte_ids, span)[starts]

    def _convolve(self, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each filter's argmax and max response per chunk, in blocks that fit the CPU cache."""
        embedding = self.weights["embedding"]
        filters = self.weights["filters"]
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK):
            block = chunks[start : start + _CHUNKS_PER_BLOCK]
            embedded = embedding.take(block, axis=0).reshape(len(block), -1)
            windows = sliding_window_view(embedded, filters.shape[1], axis=1)
            windows = windows[:, :: embedding.shape[1]].reshape(-1, filters.shape[1])
            responses = (filters @ windows.T).reshape(-1, self.design.chunk_bytes)
            max_indices = responses.argmax(axis=1)
            max_values = responses[np.arange(len(max_indices)), max_indices]
            yield max_indices.reshape(len(filters), -1).T, max_values.reshape(
                len(filters), -1
            ).T


def _rowwise_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights`` without BLAS, whose rounding depends on a row's batch position."""
    return np.einsum("ij,j...->i...", rows, weights)


def _initialize_weights(config: CnnConfig) -> Weights:
    rng = np.random.default_rng(config.seed)
    window_size = config.filter_width * config.embedding_size
    n_features = 2 * config.filters + 1
    weights = {
        "embedding": rng.normal(0, 0.5, (_PADDING_ID + 1, config.embedding_size)),
        "filters": rng.normal(0, window_size**-0.5, (config.filters, window_size)),
        "filter_bias": np.zeros(config.filters),
        "hidden": rng.normal(0, n_features**-0.5, (n_features, config.hidden_units)),
        "hidden_bias": np.zeros(config.hidden_units),
        "output": np.zeros(config.hidden_units),
        "output_bias": np.zeros(1),
    }
    return {name: weight.astype(np.float32) for name, weight in weights.items()}
